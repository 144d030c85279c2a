"""Publishing stored tables to SQL by name.

Tables are registered as external tables over their storage locations, so
dropping a name never deletes data.  A name that already exists is kept;
its cached file listing is refreshed so overwritten tables read their
current rows, and it is re-registered only when the stored schema has
changed (a Parquet catalog entry otherwise keeps the schema it was created
with).  A name that stands for anything else - a managed table, a view, a
table at another location - is left alone and reported.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import storage

log = logging.getLogger(__name__)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _is_external_at(spark: SparkSession, qualified: str, path: str) -> bool:
    """Whether a name stands for an external table over ``path``."""
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    plain = [re.sub(r"^file:/*", "/", p or "").rstrip("/") for p in (details.get("Location"), path)]
    return details.get("Type") == "EXTERNAL" and plain[0] == plain[1]


def publish(spark: SparkSession, database: str, tables: dict[str, str],
            fmt: str = storage.DEFAULT_FORMAT) -> list[str]:
    """Create ``database`` if absent and register each ``name -> path`` in it.

    Returns the names that now read their path; names taken by something else
    are logged as a warning and left out.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    options = " OPTIONS (mergeSchema 'true')" if fmt == "parquet" else ""
    published = []
    for name, path in tables.items():
        qualified = f"{_quote(database)}.{_quote(name)}"
        location = path.replace("'", "\\'")
        create = f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt}{options} LOCATION '{location}'"
        spark.sql(create)
        if not _is_external_at(spark, qualified, path):
            log.warning("%s.%s exists and does not stand for %s; it was left as it is", database, name, path)
            continue
        spark.catalog.refreshTable(qualified)
        stored = storage.read(spark, path, fmt, merge_schema=True).schema
        if set(stored.fieldNames()) != set(spark.table(qualified).columns):
            spark.sql(f"DROP TABLE {qualified}")
            spark.sql(create)
        published.append(f"{database}.{name}")
    return published


def row_counts(spark: SparkSession, qualified_names: list[str]) -> DataFrame:
    """(table_name, row_count) of tables read by name, as one DataFrame."""
    out = spark.createDataFrame([], "table_name string, row_count bigint")
    for name in qualified_names:
        out = out.unionByName(spark.table(name).groupBy().count().select(
            F.lit(name.split(".")[-1].strip("`")).alias("table_name"), F.col("count").alias("row_count")))
    return out
