"""Table storage by path: append, overwrite, read, ingest.

Tables are directories in a columnar format (Parquet by default; any
format Spark can write, such as Delta when its package is installed, can
be passed).  Appends keep duplicates.  Overwrites replace the whole table,
or only the partitions a write touches when ``dynamic`` is set.

Parquet has no transaction log: an overwrite is not atomic and readers get
no snapshot, so a job never overwrites a path that the same plan reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import instant
from tidemark.session import fresh_folder

DEFAULT_FORMAT = "parquet"


def read(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, merge_schema: bool = False,
         schema: StructType | None = None) -> DataFrame:
    """Current contents of a table.

    With ``merge_schema`` the schema is the union over all Parquet files, so
    files written before a column was added read NULL there.  Merging reads
    every file footer, so it is only asked for on tables that can evolve.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet" and merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> StructType | None:
    """Schema of an existing table, or None when nothing is stored at ``path``."""
    try:
        return read(spark, path, fmt).schema
    except AnalysisException:
        return None


def exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    return stored_schema(spark, path, fmt) is not None


def align_to(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Give columns that the stored table already has their stored spelling and type.

    Names are matched without regard to case, as Spark reads them.  Under ANSI
    mode a value that does not fit raises, which rejects the batch instead of
    silently changing the table's type.  New columns are kept as they are.
    """
    if schema is None:
        return df
    stored = {f.name.lower(): f for f in schema.fields}
    cols = []
    for name in df.columns:
        known = stored.get(name.lower())
        column = F.col(f"`{name}`")
        cols.append(column if known is None else column.cast(known.dataType).alias(known.name))
    return df.select(*cols)


def append(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Append every row, duplicates included; new columns are accepted.

    Types are compared with the union of all files' columns, since a column
    that an earlier append added is missing from older files.
    """
    spark = df.sparkSession
    known = read_evolving(spark, path, fmt).schema if exists(spark, path, fmt) else None
    aligned = align_to(df, known)
    writer = aligned.write.format(fmt).mode("append")
    if fmt != "parquet":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None,
              dynamic: bool = False) -> None:
    """Replace the table's contents; zero rows leave a readable, empty table.

    With ``dynamic`` and ``partition_by``, only the partitions present in
    ``df`` are replaced and all others are left as written.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def stamp(df: DataFrame, as_of=None, column: str = "ingestion_ts") -> DataFrame:
    """Every row plus one ingestion time for the whole run (default: query start)."""
    value = F.current_timestamp() if as_of is None else instant(as_of)
    return df.select("*", value.alias(column))


def read_evolving(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a table whose appends may have added columns (such as bronze)."""
    return read(spark, path, fmt, merge_schema=True)


def ingest(df: DataFrame, path: str, as_of=None, fmt: str = DEFAULT_FORMAT) -> bool:
    """Append a raw batch to bronze with ``ingestion_ts``; skip an empty batch.

    Returns whether anything was written.  The emptiness probe stops at the
    first row found.
    """
    if df.isEmpty():
        return False
    append(stamp(df, as_of), path, fmt)
    return True


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint location and read it back.

    Cuts the lineage, so a lost executor costs a re-read rather than a
    recomputation, and a result used twice is computed once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_row(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    """Append one small row, such as a commit, as a single file; made of literals, so no Python worker is started."""
    fields = spark.createDataFrame([], schema).schema.fields
    spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]).write.mode("append").parquet(path)
