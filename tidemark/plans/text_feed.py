"""Trips that small operators deliver as CSV or JSON text, one line per trip, malformed lines included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.trips import load
from tidemark.session import fresh_folder
from tidemark.sources import storage

LINES = "trip_text_lines"
#: Columns of a line in the order of a CSV file.
COLUMNS = {"trip_id": "bigint", "VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
           "trip_distance": "double", "PULocationID": "int", "total_amount": "double", "remark": "string"}
#: A value without quotes, or in double quotes with quotes inside doubled.
_VALUE = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WRITTEN = {"bigint": r"^-?[0-9]+$", "int": r"^-?[0-9]+$", "double": r"^-?[0-9]+(\.[0-9]+)?$",
            "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"}
#: How a JSON value of each type may be read; numbers with an exponent count as DOUBLE and are refused.
_JSON_KINDS = {"bigint": "BIGINT", "int": "BIGINT", "double": r"BIGINT|DECIMAL\(.*", "timestamp_ntz": "STRING", "string": "STRING"}


def _typed(text: Column, kind: str) -> Column:
    """(value, fits) of a text for a column of type ``kind``; NULL fits."""
    if kind == "string":
        return F.struct(text.alias("value"), F.lit(True).alias("fits"))
    value = F.when(text.rlike(_WRITTEN[kind]), text.try_cast(kind))
    return F.struct(value.alias("value"), (text.isNull() | value.isNotNull()).alias("fits"))


def csv_values(line: Column) -> tuple[Column, list[Column]]:
    """Whether a line has exactly the values of ``COLUMNS``, and each as ``_typed``."""
    parts = F.regexp_extract_all(line, F.lit(f"(?:^|,)({_VALUE})"), F.lit(1))
    texts = [F.get(parts, F.lit(i)) for i in range(len(COLUMNS))]
    plain = [F.when(t.startswith('"'), F.replace(t.substr(F.lit(2), F.char_length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t)
             for t in texts]
    return (line.rlike(f"^{_VALUE}(?:,{_VALUE}){{{len(COLUMNS) - 1}}}$"),
            [_typed(F.nullif(t, F.lit("")), kind) for t, kind in zip(plain, COLUMNS.values())])


def json_values(line: Column) -> tuple[Column, list[Column]]:
    """Whether a line is one JSON object, and each of ``COLUMNS`` as ``_typed``; a missing name is NULL."""
    # Inside brackets, anything after the object makes the text invalid or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    whole = F.schema_of_variant(parsed).startswith("ARRAY<OBJECT<") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    values = []
    for name, kind in COLUMNS.items():
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$[0].{name}", "variant"))
        typed = _typed(F.try_variant_get(parsed, f"$[0].{name}", "string"), kind)
        fits = F.coalesce(found, F.lit("VOID")).rlike(f"^(?:VOID|{_JSON_KINDS[kind]})$")
        values.append(F.struct(typed["value"].alias("value"), (fits & typed["fits"]).alias("fits")))
    return whole, values


def parse_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``COLUMNS`` and ``bad_line`` of every line but the headers of CSV files.

    A good line has a trip id and only values that fit their columns.  Of any
    other, ``bad_line`` keeps the text as delivered and all values are NULL.
    """
    is_csv, line = F.col("file_name").endswith(".csv"), F.col("line")
    forms = [("csv", is_csv, *csv_values(line)), ("json", ~is_csv, *json_values(line))]
    rows = lines.where(~(is_csv & (F.col("line_no") == 1)))
    read = F.lit(None)
    for _, chosen, whole, values in forms:
        good = whole & values[0]["value"].isNotNull()
        for value in values:
            good = good & value["fits"]
        parsed = F.struct(*[v["value"].alias(c) for v, c in zip(values, COLUMNS)])
        read = F.when(chosen, F.when(good, parsed)).otherwise(read)
    return rows.select("line_id", line, read.alias("trip")).select(
        "line_id", *[F.col(f"trip.{c}").alias(c) for c in COLUMNS], F.when(F.col("trip").isNull(), F.col("line")).alias("bad_line"))


def text_trips_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the good trips of all text files to bronze and quarantine every other line with its raw text."""
    root = fresh_folder(spark, "text_trips")
    storage.overwrite(parse_lines(load(spark, folder, LINES)), f"{root}/parsed")
    parsed, good = storage.read(spark, f"{root}/parsed"), F.col("bad_line").isNull()
    storage.append(parsed.where(good).drop("bad_line"), f"{root}/bronze")
    storage.append(parsed.where(~good).select("line_id", "bad_line"), f"{root}/quarantine")
    return storage.read(spark, f"{root}/bronze").unionByName(
        storage.read(spark, f"{root}/quarantine"), allowMissingColumns=True).select(*parsed.columns)
