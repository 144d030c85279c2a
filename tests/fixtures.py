"""Hand-written edge-case trips (made up for the tests).

Each row targets one rule boundary; ``expected`` lists the reasons it must
get, in rule order (empty means PASS).
"""

from datetime import datetime

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField, StructType,
                               TimestampNTZType)

TRIP_SCHEMA = StructType([
    StructField("trip_id", LongType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", LongType()),
    StructField("trip_distance", DoubleType()),
    StructField("fare_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
])


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


P = "2025-08-01 10:00:00"
D = "2025-08-01 10:20:00"
NAN = float("nan")

# id, pickup, dropoff, passengers, distance, fare, total, pickup zone, drop-off zone, expected reasons
EDGE_ROWS = [
    (1, P, D, 1, 2.5, 10.0, 12.0, 1, 2, ""),
    (2, None, D, 1, 2.5, 10.0, 12.0, 1, 2, "MISSING_PICKUP_TIME"),
    (3, P, None, 1, 2.5, 10.0, 12.0, 1, 2, "MISSING_DROPOFF_TIME"),
    (4, P, D, 0, 2.5, 10.0, 12.0, 1, 2, "INVALID_PASSENGER_COUNT"),
    (5, P, D, 1, 0.0, 10.0, 12.0, 1, 2, "INVALID_DISTANCE"),
    (6, P, D, 1, 2.5, -0.01, 12.0, 1, 2, "NEGATIVE_FARE"),
    (7, P, D, 1, 2.5, 10.0, -0.01, 1, 2, "NEGATIVE_TOTAL"),
    (8, P, P, 1, 2.5, 10.0, 12.0, 1, 2, "PICKUP_AFTER_DROPOFF"),
    (9, P, "2025-08-01 09:00:00", -1, -1.0, -5.0, -5.0, 99, 2,
     "INVALID_PASSENGER_COUNT|INVALID_DISTANCE|NEGATIVE_FARE|NEGATIVE_TOTAL|PICKUP_AFTER_DROPOFF"),
    (10, P, D, None, None, None, None, 1, 2, ""),
    (11, P, D, 1, 2.5, 0.0, 0.0, 3, 2, ""),
    (12, P, D, 1, 2.5, 10.0, 12.0, None, 2, ""),
    (13, P, D, 1, 2.5, 10.0, 12.0, 1, None, ""),
    (14, "2025-08-02 23:30:00.900000", "2025-08-03 00:10:00", 1, 2.5, 10.0, 12.0, 4, 2, ""),
    (15, "2025-08-03 10:00:00", "2025-08-03 10:20:00", 1, 0.0, 10.0, 12.0, 1, 2, "INVALID_DISTANCE"),
    (16, None, None, 1, 2.5, 10.0, 12.0, 1, 2, "MISSING_PICKUP_TIME|MISSING_DROPOFF_TIME"),
    (17, P, D, 1, NAN, 10.0, 12.0, 1, 2, ""),
]

EDGE_AS_OF = "2025-08-04T00:00:00+00:00"


def edge_trips(spark):
    rows = [(r[0], ts(r[1]), ts(r[2]), *r[3:9]) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def expected_reasons():
    return {r[0]: [c for c in r[9].split("|") if c] for r in EDGE_ROWS}
