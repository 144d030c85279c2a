"""Location records merge into places; the records here are made up for the test."""

import os

from tidemark.operators import places

RECORDS = [
    (10, "dispatch", "Marwil Park", "Eastfield", 199, 500, 1), (11, "city-registry", "MARWIL  PK", None, 201, 510, 2),
    (12, "manual-entry", "Márwl Park", "westmoor", 150, 590, 9), (3, "dispatch", "marwil park", None, None, None, 3),
    (20, "dispatch", "Marwil Park", "Eastfield", 9000, 500, 1),
    (30, "dispatch", "Torul Yards", "Eastfield", 200, 505, 1), (31, "dispatch", "torul yards", None, None, 7, 1),
    (40, "dispatch", None, None, 200, 505, 1), (41, "dispatch", "  ", None, None, None, 1)]
SCHEMA = "location_record_id long, source_system string, name string, borough string, east_m int, north_m int, updated_ts int"


def _places(rows):
    return {r.location_record_id: r.place_id for r in places.resolve_places(rows).collect()}


def test_near_spellings_merge_and_namesakes_far_away_do_not(spark):
    rows = spark.createDataFrame(RECORDS, SCHEMA)
    # Record 3 has no position and its name is borne by two places.
    assert _places(rows) == {10: 10, 11: 10, 12: 10, 3: 3, 20: 20, 30: 30, 31: 30, 40: 40, 41: 41}
    assert _places(rows.where("location_record_id <> 20"))[10] == 3
    assert _places(rows.limit(0)) == {}


def test_golden_record_takes_trusted_values(spark):
    rows = spark.createDataFrame(RECORDS, SCHEMA)
    best = {r.place_id: tuple(r)[1:] for r in places.golden_records(rows, places.resolve_places(rows)).collect()}
    assert best[10] == (3, "MARWIL  PK", "Eastfield", 201, 510)
    assert best[40] == (1, None, None, 200, 505)
