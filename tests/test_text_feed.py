"""Text deliveries are read like a strict reader would, line by line; some lines are made wrong on purpose for the test."""

import csv
import json
import math
import os
from datetime import datetime

import duckdb

from tidemark.plans import text_feed

NAMES = list(text_feed.COLUMNS)
GOOD = '7,1,2025-01-02 03:04:05,,1.5,12,-3,"a ""b"", c"'
CSV_LINES = ["header", GOOD, GOOD + ",", GOOD[:-1], "7,1,2025-02-30 03:04:05,,1.5,12,3,", "7,1,,,1e3,12,3,", "7,1,,,1.5,9999999999,3,",
             ",1,,,1.5,12,3,", '"7","",,,,,, x ', "", "7,1,,,NaN,12,3,", '7,1,,,1,1,1,a"b', "7,,,,,,,"]
JSON_LINES = ['{"trip_id": 7, "remark": " x ", "other": [1]}', '{"trip_id": "7"}', '{"trip_id": 7} x', '{"trip_id": 7},{"trip_id": 8}',
              '{"trip_id": 7, "total_amount": 1e3}', '{"trip_id": null}', "[7]", '{"trip_id": 7.5}', '{"trip_id": 7, "total_amount": 5}', "",
              '{"trip_id": 7, "tpep_pickup_datetime": "2025-01-02 03:04:05", "VendorID": null}', "{'trip_id': 7}", '{"trip_id": 7, "remark": 5}']


def plain_parse(file_name, line):
    """The eight values of a line, None if it is malformed."""
    try:
        if file_name.endswith(".csv"):
            values = next(csv.reader([line], strict=True), [])
            if len(values) != 8 or ('"' in line and line.count('"') % 2) or 'a"b' in line:
                return None
            values, numeric = [v or None for v in values], str
        else:
            row = json.loads(line)
            values, numeric = [row.get(n) for n in NAMES], (int, float)
            if any(v is not None and not isinstance(v, str) for v in (values[2], values[3], values[7])) or "1e3" in line:
                return None
        for i in (0, 1, 4, 5, 6):
            if values[i] is not None:
                if not isinstance(values[i], numeric) or i in (0, 1, 5) and isinstance(values[i], float):
                    return None
                if "e" in str(values[i]).lower():
                    return None
                values[i] = float(values[i]) if i in (4, 6) else int(values[i])
                if isinstance(values[i], float) and math.isnan(values[i]) or i in (1, 5) and abs(values[i]) >= 2**31:
                    return None
        for i in (2, 3):
            values[i] = values[i] and datetime.strptime(values[i], "%Y-%m-%d %H:%M:%S")
        return values if values[0] is not None else None
    except (ValueError, TypeError, AttributeError, csv.Error):
        return None


def check(rows, lines):
    got = {r.line_id: r for r in rows}
    assert len(got) == len(rows) == sum(not (name.endswith(".csv") and no == 1) for _, name, no, _ in lines)
    for line_id, name, no, line in lines:
        if line_id in got:
            wanted = plain_parse(name, line)
            assert [*got[line_id]][1:9] == (wanted or [None] * 8), line
            assert got[line_id].bad_line == (None if wanted else line)


def test_made_up_lines(spark):
    lines = [(i, "a.csv", i + 1, line) for i, line in enumerate(CSV_LINES)]
    lines += [(100 + i, "b.jsonl", i + 1, line) for i, line in enumerate(JSON_LINES)]
    rows = text_feed.parse_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")).collect()
    assert sum(r.bad_line is None for r in rows) == 6
    check(rows, lines)


def test_all_delivered_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = duckdb.sql(f"SELECT line_id, file_name, line_no, line FROM '{folder}/trip_text_lines.parquet'").fetchall()
    check(text_feed.text_trips_ingest(spark, folder).collect(), lines)
