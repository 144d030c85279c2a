"""Declarative quality rules.

A rule is a reason code and a boolean Column that is TRUE when a row breaks
it.  A rule fires only when its test is TRUE: a NULL operand (or NaN, which
Spark orders above every number) never fires it.  Rules are plain
expressions, so a rule set works on any schema and the whole check runs as
one projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import as_column

REASONS_COL = "dq_failure_reasons"
STATUS_COL = "dq_status"
PASS = "PASS"
FAIL = "FAIL"


@dataclass(frozen=True)
class Rule:
    """A reason code and the predicate that is TRUE when a row breaks the rule."""

    code: str
    violated: Column

    def fired(self) -> Column:
        """TRUE when the rule fires, FALSE otherwise (never NULL)."""
        return F.coalesce(self.violated, F.lit(False))


def missing(code: str, column) -> Rule:
    """Fires when the value is NULL."""
    return Rule(code, as_column(column).isNull())


def not_positive(code: str, column) -> Rule:
    """Fires when the value is zero or less."""
    return Rule(code, as_column(column) <= F.lit(0))


def negative(code: str, column) -> Rule:
    """Fires when the value is below zero; zero passes."""
    return Rule(code, as_column(column) < F.lit(0))


def not_before(code: str, start, end) -> Rule:
    """Fires when ``start`` is at or after ``end``; equal values fire."""
    return Rule(code, as_column(start) >= as_column(end))


def reasons(rules: list[Rule]) -> Column:
    """Codes of all fired rules, in rule order; an empty array when none fires.

    Built as a concatenation of one-element arrays so it stays inside
    generated code (no lambda, no NULL elements, never NULL).
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(rule.fired(), F.array(F.lit(rule.code))).otherwise(empty) for rule in rules]
    return F.concat(*parts) if parts else empty


def any_fired(rules: list[Rule]) -> Column:
    """TRUE when at least one rule fires; never NULL."""
    out = F.lit(False)
    for rule in rules:
        out = out | rule.fired()
    return out


def status(rules: list[Rule]) -> Column:
    """``'FAIL'`` when any rule fires, else ``'PASS'``; never NULL."""
    return F.when(any_fired(rules), F.lit(FAIL)).otherwise(F.lit(PASS))


# Reason codes of the seven trip rules, in the order they appear in the reasons array.
MISSING_PICKUP_TIME = "MISSING_PICKUP_TIME"
MISSING_DROPOFF_TIME = "MISSING_DROPOFF_TIME"
INVALID_PASSENGER_COUNT = "INVALID_PASSENGER_COUNT"
INVALID_DISTANCE = "INVALID_DISTANCE"
NEGATIVE_FARE = "NEGATIVE_FARE"
NEGATIVE_TOTAL = "NEGATIVE_TOTAL"
PICKUP_AFTER_DROPOFF = "PICKUP_AFTER_DROPOFF"

TRIP_RULE_CODES = (
    MISSING_PICKUP_TIME,
    MISSING_DROPOFF_TIME,
    INVALID_PASSENGER_COUNT,
    INVALID_DISTANCE,
    NEGATIVE_FARE,
    NEGATIVE_TOTAL,
    PICKUP_AFTER_DROPOFF,
)


def trip_rules(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime",
               passengers: str = "passenger_count", distance: str = "trip_distance",
               fare: str = "fare_amount", total: str = "total_amount") -> list[Rule]:
    """The seven rules for metered taxi trips, in reason order."""
    return [
        missing(MISSING_PICKUP_TIME, pickup),
        missing(MISSING_DROPOFF_TIME, dropoff),
        not_positive(INVALID_PASSENGER_COUNT, passengers),
        not_positive(INVALID_DISTANCE, distance),
        negative(NEGATIVE_FARE, fare),
        negative(NEGATIVE_TOTAL, total),
        not_before(PICKUP_AFTER_DROPOFF, pickup, dropoff),
    ]


def rule_by_code(rules: list[Rule], code: str) -> Rule:
    """Look a rule up by its reason code."""
    for rule in rules:
        if rule.code == code:
            return rule
    raise KeyError(code)
