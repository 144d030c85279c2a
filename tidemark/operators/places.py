"""Resolve location records of several source systems into places.

Two records denote the same place if they lie close together and their names
are spelled alike.  Records with one spelling in one grid square are merged
first.  Spellings then meet through the forms they take when one letter is left
out: names one slip apart share such a form.  Records are linked to the first
one of a form rather than to each other, so no pairs are formed however many
records a place has, and places are the connected components of these links.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import name_key
from tidemark.operators.components import connected_components
from tidemark.sources.storage import stored

#: Records of a place lie within this many metres along each axis.
REACH_M = 100
#: Last words that sources abbreviate.
ABBREVIATIONS = {"gdns": "gardens", "hts": "heights", "ldg": "landing", "pk": "park", "sq": "square", "ter": "terrace",
                 "vlg": "village", "xing": "crossing"}
_ACCENTED, _PLAIN = "áàâäãåçéèêëíìîïñóòôöõúùûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"
#: Sources by how far their names are trusted, best first; others come last.
TRUSTED = ("city-registry", "dispatch", "meter-vendor", "manual-entry")


def spelling(name: Column) -> Column:
    """A place name for matching: no accents, case, blanks or marks, last word written out; NULL if nothing is left."""
    plain = F.translate(name_key(name), _ACCENTED, _PLAIN)
    for short, full in ABBREVIATIONS.items():
        plain = F.regexp_replace(plain, rf"\b{short}\.?$", full)
    return F.nullif(F.regexp_replace(plain, r"[^\p{L}\p{N}]", ""), F.lit(""))


def spelling_forms(name: Column) -> Column:
    """A spelling and all forms of it that lack one letter."""
    lacking = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.array_append(lacking, name))


def spelling_links(variants: DataFrame) -> DataFrame:
    """Links (left, right) between ``variants`` (first, name, x, y) that are near each other and one slip apart.

    ``x`` and ``y`` count grid squares.  Squares are joined in twos, in both
    ways along each axis, so neighbours always share one of the four grids.
    Few spellings fit one form, so its group stays small.
    """
    grids = F.array(*[F.struct(F.lit(2 * a + b).alias("grid"), F.floor((F.col("x") + a) / 2).alias("x"),
                               F.floor((F.col("y") + b) / 2).alias("y")) for a, b in product((0, 1), repeat=2)])
    keys = (variants.select("first", F.explode(spelling_forms(F.col("name"))).alias("form"), grids.alias("grids"))
            .select("first", "form", F.explode("grids").alias("at"))
            .groupBy(F.xxhash64("at", "form").alias("key")).agg(F.collect_set("first").alias("members"))
            .where(F.size("members") > 1))
    return keys.select(F.array_min("members").alias("left"), F.explode("members").alias("right")).where(
        "left <> right").distinct()


def resolve_places(records: DataFrame, reach_m: int = REACH_M, id_col: str = "location_record_id") -> DataFrame:
    """One row per record: its id and ``place_id``, the smallest record id of its place.

    A record without a position joins the place that bears its name, if there
    is only one.  A record without a name is a place of its own.
    """
    keyed = records.select(F.col(id_col).alias("id"), spelling(F.col("name")).alias("name"),
                           F.floor(F.col("east_m") / reach_m).alias("x"), F.floor(F.col("north_m") / reach_m).alias("y"))
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    variants = stored(keyed.where(located & F.col("name").isNotNull())
                      .groupBy("name", "x", "y").agg(F.min("id").alias("first")), "place-variants")
    roots = connected_components(spelling_links(variants))
    places = stored(variants.join(roots, F.col("first") == F.col("node"), "left")
                    .select("name", "x", "y", F.coalesce("root", "first").alias("place")), "places")
    named = (places.groupBy("name").agg(F.min("place").alias("place"), F.max("place").alias("other"))
             .where("place = other").drop("other"))
    placed = keyed.where(located).join(places, ["name", "x", "y"], "left")
    adrift = keyed.where(~located).join(named, "name", "left")
    found = placed.select("id", "place").unionByName(adrift.select("id", "place"))
    # An adrift record may have the smallest id of its place, so places are named last.
    names = found.where("place is not null").groupBy("place").agg(F.min("id").alias("place_id"))
    return found.join(names, "place", "left").select(F.col("id").alias(id_col), F.coalesce("place_id", "id").alias("place_id"))


def golden_records(records: DataFrame, resolved: DataFrame, id_col: str = "location_record_id") -> DataFrame:
    """One row per place: how many records it has, and the best name, borough and position.

    Each value comes from the most trusted source that gives it, the latest
    record first.
    """
    rank = F.lit(0)
    for place, source in enumerate(reversed(TRUSTED), start=1):
        rank = F.when(F.col("source_system") == source, place).otherwise(rank)
    order = F.struct(rank, "updated_ts", id_col)

    def best(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), order))

    position = F.when(F.col("east_m").isNotNull() & F.col("north_m").isNotNull(), F.struct("east_m", "north_m"))
    return (records.join(resolved, id_col).groupBy("place_id")
            .agg(F.count(F.lit(1)).alias("records"), best(F.nullif(F.trim("name"), F.lit(""))).alias("name"),
                 best(F.initcap(F.trim("borough"))).alias("borough"), best(position).alias("at"))
            .select("place_id", "records", "name", "borough", "at.east_m", "at.north_m"))


def steward_agreement(resolved: DataFrame, reviews: DataFrame, id_col: str = "location_record_id") -> DataFrame:
    """Reviewed pairs per latest steward verdict: how many there are, and how many were put into one place."""
    pair = F.struct(F.least("left_id", "right_id").alias("a"), F.greatest("left_id", "right_id").alias("b"))
    latest = reviews.groupBy(pair.alias("pair")).agg(
        F.max_by("verdict", F.struct("reviewed_ts", "match_review_id")).alias("verdict"))
    sides = [resolved.select(F.col(id_col).alias(side), F.col("place_id").alias(f"place_{side}")) for side in "ab"]
    return (latest.select("pair.*", "verdict").join(sides[0], "a").join(sides[1], "b")
            .groupBy("verdict").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("place_a") == F.col("place_b")).alias("merged_pairs")))
