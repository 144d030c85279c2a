"""Zone lookup matching: duplicate names and merge groups.

Zones are matched by a normalised name key, grouped with an aggregate on
that key and joined back, so no pairs are ever formed and a key shared by
many zones costs one group, not its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import name_key, strip_space


def name_groups(zones: DataFrame, id_col: str = "LocationID", name_col: str = "Zone") -> DataFrame:
    """Every zone with a non-empty name, its name key, group size and survivor (smallest id)."""
    keyed = zones.select(F.col(id_col), name_key(F.col(name_col)).alias("name_key")).where(
        F.col("name_key").isNotNull() & (F.col("name_key") != F.lit("")))
    groups = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("group_size"),
                                            F.min(id_col).alias("survivor_id"))
    return keyed.join(groups, "name_key").select(id_col, "name_key", "group_size", "survivor_id")


def duplicate_names(zones: DataFrame, id_col: str = "LocationID", name_col: str = "Zone") -> DataFrame:
    """Zones whose name key is shared with at least one other zone."""
    return name_groups(zones, id_col, name_col).where(F.col("group_size") > 1)


def _near_spellings(key: F.Column) -> F.Column:
    """A key and all forms of it that lack one letter; keys one slip apart share a form."""
    lacking = F.transform(F.sequence(F.lit(1), F.char_length(key)), lambda i: F.concat(
        F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.char_length(key))))
    return F.array_distinct(F.concat(F.array(key), lacking))


def resolve(zones: DataFrame, latest: DataFrame, id_col: str = "LocationID") -> DataFrame:
    """Merge zones that denote the same place, honouring steward decisions.

    Zones whose names agree but for case, spaces and punctuation form one group,
    whatever their id or borough.  A group with a member that stewards marked
    ``AUTO_MERGE`` also joins the group whose name is one slip away (a letter
    added, lost or changed), if there is one.  A zone whose latest decision is
    ``REJECT`` stays on its own.  Every other zone maps to the smallest id of
    its group.  ``latest`` holds the latest decision per record (``record_key``,
    ``last_action``).
    """
    decision = latest.select("record_key", "last_action")
    spelled = F.regexp_replace(name_key(F.col("Zone")), r"[^\p{L}\p{N}]", "")
    marked = zones.join(decision, zones[id_col].cast("string") == decision["record_key"], "left").select(
        id_col, strip_space(F.col("Zone")).alias("zone_name"), F.initcap(strip_space(F.col("Borough"))).alias("borough"),
        spelled.alias("name"), *[F.coalesce(F.col("last_action") == a, F.lit(False)).alias(c)
                                 for a, c in (("REJECT", "rejected"), ("AUTO_MERGE", "merged"))])
    alone = F.col("rejected") | F.col("name").isNull() | (F.col("name") == "")
    grouped = marked.withColumn("own", F.when(alone, F.concat(F.lit("#"), F.col(id_col).cast("string"))).otherwise(F.col("name")))
    forms = (grouped.where(~alone).groupBy("own").agg(F.max("merged").alias("merged"), F.min(id_col).alias("first"))
             .select("*", F.explode(_near_spellings(F.col("own"))).alias("form")))
    hosts = forms.where(~F.col("merged")).groupBy("form").agg(F.min(F.struct("first", "own")).alias("host"))
    moves = forms.where("merged").join(hosts, "form").groupBy("own").agg(F.min("host")["own"].alias("into"))
    placed = grouped.join(moves, "own", "left").withColumn("group_key", F.coalesce("into", "own"))
    groups = placed.groupBy("group_key").agg(
        F.min(id_col).alias("survivor_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.min_by("zone_name", F.col(id_col)).alias("merged_name"),
        F.min_by("borough", F.col(id_col)).alias("merged_borough"),
    )
    return placed.join(groups, "group_key").select(
        id_col, "survivor_id", "merged_name", "merged_borough", "group_size", "rejected")
