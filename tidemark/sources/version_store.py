"""Every delivered version of keyed rows, in many small pieces or, once compacted, in few large files.

Each delivery's rows lie in a folder of their own and merging one rewrites nothing,
so its cost depends on the delivery alone.  Which version of a row is current is a maximum over the
delivery order, worked out on reading; deliveries can therefore be merged,
withdrawn and compacted in any sequence with the same result.

Every change becomes visible with one small commit: a delivery with its line in the
ledger, a withdrawal and a compaction with theirs beside it.  A stop before
the commit leaves files that no reader looks at and the next attempt replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import storage
from tidemark.sources.ledger import RUN_COL, DeliveryLedger

DELIVERED = "delivered_ts"
CURRENT = "is_current"
BATCH = "batch_id"
FOLDER = "delivery"
#: Versions that one task sorts at most; more of them make more tasks.
TASK_ROWS = 1_000_000


def _with(schema: StructType, name: str, kind: str) -> StructType:
    return StructType(list(schema.fields)).add(name, kind)


class VersionStore:
    """Versions of rows with ``schema``, keyed by ``key`` and ``batch_id``, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType):
        self.spark, self.root, self.key, self.columns = spark, root, key, schema.fieldNames()
        self.stored_schema = _with(schema, DELIVERED, "timestamp")
        self.ledger = DeliveryLedger(spark, f"{root}/_ledger")

    def land(self, rows: DataFrame) -> None:
        """Store deliveries' rows with their ``delivered_ts``, a folder each; visible once the ledger holds the delivery.

        Replaces what a stopped attempt left of these deliveries and nothing else.
        """
        placed = rows.select(*self.columns, DELIVERED, F.col(BATCH).alias(FOLDER)).hint("rebalance", FOLDER)
        storage.overwrite(placed, f"{self.root}/versions", partition_by=[FOLDER], dynamic=True)

    def withdraw(self, batch_id: int) -> None:
        """Leave a delivery out from now on, as if it had never been merged."""
        if self._withdrawn().where(F.col(BATCH) == F.lit(batch_id)).isEmpty():
            self._note("_withdrawn", f"{BATCH} long", (batch_id,))

    def versions(self) -> DataFrame:
        """All versions of all deliveries but withdrawn ones, with their ``delivered_ts``; copies within a delivery may repeat."""
        generation, covered, _ = self._compaction()
        rows = self.spark.createDataFrame([], self.stored_schema)
        if self.ledger.last_run() > covered:
            recent = self.ledger.entries().where(F.col(RUN_COL) > F.lit(covered)).select(F.col(BATCH).alias(FOLDER))
            rows = (storage.read(self.spark, f"{self.root}/versions", schema=_with(self.stored_schema, FOLDER, "long"))
                    .join(recent, FOLDER, "left_semi").drop(FOLDER))
        if generation:
            rows = self._compacted(generation).drop(CURRENT).unionByName(rows)
        return rows.join(self._withdrawn(), BATCH, "left_anti").select(*self.stored_schema.fieldNames())

    def current(self) -> DataFrame:
        """Each key's row from its latest delivery (greatest time, then id); read without a shuffle right after compaction."""
        generation, covered, withdrawals = self._compaction()
        if generation and (covered, withdrawals) == self._state():
            return self._compacted(generation).where(CURRENT).select(*self.columns)
        row = F.max_by(F.struct(*self.columns), F.struct(DELIVERED, BATCH)).alias("row")
        return self._by_key().groupBy(self.key).agg(row).select("row.*")

    def flagged(self) -> DataFrame:
        """One row per key and delivery with ``is_current``: whether it is the key's latest version."""
        place = F.struct(DELIVERED, BATCH)
        return (self._by_key().dropDuplicates([self.key, BATCH])
                .withColumn(CURRENT, place == F.max(place).over(Window.partitionBy(self.key))))

    def compact(self) -> bool:
        """Rewrite everything into few large files; returns whether there was anything to do.

        Readers keep to the old files until the new ones are complete.  The old
        files are not deleted, since a reader may still hold them; once no
        reader does, the owner of the folder can remove what ``outdated`` lists.
        """
        generation, *done = self._compaction()
        state = self._state()
        if tuple(done) == state:
            return False
        storage.overwrite(self.flagged(), f"{self.root}/compacted/generation={generation + 1}")
        self._note("_compactions", "generation long, covered long, withdrawals long", (generation + 1, *state))
        return True

    def outdated(self) -> list[str]:
        """Folders that a compaction has replaced."""
        generation, covered, _ = self._compaction()
        merged = self.ledger.entries().where(F.col(RUN_COL) <= F.lit(covered)).orderBy(RUN_COL).collect()
        return ([f"{self.root}/versions/{FOLDER}={delivery.batch_id}" for delivery in merged]
                + [f"{self.root}/compacted/generation={old}" for old in range(1, generation)])

    def _by_key(self) -> DataFrame:
        """All versions, those of a key together, in enough tasks that none needs more memory as the store grows."""
        rows = self.versions()
        tasks = rows.count() // TASK_ROWS + 1
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(self.key) if tasks <= usual else rows.repartition(tasks, self.key)

    def _compacted(self, generation: int) -> DataFrame:
        return storage.read(self.spark, f"{self.root}/compacted/generation={generation}",
                            schema=_with(self.stored_schema, CURRENT, "boolean"))

    def _state(self) -> tuple[int, int]:
        return self.ledger.last_run(), self._withdrawn().count()

    def _compaction(self) -> tuple[int, int, int]:
        """(generation, last run it covers, withdrawals it took into account) of the latest compaction, zeros before the first."""
        path = f"{self.root}/_compactions"
        if not storage.exists(self.spark, path):
            return 0, 0, 0
        return tuple(storage.read(self.spark, path).orderBy(F.desc("generation")).first())

    def _withdrawn(self) -> DataFrame:
        path = f"{self.root}/_withdrawn"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], f"{BATCH} long")
        return storage.read(self.spark, path).distinct()

    def _note(self, name: str, schema: str, row: tuple) -> None:
        storage.append_row(self.spark, f"{self.root}/{name}", schema, row)
