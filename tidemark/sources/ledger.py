"""A durable ledger of processed deliveries, for restartable incremental jobs.

An incremental job works in numbered runs.  Run ``k`` writes its outputs into the
folder ``load_run=k`` of each table (replacing whatever an interrupted attempt at
run ``k`` left there), and only then are its deliveries appended to the ledger.
Deliveries that wait together are written and committed together, so the number of
Spark jobs does not grow with the number of deliveries.

A stop at any point is therefore harmless: outputs of an uncommitted run
are invisible to ``committed`` readers and are replaced by the retry, and a
rerun after a finished job finds nothing pending and writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import storage

RUN_COL = "load_run"
LEDGER_SCHEMA = f"batch_id long, file_name string, {RUN_COL} long"


class DeliveryLedger:
    """Processed deliveries of one incremental job, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """(batch_id, file_name, load_run) of every committed delivery; empty before the first run."""
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return storage.read(self.spark, self.path)

    def last_run(self) -> int:
        """Number of the last committed run, 0 before the first.

        The ledger holds one row per delivery, so this aggregate reads a
        table that grows with deliveries, not with rows.
        """
        return int(self.entries().agg(F.max(RUN_COL)).first()[0] or 0)

    def pending(self, deliveries: DataFrame) -> list[Row]:
        """Deliveries not yet committed (batch_id, file_name, delivered_us), by time, then id.  One small row per file."""
        return (deliveries.select("batch_id", "file_name", F.unix_micros("delivered_ts").alias("delivered_us"))
                .join(self.entries().select("batch_id"), "batch_id", "left_anti")
                .orderBy("delivered_us", "batch_id").collect())

    def files(self, deliveries: Sequence[Row]) -> set[str]:
        """Those file names of ``deliveries`` that were processed before."""
        names = self.spark.createDataFrame([(d.file_name,) for d in deliveries], "file_name string")
        return {row[0] for row in self.entries().join(F.broadcast(names), "file_name", "left_semi").select("file_name").distinct().collect()}

    def commit(self, runs: Sequence[tuple[Row, int]]) -> None:
        """Record deliveries with their runs in one file; this is the commit point of all of them.

        A delivery that adds nothing is recorded under the run before it, so the
        next one that does gets a fresh number.
        """
        if runs:
            rows = [(delivery.batch_id, delivery.file_name, run) for delivery, run in runs]
            self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def committed(df: DataFrame, last_run: int) -> DataFrame:
    """Rows of a run-partitioned output that belong to committed runs."""
    return df.where(F.col(RUN_COL) <= F.lit(last_run))


def write_run(df: DataFrame, path: str, run: int) -> None:
    """Write one run's rows, replacing only what that run wrote before, even by no rows at all."""
    storage.overwrite(df, f"{path}/{RUN_COL}={run}")


def write_runs(df: DataFrame, path: str) -> None:
    """Write rows of several runs by their ``load_run``, replacing only what the runs among them wrote before.

    Rows of a run are brought together first, which leaves few files; large runs are still written by several tasks.
    """
    storage.overwrite(df.hint("rebalance", RUN_COL), path, partition_by=[RUN_COL], dynamic=True)
