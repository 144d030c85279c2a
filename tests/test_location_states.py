"""A location's state follows its latest decision, however late an older one is logged; the actions are made up for the test."""

import os

from tidemark.streaming import location_states as ls


def test_late_and_retried_decisions_change_nothing(spark, workdir):
    actions = spark.sql("""SELECT * FROM VALUES (1L, 'location_master', ' 7', 'Approve ', TIMESTAMP'2025-01-01 00:00:00'),
      (2L, 'location_master', '7', 'REJECT', TIMESTAMP'2025-01-03 00:00:00'), (3L, 'location_master', '7', 'fixed', TIMESTAMP'2025-01-02 00:00:00'),
      (4L, 'location_master', '8', 'REJECT', TIMESTAMP'2025-01-02 00:00:00'), (5L, 'taxi_trips', '7', 'FIXED', TIMESTAMP'2025-02-01 00:00:00')
      AS t(action_id, entity_name, record_id, action, action_ts)""")
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    for upload, written in enumerate(([1], [2, 2, 5, 99], [3, 1], [4, 2])):
        rows = spark.createDataFrame([(10 * upload + i, action, upload) for i, action in enumerate(written)],
                                     "log_write_id long, action_id long, log_batch_id long").selectExpr(
            "*", f"timestamp'2025-03-0{upload + 1} 00:00:00' AS written_ts")
        rows.coalesce(1).write.parquet(f"{landing}/u{upload}")
        stream = spark.readStream.schema(rows.schema).parquet(f"{landing}/*")
        for _ in range(2):
            ls.publish_state_changes(stream, actions, f"{out}/changes", f"{out}/_checkpoint").awaitTermination()
    got = [(r.record_id, r.log_batch_id, r.lifecycle_state, r.confidence_score, r.decided_ts.day)
           for r in spark.read.parquet(f"{out}/changes").orderBy("written_ts").collect()]
    assert got == [("7", 0, "ACTIVE", 1.0, 1), ("7", 1, "REJECTED", 0.0, 3), ("8", 3, "REJECTED", 0.0, 2)]
