"""Every query with reference SQL matches DuckDB on the smallest scale and on odd rows."""

import pytest

from oracle import differences, duckdb_over
from tidemark.plans import daily_quality as dq
from tidemark.plans import decisions as dc
from tidemark.plans import deliveries as dl
from tidemark.plans import feed_changes as fc
from tidemark.plans import feed_quality as fq
from tidemark.plans import loads as ld
from tidemark.plans import master_data as md
from tidemark.plans import pipeline as pl
from tidemark.plans import trip_checks as tc

CASES = [
    (tc.missing_pickup_flags, tc.MISSING_PICKUP_FLAGS_SQL),
    (tc.missing_dropoff_flags, tc.MISSING_DROPOFF_FLAGS_SQL),
    (tc.passenger_count_flags, tc.PASSENGER_COUNT_FLAGS_SQL),
    (tc.distance_flags, tc.DISTANCE_FLAGS_SQL),
    (tc.negative_fare_flags, tc.NEGATIVE_FARE_FLAGS_SQL),
    (tc.negative_total_flags, tc.NEGATIVE_TOTAL_FLAGS_SQL),
    (tc.time_order_flags, tc.TIME_ORDER_FLAGS_SQL),
    (tc.trip_reasons, tc.TRIP_REASONS_SQL),
    (tc.trip_status, tc.TRIP_STATUS_SQL),
    (tc.pass_rows, tc.PASS_ROWS_SQL),
    (tc.quarantined_rows, tc.QUARANTINED_ROWS_SQL),
    (tc.validate_split, tc.VALIDATE_SPLIT_SQL),
    (dq.quality_completeness, dq.DAILY_COMPLETENESS_SQL),
    (dq.quality_accuracy, dq.DAILY_ACCURACY_SQL),
    (dq.quality_timeliness, dq.DAILY_TIMELINESS_SQL),
    (dq.quality_consistency, dq.DAILY_CONSISTENCY_SQL),
    (dq.quality_scorecard, dq.DAILY_SCORECARD_SQL),
    (dq.accuracy_all_failures, dq.DAILY_ACCURACY_ALL_DATES_SQL),
    (dq.failure_reasons_daily, dq.DAILY_FAILURE_REASONS_SQL),
    (dq.consistency_zone_reference, dq.DAILY_ZONE_REFERENCE_CONSISTENCY_SQL),
    (dq.timeliness_ingestion_lag, dq.DAILY_INGESTION_LAG_SQL),
    (dq.quality_by_vendor_daily, dq.DAILY_VENDOR_FAILURE_SQL),
    (dq.top_pickup_zones_daily, dq.DAILY_TOP_PICKUP_ZONES_SQL),
    (dq.quality_by_zone, dq.ZONE_OUTCOME_SQL),
    (dq.orders_customer_consistency, dq.ORDERS_CUSTOMER_CONSISTENCY_SQL),
    (dq.lineitem_supplier_consistency, dq.LINEITEM_SUPPLIER_CONSISTENCY_SQL),
    (md.master_build, md.MASTER_BUILD_SQL),
    (md.location_master_build, md.LOCATION_MASTER_SQL),
    (md.audit_auto_create, md.AUTO_CREATE_EVENTS_SQL),
    (md.steward_activity_log, md.RECORDED_ACTIONS_SQL),
    (md.master_audit_reconcile, md.MASTER_AUDIT_RECONCILE_SQL),
    (md.steward_action_normalize, md.STEWARD_ACTION_NORMALIZE_SQL),
    (md.steward_latest_action, md.STEWARD_LATEST_ACTION_SQL),
    (md.steward_activity_daily, md.STEWARD_ACTIVITY_DAILY_SQL),
    (md.zone_name_duplicates, md.ZONE_NAME_DUPLICATES_SQL),
    (ld.ingest_stamp, ld.STAMPED_TRIPS_SQL),
    (ld.bronze_ingest, ld.STAMPED_TRIPS_SQL),
    (ld.table_append, ld.TRIPS_TWICE_SQL),
    (ld.table_overwrite, ld.SMALLEST_BATCH_SQL),
    (ld.table_schema_evolution, ld.SCHEMA_EVOLUTION_SQL),
    (ld.quality_by_batch, ld.BATCH_OUTCOME_SQL),
    (ld.late_rows_by_batch, ld.LATE_ROWS_SQL),
    (ld.redelivered_files, ld.REDELIVERED_FILES_SQL),
    (ld.failure_reasons_by_batch, ld.BATCH_FAILURE_REASONS_SQL),
    (dl.trips_exact_dedup, dl.DISTINCT_TRIPS_SQL),
    (dl.trips_latest_version, dl.CURRENT_TRIPS_SQL),
    (dl.trip_versions_compaction, dl.TRIP_VERSIONS_SQL),
    (dl.silver_current_trips, dl.CURRENT_VALIDATED_SQL),
    (dl.quality_accuracy_current, dl.CURRENT_ACCURACY_SQL),
    (dl.review_verdict_vs_status, dl.VERDICT_STATUS_SQL),
    (dl.ingest_skip_empty, dl.DELIVERY_STAMPED_SQL),
    (dl.bronze_ingest_once_per_file, dl.FIRST_DELIVERY_PER_FILE_SQL),
    (dl.master_incremental_upsert, dl.INCREMENTAL_MASTER_SQL),
    (dl.date_partition_rebuild, dq.DAILY_ACCURACY_SQL),
    (fc.delivery_change_feed, fc.CHANGE_FEED_SQL),
    (fc.delivery_withdrawal, fc.WITHDRAWN_TRIPS_SQL),
    (dc.quarantine_resolution, dc.QUARANTINE_RESOLUTION_SQL),
    (dc.location_master_history, dc.MASTER_HISTORY_SQL),
    (dc.trip_location_state, dc.TRIP_LOCATION_STATE_SQL),
    (fq.billing_total_mismatches, fq.TOTAL_MISMATCHES_SQL),
    (fq.vendor_feed_outages, fq.FEED_OUTAGES_SQL),
    (fq.quality_subtotals, fq.QUALITY_SUBTOTALS_SQL),
    (fq.daily_failure_trend, fq.FAILURE_TREND_SQL),
    (pl.trip_quality_batch_run, pl.RUN_TABLE_COUNTS_SQL),
    (pl.catalog_publish, pl.RUN_TABLE_COUNTS_SQL),
    (pl.run_reconciliation, pl.RECONCILIATION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    diff = differences(query(spark, folder), duckdb_over(folder), sql)
    assert not diff, diff
