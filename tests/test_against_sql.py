"""Each job against the same computation written in SQL and run by DuckDB."""

import pytest

from dimhistory.plans import activity, dimension, employees, feeds, snapshots, streams, users
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (activity.events_enriched_stream, activity.EVENTS_ENRICHED_SQL),
    (users.user_cdc_quarantine, users.USER_CDC_QUARANTINE_SQL),
    (users.user_cdc_dedup, users.USER_CDC_DEDUP_SQL),
    (users.user_cdc_key_conflicts, users.USER_KEY_CONFLICTS_SQL),
    (users.user_cdc_late_arrivals, users.USER_LATE_ARRIVALS_SQL),
    (users.user_state_at_sequence, users.USER_STATE_AT_SEQUENCE_SQL),
    (users.cdc_daily_volume, users.CDC_DAILY_VOLUME_SQL),
    (users.cdc_top_users, users.CDC_TOP_USERS_SQL),
    (users.deleted_users, users.DELETED_USERS_SQL),
    (users.user_history_batch, users.USER_HISTORY_SQL),
    (users.user_state_batch, users.USER_STATE_SQL),
    (employees.scd2_expire, employees.SCD2_EXPIRE_SQL),
    (employees.changed_rows, employees.CHANGED_ROWS_SQL),
    (employees.validity_stamps, employees.VALIDITY_STAMPS_SQL),
    (employees.batch_quarantine, employees.BATCH_QUARANTINE_SQL),
    (employees.hash_rule_mismatches, employees.HASH_RULE_MISMATCHES_SQL),
    (employees.not_null_check, employees.NOT_NULL_CHECK_SQL),
    (employees.employee_source_table, employees.EMPLOYEE_SOURCE_TABLE_SQL),
    (dimension.dept_monthly_headcount, dimension.DEPT_MONTHLY_HEADCOUNT_SQL),
    (employees.identity_key, employees.IDENTITY_KEY_SQL),
    (employees.insert_columns, employees.INSERT_COLUMNS_SQL),
    (employees.dim_close_departed, employees.DIM_CLOSE_DEPARTED_SQL),
    (employees.dim_master_reconcile, employees.DIM_MASTER_RECONCILE_SQL),
    (employees.filter_predicates, employees.FILTER_PREDICATES_SQL),
    (employees.update_where, employees.UPDATE_WHERE_SQL),
    (employees.merge_conditional_update, employees.MERGE_CONDITIONAL_UPDATE_SQL),
    (employees.merge_update_all, employees.MERGE_UPDATE_ALL_SQL),
    (employees.merge_insert_all, employees.MERGE_INSERT_ALL_SQL),
    (employees.merge_delete_missing, employees.MERGE_DELETE_MISSING_SQL),
    (employees.merge_delete_matched, employees.MERGE_DELETE_MATCHED_SQL),
    (employees.merge_upsert, employees.MERGE_UPSERT_SQL),
    (employees.merge_sync, employees.MERGE_SYNC_SQL),
    (employees.table_scan, employees.TABLE_SCAN_SQL),
    (employees.typed_rows, employees.TYPED_ROWS_SQL),
    (employees.insert_values, employees.INSERT_VALUES_SQL),
    (employees.append_by_name, employees.APPEND_BY_NAME_SQL),
    (employees.derive_columns, employees.DERIVE_COLUMNS_SQL),
    (employees.update_batches_to_history, employees.BATCHES_HISTORY_SQL),
    (employees.employee_master_load, employees.EMPLOYEE_MASTER_LOAD_SQL),
    (employees.employee_master_change_feed, employees.EMPLOYEE_MASTER_CHANGE_FEED_SQL),
    (snapshots.employee_snapshot_history, snapshots.SNAPSHOT_HISTORY_SQL),
    (snapshots.employee_snapshot_state, snapshots.SNAPSHOT_STATE_SQL),
    (snapshots.employee_snapshot_change_feed, snapshots.SNAPSHOT_CHANGE_FEED_SQL),
    (snapshots.change_feed_between, snapshots.CHANGE_FEED_BETWEEN_SQL),
    (snapshots.snapshot_key_lifecycle, snapshots.SNAPSHOT_KEY_LIFECYCLE_SQL),
    (dimension.ordered_history, dimension.ORDERED_HISTORY_SQL),
    (dimension.dim_as_of_view, dimension.DIM_AS_OF_VIEW_SQL),
    (dimension.dim_current_view, dimension.DIM_CURRENT_VIEW_SQL),
    (dimension.dim_integrity_report, dimension.DIM_INTEGRITY_REPORT_SQL),
    (dimension.dim_monthly_changes, dimension.DIM_MONTHLY_CHANGES_SQL),
    (dimension.dim_attribute_changes, dimension.DIM_ATTRIBUTE_CHANGES_SQL),
    (dimension.dim_collapse_noop_versions, dimension.DIM_COLLAPSE_NOOP_VERSIONS_SQL),
    (dimension.dim_to_change_events, dimension.DIM_TO_CHANGE_EVENTS_SQL),
    (dimension.timesheet_version_lookup, dimension.TIMESHEET_VERSION_LOOKUP_SQL),
    (dimension.hours_by_dept_as_of, dimension.HOURS_BY_DEPT_AS_OF_SQL),
    (dimension.late_fact_restatement, dimension.LATE_FACT_RESTATEMENT_SQL),
    (feeds.except_columns, feeds.EXCEPT_COLUMNS_SQL),
    (feeds.cast_to_schema, feeds.CAST_TO_SCHEMA_SQL),
    (feeds.employee_feed_dim_by_commit, feeds.FEED_DIM_BY_COMMIT_SQL),
    (feeds.employee_feed_current, feeds.FEED_CURRENT_SQL),
    (feeds.source_state_at_version, feeds.SOURCE_STATE_AT_VERSION_SQL),
    (feeds.feed_net_changes, feeds.FEED_NET_CHANGES_SQL),
    (feeds.feed_consistency_check, feeds.FEED_CONSISTENCY_CHECK_SQL),
    (streams.user_cdc_raw_ingest, users.USER_CDC_RAW_SQL),
    (streams.user_history_stream_scd2, users.USER_HISTORY_SQL),
    (streams.user_state_stream_scd1, users.USER_STATE_SQL),
    (users.user_erasure, users.USER_ERASURE_SQL),
    (activity.activity_history, activity.ACTIVITY_HISTORY_SQL),
    (activity.activity_history_with_deletes, activity.ACTIVITY_HISTORY_WITH_DELETES_SQL),
    (activity.activity_current_state, activity.ACTIVITY_CURRENT_STATE_SQL),
    (activity.activity_history_stream, activity.ACTIVITY_HISTORY_SQL),
    (activity.events_raw_stream, activity.EVENTS_RAW_SQL),
    (activity.events_enriched_table, activity.EVENTS_ENRICHED_SQL),
]

# Jobs that must fail on the odd tables: an id given twice with different
# values in one snapshot or one commit stops them, by design.
FAILS_ON_ODD = {
    snapshots.employee_snapshot_history, snapshots.employee_snapshot_state,
    snapshots.employee_snapshot_change_feed, snapshots.change_feed_between,
    feeds.employee_feed_dim_by_commit, feeds.employee_feed_current,
    feeds.source_state_at_version, feeds.feed_net_changes,
}


def _check(spark, job, sql, scale):
    folder = data_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    expected = duck_rows(duck(folder), sql)
    assert_same_rows(got, expected, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, job, sql):
    _check(spark, job, sql, "sf0.001")


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] not in FAILS_ON_ODD],
                         ids=[c[0].__name__ for c in CASES if c[0] not in FAILS_ON_ODD])
def test_matches_sql_on_odd_rows(spark, job, sql):
    _check(spark, job, sql, "odd")


@pytest.mark.parametrize("job", sorted(FAILS_ON_ODD, key=lambda f: f.__name__),
                         ids=lambda f: f.__name__)
def test_conflicting_rows_fail_the_job(spark, job):
    with pytest.raises(Exception):
        job(spark, data_dir("odd")).collect()


def test_ordered_history_order(spark):
    rows = dimension.ordered_history(spark, data_dir("sf0.001")).collect()
    keys = [(r.id, r.valid_from, r.surrogate_id) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("job,sql", [(dimension.timesheet_version_lookup, dimension.TIMESHEET_VERSION_LOOKUP_SQL),
                                     (dimension.late_fact_restatement, dimension.LATE_FACT_RESTATEMENT_SQL)],
                         ids=["timesheet_version_lookup", "late_fact_restatement"])
def test_lookup_without_broadcast_of_overlapping_ids(spark, job, sql):
    # The odd tables hold employees with overlapping versions; without
    # broadcasts their facts are filtered by a shuffle join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _check(spark, job, sql, "odd")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
