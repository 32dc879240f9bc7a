"""Every job compared with a DuckDB statement of its result over the same tables."""

import pytest

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from tidewater.plans import (broker_jobs, custom_jobs, ingest_jobs, sensor_reports, sql_jobs,
                             text_jobs, upsert_jobs)

BATCH = [
    (sensor_reports.project_id, sensor_reports.PROJECT_ID_SQL),
    (sensor_reports.conditional_expand, sensor_reports.CONDITIONAL_EXPAND_SQL),
    (sensor_reports.rolling_sum_first_ts, sensor_reports.ROLLING_SUM_FIRST_TS_SQL),
    (sensor_reports.rolling_sum_last_ts, sensor_reports.ROLLING_SUM_LAST_TS_SQL),
    (sensor_reports.rolling_sum_first_ts_final, sensor_reports.ROLLING_SUM_FIRST_TS_FINAL_SQL),
    (sensor_reports.rolling_sum_last_ts_final, sensor_reports.ROLLING_SUM_LAST_TS_FINAL_SQL),
    (sensor_reports.level_alert_both_above, sensor_reports.LEVEL_ALERT_BOTH_ABOVE_SQL),
    (sensor_reports.level_alert_jump, sensor_reports.LEVEL_ALERT_JUMP_SQL),
    (sensor_reports.sliding_count_window, sensor_reports.SLIDING_COUNT_WINDOW_SQL),
    (sensor_reports.tumbling_count_window, sensor_reports.TUMBLING_COUNT_WINDOW_SQL),
    (sensor_reports.tumbling_reduce, sensor_reports.TUMBLING_REDUCE_SQL),
    (sensor_reports.tumbling_aggregate, sensor_reports.TUMBLING_AGGREGATE_SQL),
    (sensor_reports.tumbling_contents_report, sensor_reports.TUMBLING_CONTENTS_SQL),
    (sensor_reports.sliding_contents, sensor_reports.SLIDING_CONTENTS_SQL),
    (sensor_reports.sliding_value_counts, sensor_reports.SLIDING_VALUE_COUNTS_SQL),
    (sensor_reports.sliding_top_n, sensor_reports.SLIDING_TOP_N_SQL),
    (sensor_reports.session_window, sensor_reports.SESSION_WINDOW_SQL),
    (sensor_reports.late_row_audit, sensor_reports.LATE_ROW_AUDIT_SQL),
    (sensor_reports.late_window_corrections, sensor_reports.LATE_WINDOW_CORRECTIONS_SQL),
    (ingest_jobs.parse_rejects, ingest_jobs.PARSE_REJECTS_SQL),
    (ingest_jobs.merge_streams, ingest_jobs.MERGE_STREAMS_SQL),
    (broker_jobs.dedupe_kafka_records, broker_jobs.DEDUPE_KAFKA_RECORDS_SQL),
    (upsert_jobs.sensor_sql_to_jdbc_job, upsert_jobs.SENSOR_UPSERT_SQL),
    (upsert_jobs.user_upsert, upsert_jobs.USER_UPSERT_SQL),
    (upsert_jobs.user_history_job, upsert_jobs.USER_HISTORY_SQL),
    (sql_jobs.sql_view_select, sql_jobs.SQL_VIEW_SELECT_SQL),
    (sql_jobs.sql_group_sum, sql_jobs.SQL_GROUP_SUM_SQL),
    (text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    (text_jobs.word_count_final, text_jobs.WORD_COUNT_FINAL_SQL),
    (text_jobs.word_count_running, text_jobs.WORD_COUNT_RUNNING_SQL),
    (custom_jobs.record_levels, custom_jobs.RECORD_LEVELS_SQL),
    (custom_jobs.custom_reduce, custom_jobs.CUSTOM_REDUCE_SQL),
    (custom_jobs.custom_window_process, custom_jobs.CUSTOM_WINDOW_PROCESS_SQL),
]

# Columns whose wording is free-form text rather than data.
FREE_TEXT = {"report", "reason"}


def _check(spark, fn, sql, scale):
    base = data_dir(scale)
    df = fn(spark, base)
    cols = [c for c in df.columns if c not in FREE_TEXT]
    assert_same_rows(spark_rows(df, cols), duck_rows(sql, base, cols))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", BATCH, ids=[f.__name__ for f, _ in BATCH])
def test_batch_job_matches_sql(spark, fn, sql, scale):
    _check(spark, fn, sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_process_emits_every_window(spark, scale):
    _check(spark, custom_jobs.keyed_process, sensor_reports.SLIDING_TOP_N_SQL, scale)


def test_custom_window_aggregate_matches_sql(spark):
    base = data_dir("odd")
    sql = custom_jobs._ARRIVAL_WINDOWS_SQL + """
        SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
               count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min,
               max(vc) AS vc_max, avg(vc) AS vc_mean
        FROM b GROUP BY id, ws"""
    df = custom_jobs.custom_window_aggregate(spark, base)

    def rounded(rows):
        return [r[:-1] + (None if r[-1] is None else round(r[-1], 9),) for r in rows]
    assert_same_rows(rounded(spark_rows(df)), rounded(duck_rows(sql, base, df.columns)))
