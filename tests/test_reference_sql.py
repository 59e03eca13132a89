import pytest

from cardflow.plans import events, feed, topic
from tests.sqlcheck import duck, rows_of_spark, rows_of_sql

CASES = [
    (feed.window_counts, feed.WINDOW_COUNTS_SQL),
    (feed.window_counts_daily, feed.WINDOW_COUNTS_DAILY_SQL),
    (feed.window_amount_sums, feed.WINDOW_AMOUNT_SUMS_SQL),
    (feed.window_totals, feed.WINDOW_TOTALS_SQL),
    (feed.burst_windows, feed.BURST_WINDOWS_SQL),
    (feed.busiest_accounts, feed.BUSIEST_ACCOUNTS_SQL),
    (feed.account_daily_activity, feed.ACCOUNT_DAILY_ACTIVITY_SQL),
    (feed.fraud_alerts, feed.FRAUD_ALERTS_SQL),
    (feed.fraud_alerts_thresholds, feed.FRAUD_ALERTS_THRESHOLDS_SQL),
    (feed.fraud_alerts_max_gap, feed.FRAUD_ALERTS_MAX_GAP_SQL),
    (feed.fraud_flag_state, feed.FRAUD_FLAG_STATE_SQL),
    (feed.alerts_per_account, feed.ALERTS_PER_ACCOUNT_SQL),
    (feed.alert_counts_daily, feed.ALERT_COUNTS_DAILY_SQL),
    (feed.alert_gap_histogram, feed.ALERT_GAP_HISTOGRAM_SQL),
    (feed.alert_window_activity, feed.ALERT_WINDOW_ACTIVITY_SQL),
    (feed.late_rows, feed.LATE_ROWS_SQL),
    (feed.reported_transactions, feed.REPORTED_TRANSACTIONS_SQL),
    (feed.fraud_rule_evaluation, feed.FRAUD_RULE_EVALUATION_SQL),
    (feed.fraud_threshold_grid, feed.FRAUD_THRESHOLD_GRID_SQL),
    (feed.rule_recall_by_reason, feed.RULE_RECALL_BY_REASON_SQL),
    (feed.window_counts_late_exact, feed.WINDOW_COUNTS_LATE_EXACT_SQL),
    (feed.watermark_delay_grid, feed.WATERMARK_DELAY_GRID_SQL),
    (feed.account_block_impact, feed.ACCOUNT_BLOCK_IMPACT_SQL),
    (events.events_window_counts, events.EVENTS_WINDOW_COUNTS_SQL),
    (events.events_fraud_alerts, events.EVENTS_FRAUD_ALERTS_SQL),
    (topic.topic_offset_gaps, topic.TOPIC_OFFSET_GAPS_SQL),
    (topic.topic_redelivered_records, topic.TOPIC_REDELIVERED_RECORDS_SQL),
    (topic.topic_partition_lag, topic.TOPIC_PARTITION_LAG_SQL),
    (topic.topic_start_offsets, topic.TOPIC_START_OFFSETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    got = rows_of_spark(query(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert len(got) == len(want)
    assert got == want
