"""Analyses of the typed card-network feed (``txn_feed``) and its chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.defaults import WATERMARK_DELAY_MS, WINDOW_MS
from cardflow.functions.time import DAY_MS, utc_day, window_start_ms
from cardflow.operators import fraud, sketches, windows
from cardflow.operators.sequence import max_before
from cardflow.sources import tables


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per account in two-minute tumbling windows, every window emitted."""
    return windows.window_counts(tables.feed(spark, tables_dir))


def window_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per account per UTC day."""
    return windows.window_counts(tables.feed(spark, tables_dir), size_ms=DAY_MS)


def window_amount_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and amount sum per account in two-minute windows (NaN propagates)."""
    return windows.window_amount_sums(tables.feed(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic series: transactions and distinct accounts per two-minute window."""
    return windows.window_totals(tables.feed(spark, tables_dir))


def burst_windows(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Account windows with at least ``min_count`` transactions."""
    return windows.burst_windows(tables.feed(spark, tables_dir), min_count=min_count)


def busiest_accounts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` accounts by transaction count, with their share of all traffic."""
    return windows.busiest_accounts(tables.feed(spark, tables_dir), k=k)


def account_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: count, total, and small / large amounts."""
    return windows.account_daily_activity(tables.feed(spark, tables_dir))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-then-large alerts with the default thresholds, in ``seq`` order."""
    return fraud.feed_alerts(tables.feed(spark, tables_dir))


def fraud_alerts_thresholds(
    spark: SparkSession, tables_dir: str, small: float = 5.0, large: float = 1000.0
) -> DataFrame:
    """The fraud rule with chosen thresholds."""
    return fraud.feed_alerts(tables.feed(spark, tables_dir), small=small, large=large)


def fraud_alerts_max_gap(
    spark: SparkSession, tables_dir: str, max_gap_ms: int = 6 * 3_600_000
) -> DataFrame:
    """The fraud rule with an event-time limit between the small and the large amount."""
    return fraud.feed_alerts(tables.feed(spark, tables_dir), max_gap_ms=max_gap_ms)


def fraud_flag_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose last transaction is small, so their next large one would alert."""
    return fraud.flag_state(tables.feed(spark, tables_dir))


def alerts_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert count, first and last alerting ``seq`` and alerted amount per account."""
    alerts = fraud.feed_alerts(tables.feed(spark, tables_dir))
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("amount").alias("alert_amount"),
    )


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerted accounts per UTC day of the alerting transaction."""
    alerts = fraud.feed_alerts(tables.feed(spark, tables_dir), extra=["ts_ms"])
    return (
        alerts.withColumn("day", utc_day("ts_ms"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts"))
    )


def alert_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts by whole hours between the small and the large transaction (may be negative)."""
    alerts = fraud.feed_alerts(tables.feed(spark, tables_dir), with_gap=True)
    return (
        alerts.withColumn("bucket_hours", F.floor(F.col("gap_ms") / F.lit(3_600_000)).cast("bigint"))
        .groupBy("bucket_hours")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def alert_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert with its account's transaction count in the alerting row's window.

    The window counts are aggregated first and joined on (account, window
    start): a key join between two aggregates, never a join of rows.
    """
    feed = tables.feed(spark, tables_dir)
    alerts = fraud.feed_alerts(feed, extra=["ts_ms"]).withColumn("_start", window_start_ms("ts_ms", WINDOW_MS))
    counts = (
        feed.withColumn("_start", window_start_ms("ts_ms", WINDOW_MS))
        .groupBy("account_id", "_start")
        .agg(F.count(F.lit(1)).alias("window_count"))
    )
    return alerts.join(counts, ["account_id", "_start"]).select(
        "seq",
        "account_id",
        F.timestamp_millis("_start").alias("window_start"),
        "window_count",
    )


def late_rows(spark: SparkSession, tables_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Rows more than ``delay_ms`` behind the largest event time seen before them (any account)."""
    feed = tables.feed(spark, tables_dir)
    scanned = max_before(feed, "seq", "ts_ms", "_max_before")
    return scanned.filter(F.col("ts_ms") < F.col("_max_before") - F.lit(delay_ms)).select(
        "seq",
        "account_id",
        "ts_ms",
        (F.col("_max_before") - F.col("ts_ms")).alias("behind_ms"),
    )


def window_counts_late_exact(
    spark: SparkSession, tables_dir: str, files: int = 10, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Exactly the rows that the watermarked count drops when the feed arrives in ``files`` files."""
    return windows.closed_before_arrival(tables.feed(spark, tables_dir), files=files, delay_ms=delay_ms)


WINDOW_COUNTS_LATE_EXACT_SQL = """
WITH r AS (SELECT min(seq)::HUGEINT AS lo, max(seq)::HUGEINT AS hi FROM txn_feed),
f AS (SELECT t.*, ((10 * (seq::HUGEINT - lo)) // (hi - lo + 1))::INTEGER AS file,
             ts_ms - ((ts_ms % 120000) + 120000) % 120000 AS start_ms
      FROM txn_feed t, r)
SELECT seq, account_id, ts_ms, make_timestamp(start_ms * 1000) AS window_start, file
FROM f WHERE start_ms + 120000 <= (SELECT max(e.ts_ms) FROM f e WHERE e.file < f.file) - 60000
"""


DELAYS_MS = (0, WATERMARK_DELAY_MS, 300_000, 1_800_000, 21_600_000, 86_400_000, 259_200_000)


def watermark_delay_grid(spark: SparkSession, tables_dir: str, delays_ms: tuple[int, ...] = DELAYS_MS) -> DataFrame:
    """Transactions and window counts that a stream could lose under each watermark delay."""
    scanned = max_before(tables.feed(spark, tables_dir), "seq", "ts_ms", "_max_before")
    start = window_start_ms("ts_ms", WINDOW_MS)
    behind = scanned.select(
        "account_id", start.alias("window"), (F.col("_max_before") - start - F.lit(WINDOW_MS)).alias("behind_ms")
    )
    return windows.delay_losses(behind, delays_ms)


def account_block_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud stopped and good transactions refused if each account were blocked at its first alert."""
    feed = tables.feed(spark, tables_dir)
    return fraud.block_impact(fraud.feed_alerts(feed), tables.chargebacks(spark, tables_dir), feed)


def print_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction as one line of JSON, as the jobs print them."""
    from cardflow.operators.render import transaction_json

    feed = tables.feed(spark, tables_dir)
    return feed.select("seq", transaction_json(feed).alias("line"))


def reported_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fraud label per reported feed transaction."""
    return fraud.reported_transactions(
        tables.chargebacks(spark, tables_dir), tables.feed(spark, tables_dir)
    )


def fraud_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the default rule against chargeback labels."""
    feed = tables.feed(spark, tables_dir)
    labels = fraud.fraud_labels(tables.chargebacks(spark, tables_dir), feed)
    return fraud.rule_evaluation(fraud.feed_alerts(feed), labels)


def rule_recall_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each kind of reported fraud the default rule catches."""
    feed = tables.feed(spark, tables_dir)
    return fraud.recall_by_reason(fraud.feed_alerts(feed), tables.chargebacks(spark, tables_dir), feed)


GRID_SMALL = (0.5, 1.0, 2.0, 5.0)
GRID_LARGE = (200.0, 500.0, 1000.0, 2000.0)


def fraud_threshold_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the rule over a grid of thresholds."""
    feed = tables.feed(spark, tables_dir)
    labels = fraud.fraud_labels(tables.chargebacks(spark, tables_dir), feed)
    return fraud.threshold_grid(feed, labels, GRID_SMALL, GRID_LARGE)


def heavy_accounts_approx(
    spark: SparkSession, tables_dir: str, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Accounts holding at least ``share`` of all rows, from mergeable frequent-item summaries."""
    return sketches.heavy_hitters(tables.feed(spark, tables_dir), "account_id", share=share, error=error)


def distinct_accounts_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC day (HyperLogLog sketches)."""
    feed = tables.feed(spark, tables_dir)
    return sketches.distinct_per_group(
        feed.withColumn("day", utc_day("ts_ms")), "day", "account_id", out="est_accounts"
    )


AMOUNT_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles (NaN left out) to calibrate the thresholds."""
    feed = tables.feed(spark, tables_dir).filter(~F.isnan("amount"))
    return sketches.quantiles(feed, "amount", AMOUNT_LEVELS, out="amount")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the analyses above return; the test suite compares each with its query.

_WIN = "(ts_ms - ((ts_ms % {w}) + {w}) % {w})"

WINDOW_COUNTS_SQL = f"""
SELECT account_id, epoch_ms({_WIN.format(w=120000)}) AS window_start,
       epoch_ms({_WIN.format(w=120000)} + 120000) AS window_end, count(*) AS txn_count
FROM txn_feed GROUP BY ALL
"""

WINDOW_COUNTS_DAILY_SQL = f"""
SELECT account_id, epoch_ms({_WIN.format(w=86400000)}) AS window_start,
       epoch_ms({_WIN.format(w=86400000)} + 86400000) AS window_end, count(*) AS txn_count
FROM txn_feed GROUP BY ALL
"""

WINDOW_AMOUNT_SUMS_SQL = f"""
SELECT account_id, epoch_ms({_WIN.format(w=120000)}) AS window_start,
       epoch_ms({_WIN.format(w=120000)} + 120000) AS window_end, count(*) AS txn_count,
       sum(amount) AS amount_sum
FROM txn_feed GROUP BY ALL
"""

WINDOW_TOTALS_SQL = f"""
SELECT epoch_ms({_WIN.format(w=120000)}) AS window_start,
       epoch_ms({_WIN.format(w=120000)} + 120000) AS window_end, count(*) AS txn_count,
       count(DISTINCT account_id) AS accounts
FROM txn_feed GROUP BY ALL
"""

BURST_WINDOWS_SQL = f"""
SELECT account_id, epoch_ms({_WIN.format(w=120000)}) AS window_start,
       epoch_ms({_WIN.format(w=120000)} + 120000) AS window_end, count(*) AS txn_count
FROM txn_feed GROUP BY ALL HAVING count(*) >= 5
"""

BUSIEST_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, account_id) AS INTEGER) AS rank,
       account_id, txn_count, txn_count / (SELECT count(*) FROM txn_feed) AS share
FROM (SELECT account_id, count(*) AS txn_count FROM txn_feed GROUP BY account_id)
QUALIFY rank <= 10
"""

ACCOUNT_DAILY_ACTIVITY_SQL = """
SELECT account_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS txn_count,
       sum(amount) AS amount_sum,
       count(*) FILTER (WHERE amount < CAST(1 AS DOUBLE)) AS small_count,
       count(*) FILTER (WHERE CASE WHEN lower(CAST(amount AS VARCHAR)) LIKE '%nan%' THEN false ELSE amount > CAST(500 AS DOUBLE) END) AS large_count
FROM txn_feed GROUP BY ALL
"""

_PREV = """
SELECT seq, account_id, ts_ms, amount,
       lag(seq) OVER w AS prev_seq, lag(amount) OVER w AS prev_amount, lag(ts_ms) OVER w AS prev_ts_ms
FROM txn_feed WINDOW w AS (PARTITION BY account_id ORDER BY seq)
"""


def _alerts_sql(small: float = 1.0, large: float = 500.0) -> str:
    return (
        f"SELECT * FROM ({_PREV}) WHERE prev_amount < CAST({small} AS DOUBLE) "
        f"AND CASE WHEN lower(CAST(amount AS VARCHAR)) LIKE '%nan%' THEN false ELSE amount > CAST({large} AS DOUBLE) END"
    )


FRAUD_ALERTS_SQL = f"SELECT seq, account_id, amount, prev_seq, prev_amount FROM ({_alerts_sql()})"

FRAUD_ALERTS_THRESHOLDS_SQL = (
    f"SELECT seq, account_id, amount, prev_seq, prev_amount FROM ({_alerts_sql(5.0, 1000.0)})"
)

FRAUD_ALERTS_MAX_GAP_SQL = f"""
SELECT seq, account_id, amount, prev_seq, prev_amount, ts_ms - prev_ts_ms AS gap_ms
FROM ({_alerts_sql()}) WHERE ts_ms - prev_ts_ms <= 21600000
"""

FRAUD_FLAG_STATE_SQL = """
SELECT account_id, seq, ts_ms, amount FROM txn_feed
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1 AND amount < CAST(1 AS DOUBLE)
"""

ALERTS_PER_ACCOUNT_SQL = f"""
SELECT account_id, count(*) AS alerts, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(amount) AS alert_amount
FROM ({_alerts_sql()}) GROUP BY account_id
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS alerts, count(DISTINCT account_id) AS accounts
FROM ({_alerts_sql()}) GROUP BY ALL
"""

ALERT_GAP_HISTOGRAM_SQL = f"""
SELECT CAST(floor((ts_ms - prev_ts_ms) / 3600000) AS BIGINT) AS bucket_hours, count(*) AS alerts
FROM ({_alerts_sql()}) GROUP BY ALL
"""

ALERT_WINDOW_ACTIVITY_SQL = f"""
WITH a AS ({_alerts_sql()}),
c AS (SELECT account_id, {_WIN.format(w=120000)} AS s, count(*) AS n FROM txn_feed GROUP BY ALL)
SELECT a.seq, a.account_id, epoch_ms(c.s) AS window_start, c.n AS window_count
FROM a JOIN c ON a.account_id = c.account_id AND {_WIN.format(w=120000).replace('ts_ms', 'a.ts_ms')} = c.s
"""

LATE_ROWS_SQL = """
SELECT seq, account_id, ts_ms, m - ts_ms AS behind_ms FROM (
  SELECT seq, account_id, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM txn_feed)
WHERE ts_ms < m - 60000
"""

REPORTED_TRANSACTIONS_SQL = """
WITH r AS (
  SELECT seq, count(*) OVER (PARTITION BY seq) AS reports,
         min(reported_at) OVER (PARTITION BY seq) AS first_reported_at, reason
  FROM chargebacks
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reported_at, case_id) = 1)
SELECT r.seq, f.account_id, r.reports, r.first_reported_at, r.reason
FROM r JOIN txn_feed f ON f.seq = r.seq
"""

_LABELS = "SELECT DISTINCT c.seq FROM chargebacks c JOIN txn_feed f ON f.seq = c.seq"

FRAUD_RULE_EVALUATION_SQL = f"""
WITH a AS ({_alerts_sql()}), l AS ({_LABELS}),
s AS (SELECT count(*) AS alerts, count(l.seq) AS true_alerts FROM a LEFT JOIN l ON a.seq = l.seq),
t AS (SELECT count(*) AS fraud FROM l)
SELECT alerts, true_alerts, fraud,
       CASE WHEN alerts > 0 THEN true_alerts / alerts END AS precision,
       CASE WHEN fraud > 0 THEN true_alerts / fraud END AS recall
FROM s, t
"""

FRAUD_THRESHOLD_GRID_SQL = f"""
WITH p AS ({_PREV}), l AS ({_LABELS}),
g AS (SELECT CAST(s.small AS DOUBLE) AS small, CAST(b.large AS DOUBLE) AS large
      FROM (VALUES (0.5), (1.0), (2.0), (5.0)) s(small),
           (VALUES (200.0), (500.0), (1000.0), (2000.0)) b(large)),
t AS (SELECT count(*) AS fraud FROM l),
h AS (SELECT g.small, g.large, p.seq FROM g JOIN p
      ON p.prev_amount < g.small AND CASE WHEN lower(CAST(p.amount AS VARCHAR)) LIKE '%nan%' THEN false ELSE p.amount > g.large END)
SELECT CAST(g.small AS DOUBLE) AS small, CAST(g.large AS DOUBLE) AS large,
       count(h.seq) AS alerts, count(l.seq) AS true_alerts,
       CASE WHEN count(h.seq) > 0 THEN count(l.seq) / count(h.seq) END AS precision,
       CASE WHEN any_value(t.fraud) > 0 THEN count(l.seq) / any_value(t.fraud) END AS recall
FROM g CROSS JOIN t LEFT JOIN h ON h.small = g.small AND h.large = g.large
LEFT JOIN l ON l.seq = h.seq
GROUP BY g.small, g.large
"""


SCORING_CUT_MS = 1711065600000  # 2024-03-22T00:00Z


def fraud_scorer_train(spark: SparkSession, tables_dir: str, cut_ms: int = SCORING_CUT_MS) -> DataFrame:
    """Train on transactions before ``cut_ms`` with chargeback labels; score every later one."""
    from cardflow.operators.scoring import train_and_score

    return train_and_score(
        tables.feed(spark, tables_dir), tables.chargebacks(spark, tables_dir), cut_ms
    )

RULE_RECALL_BY_REASON_SQL = f"""
WITH a AS ({_alerts_sql()}),
r AS (SELECT DISTINCT c.seq, c.reason FROM chargebacks c JOIN txn_feed f ON f.seq = c.seq)
SELECT r.reason, count(*) AS reported, count(a.seq) AS alerted, count(a.seq) / count(*) AS recall
FROM r LEFT JOIN a ON a.seq = r.seq GROUP BY r.reason
"""

WATERMARK_DELAY_GRID_SQL = f"""
WITH r AS (
  SELECT account_id, {_WIN.format(w=120000)} AS start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM txn_feed),
w AS (
  SELECT delay_ms, account_id, start_ms, count(*) AS n,
         count(*) FILTER (start_ms + 120000 <= seen - delay_ms) AS late
  FROM r, unnest({list(DELAYS_MS)}) AS d(delay_ms) GROUP BY ALL)
SELECT delay_ms, sum(late)::BIGINT AS rows_at_risk, count(*) FILTER (late > 0 AND late < n) AS windows_short,
       count(*) FILTER (late = n) AS windows_lost
FROM w GROUP BY delay_ms
"""

ACCOUNT_BLOCK_IMPACT_SQL = f"""
WITH a AS (SELECT account_id, min(seq) AS first_alert_seq FROM ({_alerts_sql()}) GROUP BY account_id),
r AS (
  SELECT a.account_id, first_alert_seq, f.seq >= first_alert_seq AS after,
         f.seq IN (SELECT seq FROM chargebacks WHERE seq IS NOT NULL) AS fraud,
         CASE WHEN f.amount::VARCHAR LIKE '%nan%' THEN 0 ELSE f.amount END AS amount
  FROM txn_feed f JOIN a ON a.account_id = f.account_id)
SELECT account_id, first_alert_seq, count(*) FILTER (fraud AND NOT after) AS fraud_before,
       count(*) FILTER (fraud AND after) AS fraud_stopped, count(*) FILTER (NOT fraud AND after) AS good_refused,
       coalesce(sum(amount) FILTER (fraud AND after), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (NOT fraud AND after), 0) AS good_amount
FROM r GROUP BY ALL
"""
