"""Analyses of the shared ``events`` table, read as transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.json import document, integer_field, is_object
from cardflow.operators import fraud, windows
from cardflow.sources import tables


def events_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user in two-minute windows; each row counts, null times are left out."""
    return windows.window_counts(tables.events_as_transactions(spark, tables_dir))


def events_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rule over events: amount ``value * value``, arrival order ``event_id``
    (ties by time, then value, nulls first)."""
    ev = tables.events_as_transactions(spark, tables_dir).filter(F.col("account_id").isNotNull())
    order = ["event_id", "event_time", "value"]  # ascending sorts put nulls first
    prev = fraud.with_previous_transaction(
        ev, order=order, carry=["event_id", "amount"], chunk=fraud.seq_chunk("event_id")
    )
    return prev.filter(fraud.alert_condition()).select(
        "event_id", "account_id", "amount", "prev_event_id", "prev_amount"
    )


def events_props_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer property ``k`` of each event's JSON properties (null when absent or not an integer)."""
    ev = tables.read_table(spark, tables_dir, "events").select("event_id", "props")
    v = document("props")
    return ev.select("event_id", F.when(is_object(v), integer_field(v, "k")).alias("k"))


# Reference SQL (DuckDB) stating what the analyses above return.

EVENTS_WINDOW_COUNTS_SQL = """
SELECT user_id AS account_id, epoch_ms(s) AS window_start, epoch_ms(s + 120000) AS window_end,
       count(*) AS txn_count
FROM (SELECT user_id, epoch_ms(ts) - ((epoch_ms(ts) % 120000) + 120000) % 120000 AS s
      FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""

EVENTS_FRAUD_ALERTS_SQL = """
SELECT event_id, account_id, amount, prev_event_id, prev_amount FROM (
  SELECT event_id, user_id AS account_id, value * value AS amount,
         lag(event_id) OVER w AS prev_event_id, lag(value * value) OVER w AS prev_amount
  FROM events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts NULLS FIRST, value NULLS FIRST))
WHERE prev_amount < CAST(1 AS DOUBLE) AND CASE WHEN lower(CAST(amount AS VARCHAR)) LIKE '%nan%' THEN false ELSE amount > CAST(500 AS DOUBLE) END
"""
