"""Readers for the landed tables.

Every reader selects only the columns its callers need, so the Parquet scan
prunes the rest (``ReadSchema`` in the plan) and filters applied later are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import table_path, use_utc


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A named Parquet table of the folder ``base``; pins the session zone to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed card-network feed: ``seq, account_id, ts_ms, amount``; arrival order is ``seq``."""
    return read_table(spark, base, "txn_feed").select("seq", "account_id", "ts_ms", "amount")


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Export of the message topics, shaped like Spark's Kafka source rows."""
    return read_table(spark, base, "txn_topic")


def transaction_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed transaction files, one row per line: ``path, line_no, line``."""
    return read_table(spark, base, "txn_lines").select("path", "line_no", "line")


def person_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed person files, one row per line: ``path, line_no, line``."""
    return read_table(spark, base, "person_lines").select("path", "line_no", "line")


def group_offsets(spark: SparkSession, base: str) -> DataFrame:
    """History of consumer-group offset commits per topic partition."""
    return read_table(spark, base, "group_offsets")


def chargebacks(spark: SparkSession, base: str) -> DataFrame:
    """Fraud reports naming feed transactions by ``seq``."""
    return read_table(spark, base, "chargebacks")


def events_as_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Shared ``events`` table seen as transactions.

    ``user_id`` is the account, ``ts`` (stored without a zone) is read as UTC,
    and ``value * value`` is the amount, which reaches the fraud thresholds.
    """
    ev = read_table(spark, base, "events")
    return ev.select(
        "event_id",
        F.col("user_id").alias("account_id"),
        F.col("ts").cast("timestamp").alias("event_time"),
        F.unix_millis(F.col("ts").cast("timestamp")).alias("ts_ms"),
        F.col("value"),
        (F.col("value") * F.col("value")).alias("amount"),
    )
