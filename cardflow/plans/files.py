"""Analyses of landed transaction files (``txn_lines``: one row per file line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import decode, documents, fraud
from cardflow.session import stored
from cardflow.sources import tables


def decode_transactions_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions from every readable line; unknown fields ignored, absent ones 0."""
    return decode.lenient(tables.transaction_lines(spark, tables_dir))


def decode_transactions_strict(
    spark: SparkSession, tables_dir: str, fail: bool = False
) -> DataFrame:
    """Every line validated against the field list ``id, timestamp, accountId, amount``."""
    return decode.strict(tables.transaction_lines(spark, tables_dir), fail=fail)


def file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, listings, blank, accepted, rejected, event-time range."""
    return documents.file_load_report(tables.transaction_lines(spark, tables_dir))


def transaction_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the day-partitioned transaction table holds after loading the landed files."""
    from cardflow.operators.loads import typed_transactions

    return typed_transactions(tables.transaction_lines(spark, tables_dir))


def file_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rule over decoded file lines in file order (path, then line number)."""
    txns = stored(decode.lenient(tables.transaction_lines(spark, tables_dir)))
    prev = fraud.with_previous_transaction(
        txns, order=["path", "line_no"], carry=["path", "line_no", "amount"], chunk=F.col("path")
    )
    return prev.filter(fraud.alert_condition()).select(
        "path", "line_no", "account_id", "amount", "prev_path", "prev_line_no", "prev_amount"
    )


def transaction_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts of decoded file transactions, every window emitted at end of input.

    Over finished files no window is open, so every decoded line counts; the
    streaming job in :mod:`cardflow.jobs` runs the watermarked form.
    """
    from cardflow.operators.windows import window_counts

    return window_counts(decode.lenient(tables.transaction_lines(spark, tables_dir)))


def file_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per landed file and reason, with one example line number each."""
    bad = decode.rejected_lines(tables.transaction_lines(spark, tables_dir))
    return bad.groupBy("path", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )
