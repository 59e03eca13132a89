"""Tumbling event-time window aggregates over finite input.

Over a table every window is final, so these are plain grouped aggregates
keyed by the window start in epoch ms: Spark combines them map-side before
the one shuffle, and the last windows are emitted like any other (the
streaming forms in :mod:`cardflow.streaming.windows` add the watermark).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.defaults import LARGE_AMOUNT, SMALL_AMOUNT, WINDOW_MS
from cardflow.functions.time import millis_to_timestamp, utc_day, window_start_ms
from cardflow.operators.fraud import is_large, is_small


def _with_bounds(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_start", millis_to_timestamp("_start")).withColumn(
        "window_end", millis_to_timestamp(F.try_add(F.col("_start"), F.lit(size_ms)))
    )


def window_aggregate(
    txns: DataFrame,
    *aggs: Column,
    size_ms: int = WINDOW_MS,
    key: str | None = "account_id",
    time_ms: str = "ts_ms",
) -> DataFrame:
    """Group rows by (key, epoch-aligned window of ``size_ms``) and apply ``aggs``.

    Rows with a null time are left out; a null key forms its own group.
    """
    keyed = txns.filter(F.col(time_ms).isNotNull()).withColumn(
        "_start", window_start_ms(time_ms, size_ms)
    )
    group = ([key] if key else []) + ["_start"]
    out = _with_bounds(keyed.groupBy(*group).agg(*aggs), size_ms)
    lead = [key] if key else []
    names = [a for a in out.columns if a not in (*group, "window_start", "window_end")]
    return out.select(*lead, "window_start", "window_end", *names)


def window_counts(txns: DataFrame, *, size_ms: int = WINDOW_MS, key: str = "account_id", time_ms: str = "ts_ms") -> DataFrame:
    """Transactions per key and tumbling window: ``key, window_start, window_end, txn_count``."""
    return window_aggregate(
        txns, F.count(F.lit(1)).alias("txn_count"), size_ms=size_ms, key=key, time_ms=time_ms
    )


def window_amount_sums(txns: DataFrame, *, size_ms: int = WINDOW_MS) -> DataFrame:
    """Count and amount sum per account and window; a NaN amount makes the sum NaN."""
    return window_aggregate(
        txns,
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("amount_sum"),
        size_ms=size_ms,
    )


def window_totals(txns: DataFrame, *, size_ms: int = WINDOW_MS) -> DataFrame:
    """Traffic per window across accounts: all rows and distinct accounts.

    Counted in two map-side-combined steps, (window, account) then window,
    so no task ever holds a window's account set.
    """
    per_account = window_aggregate(
        txns, F.count(F.lit(1)).alias("n"), size_ms=size_ms
    )
    return per_account.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("txn_count"), F.count(F.lit(1)).alias("accounts")
    )


def burst_windows(txns: DataFrame, *, min_count: int = 5, size_ms: int = WINDOW_MS) -> DataFrame:
    """Account windows holding at least ``min_count`` transactions."""
    return window_counts(txns, size_ms=size_ms).filter(F.col("txn_count") >= min_count)


def account_daily_activity(
    txns: DataFrame, *, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT
) -> DataFrame:
    """Per account and UTC day: count, amount sum, and small and large amounts."""
    amount = F.col("amount")
    return (
        txns.withColumn("day", utc_day("ts_ms"))
        .groupBy("account_id", "day")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(amount).alias("amount_sum"),
            F.sum(F.when(is_small(amount, small), 1).otherwise(0)).cast("bigint").alias("small_count"),
            F.sum(F.when(is_large(amount, large), 1).otherwise(0)).cast("bigint").alias("large_count"),
        )
    )


def busiest_accounts(txns: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most transactions and their share of all rows.

    Counts are combined map-side; the top ``k`` is a bounded take-ordered,
    and the total is a scalar subquery, so nothing but ``k`` rows meets in
    one place.
    """
    total = txns.select(F.count(F.lit(1))).scalar()
    counts = txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    top = counts.orderBy(F.col("txn_count").desc(), F.col("account_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("account_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "account_id",
        "txn_count",
        (F.col("txn_count") / total).alias("share"),
    )


def closed_before_arrival(
    txns: DataFrame, *, files: int, delay_ms: int, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Rows that a watermarked count drops when the feed arrives as ``files`` files, one per micro-batch.

    The files cut the range of ``seq`` evenly.  A row is dropped when its
    window had ended ``delay_ms`` before the largest event time of all
    earlier files; rows of one file never make each other late.  Returns
    ``seq, account_id, ts_ms, window_start, file``.
    """
    low, high = txns.select(F.min("seq")).scalar(), txns.select(F.max("seq")).scalar()
    offset = F.col("seq").cast("decimal(20,0)") - low
    width = high.cast("decimal(20,0)") - low + 1
    filed = txns.withColumn("file", F.floor(offset * files / width).cast("int"))
    latest = filed.groupBy("file").agg(F.max("ts_ms").alias("_latest"))
    # One row per file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    reached = latest.select("file", F.max("_latest").over(earlier).alias("_reached"))
    start = window_start_ms("ts_ms", size_ms)
    late = filed.join(reached, "file").filter(start + size_ms <= F.col("_reached") - delay_ms)
    return late.select("seq", "account_id", "ts_ms", millis_to_timestamp(start).alias("window_start"), "file")


def delay_losses(behind: DataFrame, delays_ms: Sequence[int]) -> DataFrame:
    """What a watermark could drop under each delay: rows, and windows in part and whole.

    ``behind`` has ``account_id, window, behind_ms``: how far a row's window had ended
    before the largest event time that arrived earlier (null for the first
    row).  Rows are summed per window first; the delays add columns, not rows.
    """
    late = [F.coalesce(F.col("behind_ms") >= delay, F.lit(False)) for delay in delays_ms]
    per_window = behind.groupBy("account_id", "window").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(x).alias(f"late_{i}") for i, x in enumerate(late))
    )
    sums = []
    for i in range(len(delays_ms)):
        n = F.col(f"late_{i}")
        sums += [
            F.coalesce(F.sum(n), F.lit(0)).alias(f"rows_{i}"),
            F.count_if((n > 0) & (n < F.col("n"))).alias(f"short_{i}"),
            F.count_if(n == F.col("n")).alias(f"lost_{i}"),
        ]
    rows = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_ms"),
            F.col(f"rows_{i}").alias("rows_at_risk"),
            F.col(f"short_{i}").alias("windows_short"),
            F.col(f"lost_{i}").alias("windows_lost"),
        )
        for i, delay in enumerate(delays_ms)
    ]
    return per_window.agg(*sums).select(F.inline(F.array(*rows)))
