"""A seeded, distributed feed of synthetic card transactions.

For demos and load tests: every column is a pure function of the row number
and the seed, computed with Spark's hash expressions, so any slice of the
feed can be generated on any executor and regenerated identically.  A share
of the accounts is hot, and a small fraction of transactions follow the
small-then-large pattern the fraud rule looks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: int) -> Column:
    """A pseudo-random double in [0, 1) from the row number."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _account_and_amount(seed: int, accounts: int, hot_share: float) -> tuple[Column, Column]:
    hot = _uniform(seed, 1) < hot_share
    account = F.when(hot, F.lit(0)).otherwise(
        1 + F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(2)), F.lit(accounts))
    )
    pick = _uniform(seed, 5)
    amount = (
        F.when(pick < 0.02, F.round(_uniform(seed, 6), 2))
        .when(pick < 0.04, F.round(F.lit(500.0) + _uniform(seed, 7) * 3000, 2))
        .otherwise(F.round(F.lit(1.0) + F.pow(_uniform(seed, 8), F.lit(3.0)) * 499, 2))
    )
    return account.cast("bigint").alias("account_id"), amount.cast("double").alias("amount")


def synthetic_transactions(
    spark: SparkSession,
    rows: int,
    *,
    accounts: int = 1000,
    hot_share: float = 0.1,
    start_ms: int = 1_709_251_200_000,
    mean_gap_ms: int = 500,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``seq, account_id, ts_ms, amount`` for ``rows`` transactions in arrival order.

    Account 0 receives ``hot_share`` of the rows; the rest spread over
    ``accounts`` accounts.  Event times advance by ``mean_gap_ms`` per row
    and two rows in a hundred lag by up to ten minutes.
    """
    account, amount = _account_and_amount(seed, accounts, hot_share)
    lag = F.when(_uniform(seed, 3) < 0.02, (_uniform(seed, 4) * 600_000).cast("long")).otherwise(F.lit(0))
    return spark.range(0, rows, numPartitions=partitions).select(
        F.col("id").alias("seq"),
        account,
        (F.lit(start_ms) + F.col("id") * mean_gap_ms - lag).cast("bigint").alias("ts_ms"),
        amount,
    )


def synthetic_stream(
    spark: SparkSession,
    rows_per_batch: int,
    *,
    accounts: int = 1000,
    hot_share: float = 0.1,
    start_ms: int = 1_709_251_200_000,
    millis_per_batch: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """The same feed as an unbounded stream from Spark's ``rate-micro-batch`` source.

    Each micro-batch carries ``rows_per_batch`` rows; event time starts at
    ``start_ms`` and advances ``millis_per_batch`` per batch, so a replayed
    batch yields the same rows.
    """
    account, amount = _account_and_amount(seed, accounts, hot_share)
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("startTimestamp", start_ms)
        .option("advanceMillisPerBatch", millis_per_batch)
        .load()
    )
    return rate.select(F.col("value").alias("id"), "timestamp").select(
        F.col("id").alias("seq"), account, F.unix_millis("timestamp").alias("ts_ms"), amount
    )
