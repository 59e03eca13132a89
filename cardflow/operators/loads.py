"""Idempotent loads into Parquet tables.

Plain Parquet has no MERGE, so loads are written as *insert-unknown-keys*:
the incoming rows are anti-joined with the keys already in the table and
only new keys are appended.  A Spark job commits its files atomically, so a
failed run adds nothing and a re-run over the same input adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.time import utc_day
from cardflow.operators.decode import LINE_KEY, decode_lines

#: Parts of a table keyed by id or offset, and how many neighbours (as a power of two) share one.
PARTS, NEIGHBOUR_BITS = 1024, 20


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def insert_new(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows whose ``keys`` are not yet in the table at ``path``.

    Where the columns of ``partition_by`` follow from the keys, give rows them and name them in ``keys``
    too: only the partitions that the incoming rows fall into are then read.  The
    table's keys are narrowed to those of the incoming rows with a
    semi join (the incoming side is small: adaptive execution broadcasts it
    and the table's key column is scanned without a shuffle), then the
    incoming rows are anti-joined with that narrowed set.  New rows are gathered by partition before they
    are written, else every task would leave a small file in every partition.
    """
    keys = list(keys)
    if _exists(spark, path):
        incoming = rows.select(*keys).distinct()
        # A first run that died or accepted nothing leaves a folder without data files.
        known = spark.read.schema(rows.schema).parquet(path).select(*keys)
        for column in set(partition_by) & set(keys):
            known = known.filter(F.col(column).isin([r[0] for r in incoming.select(column).distinct().collect()]))
        rows = rows.join(known.join(incoming, keys, "left_semi"), keys, "left_anti").select(rows.columns)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def id_part(number: Column) -> Column:
    """The part, of :data:`PARTS`, of a table keyed by a whole number.

    Neighbouring numbers share a part, so that a batch of new ones falls into few;
    hashing spreads the neighbourhoods evenly.
    """
    return F.pmod(F.xxhash64(F.shiftright(number, NEIGHBOUR_BITS)), F.lit(PARTS)).cast("int")


def typed_transactions(lines: DataFrame) -> DataFrame:
    """Accepted transaction lines with their UTC event date."""
    decoded = decode_lines(lines)
    return decoded.filter(F.col("reason").isNull()).select(
        *LINE_KEY, "account_id", "ts_ms", "amount", utc_day("ts_ms").alias("event_date")
    )


def load_transaction_files(
    spark: SparkSession, lines: DataFrame, table: str, quarantine: str
) -> None:
    """Load landed lines into a table partitioned by ``event_date``; rejected lines
    go to ``quarantine`` with their raw text.  Re-runs add nothing twice."""
    decoded = decode_lines(lines).cache()
    try:
        good = decoded.filter(F.col("reason").isNull()).select(
            *LINE_KEY, "account_id", "ts_ms", "amount", utc_day("ts_ms").alias("event_date")
        )
        bad = decoded.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
        insert_new(spark, good, table, LINE_KEY, partition_by=["event_date"])
        insert_new(spark, bad, quarantine, LINE_KEY)
    finally:
        decoded.unpersist()
