"""Window counts on streams.

* :func:`watermarked_counts` closes a window once the watermark (largest
  event time seen minus the delay) passes its end; rows for closed windows
  are dropped and their state is freed.  Spark applies the previous
  micro-batch's watermark, so a row whose window ends after the largest
  earlier event time minus the delay is never dropped.
* :func:`running_counts` keeps every window open (no row is ever late).
* :class:`WindowCounter` closes windows as the first does, reports on every
  micro-batch and writes the open windows at the end of input.

Watermarked counts run in append mode: each window is written once, with its
final count, when it closes.  The windows still open when input ends are in
the stream's state, where :func:`open_windows` reads them.  Running counts
have no final value, so they run in update mode into a table cut by day
(:data:`DAY`), see :func:`~cardflow.streaming.sinks.merge_batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.defaults import WATERMARK_DELAY, WINDOW
from cardflow.functions.time import millis_to_timestamp
from cardflow.streaming.sinks import CarriedTable, exists, saved_once, stream_name, write_batch

KEYS = ["account_id", "window_start"]
#: Days from 1970-01-01 to a window's start.
DAY = "floor(unix_seconds(window_start) / 86400)"


def _counts(events: DataFrame, window: str, key: str) -> DataFrame:
    grouped = events.groupBy(F.window("event_time", window).alias("w"), key).agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    return grouped.select(
        F.col(key).alias("account_id"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
    )


def with_event_time(txns: DataFrame, time_ms: str = "ts_ms") -> DataFrame:
    """Add ``event_time``, the epoch-ms time as a UTC timestamp."""
    return txns.withColumn("event_time", millis_to_timestamp(time_ms))


def watermarked_counts(
    txns: DataFrame,
    *,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    key: str = "account_id",
    time_ms: str = "ts_ms",
) -> DataFrame:
    """Per-account window counts that drop rows of windows the watermark has closed."""
    events = with_event_time(txns, time_ms).withWatermark("event_time", delay)
    return _counts(events, window, key)


def running_counts(
    txns: DataFrame, *, window: str = WINDOW, key: str = "account_id", time_ms: str = "ts_ms"
) -> DataFrame:
    """Per-account window counts with every window kept open (no row is late)."""
    return _counts(with_event_time(txns, time_ms), window, key)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped job with this checkpoint has counted but not yet closed.

    Reads the state as of the last finished micro-batch; there must be one.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.filter("operatorName = 'stateStoreSave'").select("operatorId").first()
    state = spark.read.format("statestore").option("operatorId", counting["operatorId"]).load(checkpoint)
    return state.select(
        F.col("key.account_id").alias("account_id"),
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        F.col("value.count").alias("txn_count"),
    )


class WindowCounter:
    """Window counts that tell, for every micro-batch, what was dropped, closed and left open.

    Spark's own watermark (:func:`watermarked_counts`) closes windows in the micro-batch
    after and doesn't tell how many rows it drops.  Here a micro-batch first drops the
    rows of windows that ended at or before the watermark, then counts the others,
    moves the watermark to the latest event time minus ``delay``, and writes the windows that this
    closes to ``counts``.  One row per micro-batch goes to ``report``.

    :meth:`flush` ends the input: it writes the open windows and remembers them with
    the checkpoint.  If the stream goes on later, rows for those windows are dropped, so
    no window is ever written twice.
    """

    def __init__(self, txns: DataFrame, counts: str, report: str, checkpoint: str, *, window: str = WINDOW, delay: str = WATERMARK_DELAY):
        spark = txns.sparkSession
        self.spark, self.counts, self.report, self.checkpoint = spark, counts, report, checkpoint
        self.window, self.delay = window, F.expr(f"INTERVAL {delay}")
        self.name = stream_name(spark, checkpoint)
        empty = "account_id long, window_start timestamp, window_end timestamp, txn_count long"
        self.open = CarriedTable(f"{checkpoint}/open", spark.createDataFrame([], empty))
        self.time = CarriedTable(f"{checkpoint}/time", spark.createDataFrame([(None,)], "watermark timestamp"))

    def _left_open(self, batch_id: int) -> DataFrame:
        """Windows open before a micro-batch; ``done`` marks those that a flush has written."""
        flushed = exists(self.spark, f"{self.checkpoint}/flushed/{batch_id - 1}")
        return self.open.before(batch_id).withColumn("done", (F.col("txn_count") < 0) | F.lit(flushed))

    def count(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback; the batch has ``account_id`` and ``ts_ms``."""
        if batch.isEmpty():
            self.open.save(self.open.before(batch_id), batch_id)
            self.time.save(self.time.before(batch_id), batch_id)
            return
        before = self.time.before(batch_id).first()["watermark"]
        events = with_event_time(batch.select("account_id", "ts_ms"))
        reached = events.agg((F.max("event_time") - self.delay).alias("watermark")).first()["watermark"]
        watermark = reached if before is None else max(before, reached)
        late = F.lit(False) if before is None else F.col("window_end") <= F.lit(before)
        new = _counts(events, self.window, "account_id").select(*KEYS, "window_end", F.col("txn_count").alias("new"), late.alias("late"))
        old = self._left_open(batch_id).withColumnRenamed("window_end", "old_end")
        lost = F.coalesce(F.col("late") | F.col("done"), F.col("late"), F.lit(False))
        merged = new.join(old, KEYS, "full").select(
            *KEYS,
            F.coalesce("window_end", "old_end").alias("window_end"),
            F.coalesce("done", F.lit(False)).alias("done"),
            F.coalesce("new", F.lit(0)).alias("read"),
            F.when(lost, F.col("new")).otherwise(0).alias("dropped"),
            (F.coalesce("txn_count", F.lit(0)) + F.when(lost, 0).otherwise(F.coalesce("new", F.lit(0)))).alias("txn_count"),
        ).persist()
        try:
            ended = F.col("window_end") <= F.lit(watermark)
            counted = ~F.col("done") & (F.col("txn_count") > 0)
            row = merged.agg(
                F.sum("read").alias("rows_read"),
                F.coalesce(F.sum("dropped"), F.lit(0)).alias("rows_dropped"),
                F.unix_millis(F.lit(watermark)).alias("watermark_ms"),
                F.count_if(counted & ended).alias("windows_closed"),
                F.count_if(counted & ~ended).alias("windows_open"),
            )
            # Flushed windows are kept until the watermark passes them, as negative counts.
            kept = F.when(F.col("done"), -F.abs("txn_count")).otherwise(F.col("txn_count"))
            self.open.save(merged.filter(~ended & (F.col("txn_count") != 0)).withColumn("txn_count", kept), batch_id)
            self.time.save(self.spark.createDataFrame([(watermark,)], "watermark timestamp"), batch_id)
            write_batch(merged.filter(counted & ended).select(*KEYS, "window_end", "txn_count"), self.counts, self.name, batch_id)
            write_batch(row.select(F.lit(batch_id).cast("long").alias("batch_id"), "*"), self.report, self.name, batch_id)
        finally:
            merged.unpersist()

    def flush(self) -> None:
        """Write the windows still open, once the stream has stopped."""
        last = self.open.latest()
        mark = f"{self.checkpoint}/flushed/{last}"
        if last < 0 or exists(self.spark, mark):
            return
        left = self._left_open(last + 1).filter(~F.col("done")).drop("done")
        write_batch(left, self.counts, f"{self.name}-end", last)
        saved_once(left.limit(0), mark)
