"""Runnable jobs: each wires a source, the transforms and checkpointed sinks.

Every streaming job takes its input location (a folder, or Kafka options),
its output locations, a checkpoint location and its parameters, and returns
the started :class:`~pyspark.sql.streaming.StreamingQuery` objects.  With
``once=True`` a job processes what is available and stops
(``availableNow``); otherwise it runs continuously with the given trigger.
Restarting a job with the same checkpoint resumes it where it stopped.

Run from the command line with ``python -m cardflow.jobs <job> --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.defaults import (
    CHECKPOINT_INTERVAL,
    GROUP,
    LARGE_AMOUNT,
    SMALL_AMOUNT,
    TOPIC,
    WATERMARK_DELAY,
    WINDOW,
)
from cardflow.functions.json import utf8_text
from cardflow.operators import documents
from cardflow.operators.decode import DECODED, LINE_KEY, RECORD_KEY, decode_records, decode_text
from cardflow.operators.fraud import seq_chunk
from cardflow.operators.render import transaction_json
from cardflow.operators.sequence import even_chunks
from cardflow.session import build_session, use_utc
from cardflow.sources.lines import scan_json_lines
from cardflow.streaming import ingest, sources
from cardflow.streaming.fraud import fraud_detector, last_small
from cardflow.streaming.sinks import PART, append_batch, has_folder, merge_batch, saved_once
from cardflow.streaming.windows import DAY, KEYS, WindowCounter, open_windows, running_counts, watermarked_counts


#: A day in milliseconds.
DAY_MS = 86_400_000


def _running_counts(events: DataFrame, name: str, counts: str, checkpoint: str, *, window: str, once: bool) -> StreamingQuery:
    """Window counts kept current in the table ``counts``, every window open for ever."""

    def merge(changes: DataFrame, batch_id: int) -> None:
        merge_batch(changes, counts, KEYS, DAY, f"{checkpoint}/merged/{batch_id}")

    return _start(running_counts(events, window=window), name, checkpoint, once=once, mode="update", foreach_batch=merge)


def _start(df: DataFrame, name: str, checkpoint: str, *, once: bool, interval: str | None = None, **sink):
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval or "0 seconds")
    fmt = sink.pop("format", "parquet")
    mode = sink.pop("mode", "append")
    partition_by = sink.pop("partition_by", None)
    batch = sink.pop("foreach_batch", None)
    writer = writer.outputMode(mode)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).option("path", sink.pop("path")).start()


def print_sink(txns: DataFrame, path: str, checkpoint: str, *, once: bool, name: str = "print") -> StreamingQuery:
    """The jobs' print fan-out: every incoming transaction as a JSON text line.

    ``path="console"`` prints to standard output instead, untruncated.
    """
    lines = txns.select(transaction_json(txns).alias("value"))
    if path == "console":
        writer = (
            lines.writeStream.queryName(name)
            .option("checkpointLocation", checkpoint)
            .format("console")
            .option("truncate", "false")
            .option("numRows", str(2**31 - 1))
        )
        return (writer.trigger(availableNow=True) if once else writer).start()
    return _start(lines, name, checkpoint, once=once, format="text", path=path)


def print_records_job(spark: SparkSession, *, tables_dir: str, output: str) -> None:
    """Every transaction of the feed as one JSON line in a text sink (one line per record)."""
    from cardflow.sources import tables

    feed = tables.feed(spark, tables_dir)
    feed.select(transaction_json(feed).alias("value")).write.text(output)


def fraud_alert_job(
    spark: SparkSession,
    *,
    source: str,
    alerts: str,
    checkpoint: str,
    prints: str | None = None,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    max_gap_ms: int | None = None,
    late_by_ms: int = DAY_MS,
    flags: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Alerts on typed transactions landing in ``source``, added to the table ``alerts``.

    The flags of accounts whose last transaction was small lie beside the checkpoint and
    survive restarts; ``flags`` are those to start with (``account_id, seq, amount``, and ``ts_ms``
    with a time limit).  ``max_gap_ms`` is the longest event time from the small to the
    large amount; a flag is dropped when event time has moved on by that and by
    ``late_by_ms``, so transactions that lag by more may miss a flag.  A checkpoint
    keeps its choice of having a time limit or none.
    """
    use_utc(spark)
    txns = sources.read_feed_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    queries = []
    if prints:
        queries.append(print_sink(txns, prints, f"{checkpoint}/print", once=once))
    timed = [] if max_gap_ms is None else [(F.col("ts_ms") - F.col("prev_ts_ms")).alias("gap_ms")]
    detector = fraud_detector(
        txns, alerts, f"{checkpoint}/alerts",
        order=["seq"], chunk=lambda rows: seq_chunk(), carry=["seq", "amount"],
        output=lambda found: found.select("seq", "account_id", "amount", "prev_seq", "prev_amount", *timed),
        small=small, large=large, max_gap=max_gap_ms, late_by=late_by_ms, flags=flags,
    )
    queries.append(_start(txns, "fraud_alerts", f"{checkpoint}/alerts", once=once, foreach_batch=detector))
    return queries


def decoded_lines(lines: DataFrame) -> DataFrame:
    """File lines with their lenient decode: reason (null when accepted) and typed fields."""
    return decode_text(lines, [*LINE_KEY, "line"], F.col("line"))


def transaction_count_job(
    spark: SparkSession,
    *,
    source: str,
    counts: str,
    rejects: str,
    checkpoint: str,
    prints: str | None = None,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Window counts of transactions in JSON-lines files landing in ``source``.

    Lines that fail to decode are skipped and logged to ``rejects`` with
    their reason; decoded transactions go to the ``prints`` fan-out; each
    window goes to ``counts`` once, when it closes.  At the end of input
    :func:`write_open_windows` delivers the rest, from ``checkpoint/counts``.
    """
    use_utc(spark)
    decoded = decoded_lines(
        sources.read_line_files(spark, source, max_files_per_trigger=max_files_per_trigger, once=once)
    )
    good = decoded.filter(F.col("reason").isNull()).drop("line", "reason")
    bad = decoded.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
    queries = [_start(bad, "rejects", f"{checkpoint}/rejects", once=once, path=rejects)]
    if prints:
        queries.append(
            print_sink(good.withColumn("seq", F.col("line_no")), prints, f"{checkpoint}/print", once=once)
        )
    windowed = watermarked_counts(good, window=window, delay=delay)
    queries.append(_start(windowed, "window_counts", f"{checkpoint}/counts", once=once, path=counts))
    return queries


def window_count_job(
    spark: SparkSession,
    *,
    source: str,
    counts: str,
    checkpoint: str,
    watermark: str | None = WATERMARK_DELAY,
    window: str = WINDOW,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Per-account window counts of typed transactions, one row per window in ``counts``.

    A window is written once, when the watermark closes it; at the end of
    input :func:`write_open_windows` delivers the rest.  With
    ``watermark=None`` no row is ever late, every window stays open and
    ``counts`` is kept current with each micro-batch.
    """
    use_utc(spark)
    txns = sources.read_feed_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    if watermark:
        closed = watermarked_counts(txns, window=window, delay=watermark)
        return _start(closed, "window_counts", checkpoint, once=once, path=counts)
    return _running_counts(txns, "window_counts", counts, checkpoint, window=window, once=once)


def window_report_job(
    spark: SparkSession,
    *,
    source: str,
    counts: str,
    report: str,
    checkpoint: str,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = False,
    flush: bool = False,
) -> StreamingQuery:
    """Window counts of typed transactions with a report on every micro-batch.

    A row of ``report`` has ``batch_id, rows_read, rows_dropped, watermark_ms, windows_closed,
    windows_open``.  With ``once`` and ``flush`` the job ends by writing the open
    windows to ``counts`` too; see :class:`~cardflow.streaming.windows.WindowCounter`.
    """
    use_utc(spark)
    txns = sources.read_feed_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    counter = WindowCounter(txns, counts, report, checkpoint, window=window, delay=delay)
    query = _start(txns, "window_report", checkpoint, once=once, foreach_batch=counter.count)
    if once and flush:
        query.awaitTermination()
        counter.flush()
    return query


def write_open_windows(spark: SparkSession, *, checkpoint: str, output: str) -> None:
    """At the end of input: write the windows that a stopped watermarked job left open to the new folder ``output``."""
    use_utc(spark)
    open_windows(spark, checkpoint).write.parquet(output)


def topic_json_ingest(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    topic: str = TOPIC,
    skip_bad: bool = False,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Parse every record of ``topic`` as JSON and deliver it to ``output``.

    Redelivered copies of a record are dropped, by the ranges of offsets seen so far or, with
    ``dedupe_within`` (a broker time delay such as ``"1 hour"``), by the records of that time.
    No event time is assigned.  A null or malformed value stops the job
    unless ``skip_bad`` is set.  From Kafka the job starts at the latest
    offset by default (``kafka["starting_offsets"]``).
    """
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    records = ingest.distinct_records(records.filter(F.col("topic") == topic), within=dedupe_within)
    docs = ingest.parse_values(records, skip_bad=skip_bad)
    return _start(docs, "topic_ingest", checkpoint, once=once, path=output)


def topic_json_ingest_resumable(
    spark: SparkSession,
    *,
    source: str,
    offsets: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = TOPIC,
    group: str = GROUP,
    skip_bad: bool = False,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    interval: str = CHECKPOINT_INTERVAL,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Ingest ``topic`` from ``group``'s committed offsets, checkpointing every ``interval``.

    Partitions without a commit start at the latest offset.  Both are
    decided at the first start only: with Kafka as ``startingOffsets`` (which
    the checkpoint then replaces; ``kafka["partitions"]`` tells how many the topic has), from a
    folder as a table written next to the checkpoint.  Commits that the group makes
    later never skip a record.
    """
    if kafka:
        opts = dict(kafka)
        opts["starting_offsets"] = ingest.starting_offsets_json(offsets, topic, group, int(opts.pop("partitions")))
        records = sources.read_kafka(spark, **opts)
    else:
        records = sources.read_topic_files(spark, source, max_files_per_trigger=max_files_per_trigger)
        existing = spark.read.schema(sources.TOPIC_SCHEMA).parquet(source).filter(F.col("topic") == topic)
        points = ingest.resume_points(existing, ingest.committed_start(offsets, topic, group))
        start = saved_once(points, f"{checkpoint}/start_offsets")
        records = ingest.from_committed(records.filter(F.col("topic") == topic), start)
    docs = ingest.parse_values(ingest.distinct_records(records, within=dedupe_within), skip_bad=skip_bad)
    return _start(docs, "topic_ingest_resumable", f"{checkpoint}/stream", once=once, interval=interval, path=output)


def topic_raw_archive(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Every raw record once, in folders by topic and broker date."""
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    rows = ingest.archive_rows(ingest.distinct_records(records, within=dedupe_within))
    return _start(rows, "topic_archive", checkpoint, once=once, path=output, partition_by=["topic", "broker_date"])


def topic_tail(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    topic: str = TOPIC,
    skip_bad: bool = False,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Only records that reach ``topic`` after the job first starts (the ingest default).

    On a folder the log end at first start is written next to the
    checkpoint and reused on every restart.  A null or malformed value stops
    the job unless ``skip_bad`` is set.
    """
    if kafka:
        records = sources.read_kafka(spark, **kafka)
    else:
        existing = spark.read.schema(sources.TOPIC_SCHEMA).parquet(source)
        end = saved_once(ingest.log_end(existing), f"{checkpoint}/log_end")
        records = sources.read_topic_files(spark, source, max_files_per_trigger=max_files_per_trigger)
        records = ingest.after_end(records.filter(F.col("topic") == topic), end)
    docs = ingest.parse_values(ingest.distinct_records(records, within=dedupe_within), skip_bad=skip_bad)
    return _start(docs, "topic_tail", f"{checkpoint}/stream", once=once, path=output)


def topic_window_counts(
    spark: SparkSession,
    *,
    source: str,
    counts: str,
    checkpoint: str,
    topic: str = TOPIC,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Watermarked window counts of decoded topic transactions, late records dropped.

    Each window is written once, when it closes; see :func:`write_open_windows` for the end of input.
    """
    use_utc(spark)
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    records = ingest.distinct_records(records.filter(F.col("topic") == topic), within=dedupe_within)
    texts = records.select(utf8_text("value").alias("text"))
    txns = decode_text(texts, [], F.col("text")).filter(F.col("reason").isNull()).select("account_id", "ts_ms")
    windowed = watermarked_counts(txns, window=window, delay=delay)
    return _start(windowed, "topic_window_counts", checkpoint, once=once, path=counts)


def person_ingest_stream(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Person JSON-lines files as they land: documents to ``output``, bad lines to ``rejects``."""
    lines = sources.read_line_files(spark, source, max_files_per_trigger=max_files_per_trigger, once=once)
    parsed = ingest.line_documents(lines)
    docs = parsed.filter(F.col("v").isNotNull()).select(*LINE_KEY, F.to_json("v").alias("doc"))
    bad = parsed.filter(F.col("v").isNull()).select(*LINE_KEY, "line")
    return [
        _start(docs, "person_docs", f"{checkpoint}/docs", once=once, path=output),
        _start(bad, "person_rejects", f"{checkpoint}/rejects", once=once, path=rejects),
    ]


def file_json_ingest(spark: SparkSession, *, source: str, output: str, rejects: str) -> None:
    """Batch ingest of a folder of JSON-lines files: documents and rejects tables.

    A missing ``source`` fails the job, and so does an output that exists already.
    """
    lines = scan_json_lines(spark, source)
    documents.documents(lines).write.parquet(output)
    documents.rejects(lines).write.parquet(rejects)


def topic_transaction_load_job(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Load both topics into ``table``, one row per transaction id, inserting only unknown ids.

    Each micro-batch keeps, per id, its record with the earliest broker time
    and appends the ids the table does not hold yet; a replayed batch finds
    its ids already present and adds nothing.  Both tables are cut into parts, of which
    a micro-batch reads those that its ids or offsets fall into.  Records that fail to decode or
    carry no usable id go to ``quarantine`` once.
    """
    from cardflow.operators.loads import id_part, insert_new
    from cardflow.operators.topics import first_by_id_of

    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch can be a few large files; dealt out by record, all tasks decode, and copies meet.
        decoded = decode_records(batch.repartition(*RECORD_KEY), with_id=True).persist()
        try:
            usable = F.col("reason").isNull() & F.col("id").isNotNull()
            new = first_by_id_of(decoded.filter(usable)).withColumn(PART, id_part(F.col("id")))
            insert_new(batch.sparkSession, new, table, ["id", PART], partition_by=[PART])
            bad = decoded.filter(~usable).select(
                "topic", "partition", "offset", F.col("text").alias("value"),
                F.coalesce(F.col("reason"), F.lit("no_id")).alias("reason"), id_part(F.col("offset")).alias(PART),
            )
            insert_new(batch.sparkSession, bad, quarantine, [*RECORD_KEY, PART], partition_by=[PART])
        finally:
            decoded.unpersist()

    return _start(records, "topic_transaction_load", checkpoint, once=once, foreach_batch=merge)


def topic_count_job(
    spark: SparkSession,
    *,
    source: str,
    counts: str,
    rejects: str,
    checkpoint: str,
    topic: str = TOPIC,
    window: str = WINDOW,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Final window counts of decoded ``topic`` records, however late; undecodable values
    are recorded in ``rejects``."""
    use_utc(spark)
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    records = ingest.distinct_records(records.filter(F.col("topic") == topic), within=dedupe_within)
    texts = records.select("topic", "partition", "offset", utf8_text("value").alias("text"))
    decoded = decode_text(texts, ["topic", "partition", "offset", "text"], F.col("text"))
    good = decoded.filter(F.col("reason").isNull())
    bad = decoded.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "text", "reason")
    return [
        _start(bad, "topic_rejects", f"{checkpoint}/rejects", once=once, path=rejects),
        _running_counts(good, "topic_counts", counts, f"{checkpoint}/counts", window=window, once=once),
    ]


def _first_decoded(decoded: DataFrame, *, within: str | None) -> DataFrame:
    """Decoded records without redelivered copies.

    Copies are dropped after decoding, so that only small columns are shuffled.  The null fields of
    rejected records become zeros, since pandas turns whole numbers beside a null into floats.
    """
    whole = [c for c in ("account_id", "ts_ms") if c in decoded.columns]
    return ingest.distinct_records(decoded.fillna(0, whole), within=within)


def topic_decode_job(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Every topic record once: decoded to ``output``, or with the reason it can't be to ``quarantine``.

    One stream feeds both tables, so a record is read and decoded once.  A checkpoint that was
    started with a stream for each table goes on with two, since their micro-batches differ.
    """
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    decoded = decode_records(records, distinct=False)
    value = F.when(F.col("reason").isNotNull(), F.col("text")).alias("value")
    decoded = _first_decoded(decoded.select(*RECORD_KEY, "timestamp", *DECODED, value, "reason"), within=dedupe_within)

    def good(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("reason").isNull()).select(*RECORD_KEY, *DECODED)

    def bad(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")

    if has_folder(spark, f"{checkpoint}/quarantine"):
        return [
            _start(good(decoded), "topic_decoded", f"{checkpoint}/decoded", once=once, path=output),
            _start(bad(decoded), "topic_quarantine", f"{checkpoint}/quarantine", once=once, path=quarantine),
        ]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            append_batch(good(rows), output, batch_id)
            append_batch(bad(rows), quarantine, batch_id)
        finally:
            rows.unpersist()

    return [_start(decoded, "topic_decoded", f"{checkpoint}/decoded", once=once, foreach_batch=write)]


def _decoded_arrivals(records: DataFrame) -> DataFrame:
    """What the fraud rule needs of topic records, with the reason of those that can't be decoded."""
    texts = records.select(*RECORD_KEY, "timestamp", utf8_text("value").alias("text"))
    return decode_text(texts, [*RECORD_KEY, "timestamp"], F.col("text")).drop("ts_ms")


def _arrivals(decoded: DataFrame) -> DataFrame:
    """Decoded transactions with their broker time in microseconds."""
    return decoded.filter(F.col("reason").isNull()).drop("reason").withColumn("broker_us", F.unix_micros("timestamp"))


def topic_fraud_job(
    spark: SparkSession,
    *,
    source: str,
    alerts: str,
    checkpoint: str,
    topic: str = TOPIC,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    max_gap_ms: int | None = None,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """The fraud rule over decoded ``topic`` records in broker arrival order per account.

    With ``max_gap_ms`` a small amount's flag expires that long after its broker time,
    and alerts carry both records' times.
    """
    records = sources.read_topic(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    txns = _arrivals(_first_decoded(_decoded_arrivals(records.filter(F.col("topic") == topic)), within=dedupe_within))
    times = ([], []) if max_gap_ms is None else (["timestamp"], [F.timestamp_micros("prev_broker_us").alias("prev_timestamp")])
    columns = ["topic", "partition", "offset", *times[0], "account_id", "amount", "prev_offset", *times[1], "prev_amount"]
    detector = fraud_detector(
        txns, alerts, f"{checkpoint}/alerts",
        order=["broker_us", "partition", "offset"], chunk=lambda rows: even_chunks(rows, "timestamp"),
        carry=["offset", "amount"], output=lambda found: found.select(columns),
        small=small, large=large, max_gap=None if max_gap_ms is None else max_gap_ms * 1000, time_col="broker_us",
    )
    return _start(txns, "topic_fraud_alerts", f"{checkpoint}/alerts", once=once, foreach_batch=detector)


def topic_fraud_takeover_job(
    spark: SparkSession,
    *,
    source: str,
    offsets: DataFrame,
    alerts: str,
    checkpoint: str,
    topic: str = TOPIC,
    group: str = GROUP,
    stopped_at: str | None = None,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Go on where a stopped fraud job of consumer group ``group`` left off.

    Records below the group's committed offsets are history: the old job has judged
    them, so they raise no alert, but each account's last one may still set a flag.
    All others are read as a stream.  ``from_history`` tells alerts whose small amount is history.
    Commits made after ``stopped_at`` are ignored; partitions without a commit start at the latest
    offset.  All this is decided at the first start and kept beside the checkpoint.
    """
    if stopped_at is not None:
        offsets = offsets.filter(F.col("committed_at") <= F.lit(stopped_at).cast("timestamp"))
    order = ["broker_us", "partition", "offset"]
    if kafka:
        opts = dict(kafka)
        start = ingest.starting_offsets_json(offsets, topic, group, int(opts.pop("partitions")))
        history = sources.read_kafka_history(spark, **opts, ending_offsets=start)
        records = sources.read_kafka(spark, **opts, starting_offsets=start)
    else:
        existing = spark.read.schema(sources.TOPIC_SCHEMA).parquet(source).filter(F.col("topic") == topic)
        points = ingest.resume_points(existing, ingest.committed_start(offsets, topic, group))
        start = saved_once(points, f"{checkpoint}/start_offsets")
        history = existing.join(F.broadcast(start), ["topic", "partition"]).filter(F.col("offset") < F.col("_start"))
        records = sources.read_topic_files(spark, source, max_files_per_trigger=max_files_per_trigger)
        records = ingest.from_committed(records.filter(F.col("topic") == topic), start)
    txns = _arrivals(_first_decoded(_decoded_arrivals(records), within=dedupe_within)).withColumn("history", F.lit(False))
    carry = ["offset", "amount", "history"]
    detector = fraud_detector(
        txns, alerts, f"{checkpoint}/alerts",
        order=order, chunk=lambda rows: even_chunks(rows, "timestamp"), carry=carry,
        output=lambda found: found.select(
            "topic", "partition", "offset", "account_id", "amount", "prev_offset", "prev_amount",
            F.col("prev_history").alias("from_history"),
        ),
        small=small, large=large,
        flags=last_small(_arrivals(_decoded_arrivals(history)).withColumn("history", F.lit(True)), order, carry, small),
    )
    return _start(txns, "topic_fraud_takeover", f"{checkpoint}/alerts", once=once, foreach_batch=detector)


def file_fraud_job(
    spark: SparkSession,
    *,
    source: str,
    alerts: str,
    checkpoint: str,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """The fraud rule over JSON-lines files as they land, in file order; bad lines are skipped."""
    lines = sources.read_line_files(spark, source, max_files_per_trigger=max_files_per_trigger, once=once)
    txns = decoded_lines(lines).filter(F.col("reason").isNull())
    detector = fraud_detector(
        txns, alerts, f"{checkpoint}/alerts",
        order=["path", "line_no"], chunk=lambda rows: F.col("path"), carry=["path", "line_no", "amount"],
        output=lambda found: found.select(
            "path", "line_no", "account_id", "amount", "prev_path", "prev_line_no", "prev_amount"
        ),
        small=small, large=large,
    )
    return _start(txns, "file_fraud_alerts", f"{checkpoint}/alerts", once=once, foreach_batch=detector)


def transaction_file_load(spark: SparkSession, *, source: str, table: str, quarantine: str) -> None:
    """Load a folder of landed JSON-lines files into the day-partitioned transaction table."""
    from cardflow.operators.loads import load_transaction_files

    load_transaction_files(spark, scan_json_lines(spark, source), table, quarantine)


def fraud_scorer_job(
    spark: SparkSession, *, tables_dir: str, model: str, scores: str, cut_ms: int
) -> None:
    """Train the chargeback classifier on rows before ``cut_ms``, save it, and write scores."""
    from cardflow.operators.scoring import train_and_score
    from cardflow.sources import tables

    scored = train_and_score(
        tables.feed(spark, tables_dir), tables.chargebacks(spark, tables_dir), cut_ms, model_path=model
    )
    scored.write.parquet(scores)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point: ``python -m cardflow.jobs <job> [options]``."""
    parser = argparse.ArgumentParser(prog="cardflow.jobs", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    def stream(name, *outs, source_help="input folder"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help=source_help)
        for o in outs:
            p.add_argument(f"--{o}", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process available input, then stop")
        p.add_argument("--max-files-per-trigger", type=int)
        return p

    def topic_stream(name, *outs, topic=TOPIC):
        p = stream(name, *outs, source_help="folder of topic records; not read with --bootstrap-servers")
        p.add_argument("--topic", default=topic)
        p.add_argument("--bootstrap-servers", help="read the topic from this Kafka cluster")
        p.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE",
                       help="option of the Kafka connector, such as kafka.security.protocol=SSL; may be repeated")
        p.add_argument("--max-offsets-per-trigger", type=int, help="most Kafka records of a micro-batch")
        if name != "topic-load":  # knows records by their transaction id
            p.add_argument("--dedupe-within", help="remember single records for this broker time, such as '1 hour'")
        return p

    def batch(name, *args):
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(f"--{a}", required=True)
        return p

    p = stream("fraud-alerts", "alerts")
    p.add_argument("--prints", help="folder for the print fan-out, or 'console'")
    p.add_argument("--small", type=float, default=SMALL_AMOUNT)
    p.add_argument("--large", type=float, default=LARGE_AMOUNT)
    p.add_argument("--max-gap-ms", type=int, help="longest event time between the two amounts")
    p.add_argument("--late-by-ms", type=int, default=DAY_MS, help="how late a transaction may be and still be judged right")
    p = stream("transaction-counts", "counts", "rejects")
    p.add_argument("--prints")
    p = stream("window-counts", "counts")
    p.add_argument("--watermark", default=WATERMARK_DELAY, help="delay, or 'none' to keep every row")
    p = stream("window-report", "counts", "report")
    p.add_argument("--flush", action="store_true", help="with --once: write the open windows at the end")
    for name in ("topic-ingest", "topic-archive"):
        p = topic_stream(name, "output")
        p.add_argument("--skip-bad", action="store_true")
    topic_stream("topic-counts", "counts", "rejects")
    topic_stream("topic-decode", "output", "quarantine")
    resuming = [topic_stream("topic-ingest-resumable", "offsets", "output"), topic_stream("topic-fraud-takeover", "offsets", "alerts")]
    for p in resuming:
        p.add_argument("--partitions", type=int, help="how many partitions the Kafka topic has; needed with --bootstrap-servers")
        p.add_argument("--group", default=GROUP)
    resuming[0].add_argument("--skip-bad", action="store_true")
    resuming[1].add_argument("--stopped-at", help="ignore offsets committed after this time")
    topic_stream("topic-tail", "output").add_argument("--skip-bad", action="store_true")
    topic_stream("topic-window-counts", "counts")
    p = topic_stream("topic-fraud", "alerts")
    p.add_argument("--max-gap-ms", type=int, help="longest broker time between the two amounts")
    topic_stream("topic-load", "table", "quarantine", topic=f"{TOPIC},{TOPIC}-retry")
    stream("file-fraud", "alerts")
    stream("person-ingest", "output", "rejects")
    batch("file-ingest", "source", "output", "rejects")
    batch("file-load", "source", "table", "quarantine")
    batch("print-records", "tables", "output")
    batch("open-windows", "checkpoint", "output")
    p = batch("fraud-scorer", "tables", "model", "scores")
    p.add_argument("--cut-ms", type=int, required=True)
    args = parser.parse_args(argv)
    if getattr(args, "bootstrap_servers", None) and "partitions" in args and args.partitions is None:
        parser.error(f"{args.job} from a broker needs --partitions")

    spark = build_session(f"cardflow-{args.job}")
    if args.job == "file-ingest":
        return file_json_ingest(spark, source=args.source, output=args.output, rejects=args.rejects)
    if args.job == "file-load":
        return transaction_file_load(spark, source=args.source, table=args.table, quarantine=args.quarantine)
    if args.job == "print-records":
        return print_records_job(spark, tables_dir=args.tables, output=args.output)
    if args.job == "open-windows":
        return write_open_windows(spark, checkpoint=args.checkpoint, output=args.output)
    if args.job == "fraud-scorer":
        return fraud_scorer_job(spark, tables_dir=args.tables, model=args.model, scores=args.scores, cut_ms=args.cut_ms)

    common = dict(source=args.source, checkpoint=args.checkpoint, once=args.once,
                  max_files_per_trigger=args.max_files_per_trigger)
    if "dedupe_within" in args:
        common["dedupe_within"] = args.dedupe_within
    if "bootstrap_servers" in args:
        if args.bootstrap_servers:
            common["kafka"] = {
                "bootstrap_servers": args.bootstrap_servers,
                "topics": args.topic,
                "max_offsets_per_trigger": args.max_offsets_per_trigger,
                "options": dict(option.split("=", 1) for option in args.kafka_option),
            }
            if "partitions" in args:
                common["kafka"]["partitions"] = args.partitions
    if args.job == "fraud-alerts":
        qs = fraud_alert_job(spark, alerts=args.alerts, prints=args.prints, small=args.small, large=args.large,
                             max_gap_ms=args.max_gap_ms, late_by_ms=args.late_by_ms, **common)
    elif args.job == "topic-decode":
        qs = topic_decode_job(spark, output=args.output, quarantine=args.quarantine, **common)
    elif args.job == "transaction-counts":
        qs = transaction_count_job(spark, counts=args.counts, rejects=args.rejects, prints=args.prints, **common)
    elif args.job == "window-counts":
        watermark = None if args.watermark.lower() == "none" else args.watermark
        qs = window_count_job(spark, counts=args.counts, watermark=watermark, **common)
    elif args.job == "window-report":
        qs = window_report_job(spark, counts=args.counts, report=args.report, flush=args.flush, **common)
    elif args.job == "topic-ingest":
        qs = topic_json_ingest(spark, output=args.output, topic=args.topic, skip_bad=args.skip_bad, **common)
    elif args.job == "topic-archive":
        qs = topic_raw_archive(spark, output=args.output, **common)
    elif args.job == "topic-ingest-resumable":
        qs = topic_json_ingest_resumable(spark, offsets=spark.read.parquet(args.offsets), output=args.output, topic=args.topic,
                                         group=args.group, skip_bad=args.skip_bad, **common)
    elif args.job == "topic-tail":
        qs = topic_tail(spark, output=args.output, topic=args.topic, skip_bad=args.skip_bad, **common)
    elif args.job == "topic-fraud-takeover":
        qs = topic_fraud_takeover_job(spark, offsets=spark.read.parquet(args.offsets), alerts=args.alerts, topic=args.topic,
                                      group=args.group, stopped_at=args.stopped_at, **common)
    elif args.job == "topic-window-counts":
        qs = topic_window_counts(spark, counts=args.counts, topic=args.topic, **common)
    elif args.job == "topic-counts":
        qs = topic_count_job(spark, counts=args.counts, rejects=args.rejects, topic=args.topic, **common)
    elif args.job == "topic-fraud":
        qs = topic_fraud_job(spark, alerts=args.alerts, topic=args.topic, max_gap_ms=args.max_gap_ms, **common)
    elif args.job == "topic-load":
        qs = topic_transaction_load_job(spark, table=args.table, quarantine=args.quarantine, **common)
    elif args.job == "file-fraud":
        qs = file_fraud_job(spark, alerts=args.alerts, **common)
    else:
        qs = person_ingest_stream(spark, output=args.output, rejects=args.rejects, **common)
    _await(qs)


if __name__ == "__main__":
    main()
