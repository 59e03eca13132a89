"""Streams and loads lose nothing across restarts, late files and odd names.  All input is made up here."""

import os
import time

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators.loads import insert_new
from cardflow.streaming import sources
from cardflow.streaming.sources import TOPIC_SCHEMA, read_feed_files, read_line_files


def drain(stream, path, checkpoint):
    query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.format("parquet").option("path", path).start().awaitTermination()


def land(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def records(spark, *addresses):
    rows = spark.createDataFrame([(p, o) for p, o in addresses], "partition int, offset long").select(
        F.lit(None).cast("binary").alias("key"), F.lit("1").cast("binary").alias("value"), F.lit("t").alias("topic"),
        "partition", "offset", F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    return spark.createDataFrame(rows.rdd, TOPIC_SCHEMA)


def test_commits_between_two_runs_skip_nothing(spark, scratch):
    def run(committed):
        offsets = spark.createDataFrame([("g", "t", 0, committed, committed)], "group_id string, topic string, partition int, committed_offset long, at long")
        offsets = offsets.withColumn("committed_at", F.timestamp_seconds("at"))
        jobs.topic_json_ingest_resumable(
            spark, source=f"{scratch}/in", offsets=offsets, output=f"{scratch}/out", checkpoint=f"{scratch}/cp",
            topic="t", group="g", once=True,
        ).awaitTermination()
        return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect())

    land(records(spark, (0, 0), (0, 1), (1, 0)), f"{scratch}/in")
    assert run(1) == [(0, 1)]
    land(records(spark, (0, 2), (0, 3), (1, 1), (2, 0)), f"{scratch}/in")
    assert run(4) == [(0, 1), (0, 2), (0, 3), (1, 1), (2, 0)]


def test_files_with_old_times_are_read(spark, scratch):
    feed = lambda seq: spark.createDataFrame([(seq, 1, 0, 1.0)], "seq long, account_id long, ts_ms long, amount double")
    for seq in (1, 2):
        before = set(os.listdir(f"{scratch}/in")) if seq > 1 else set()
        land(feed(seq), f"{scratch}/in")
        if seq == 2:
            old = time.time() - 10 * 86_400
            for name in set(os.listdir(f"{scratch}/in")) - before:
                os.utime(f"{scratch}/in/{name}", (old, old))
        drain(read_feed_files(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2]


def test_a_backlog_is_read_in_bounded_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    for seq in range(3):
        land(spark.createDataFrame([(seq, 1, 0, 1.0)], "seq long, account_id long, ts_ms long, amount double"), f"{scratch}/in")
    stream = sources.read_feed_files(spark, f"{scratch}/in")
    query = stream.writeStream.option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True)
    query = query.format("parquet").option("path", f"{scratch}/out").start()
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [1, 1, 1]


def test_blank_last_line_is_kept(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.jsonl", "w") as file:
        file.write("1\n\n")
    drain(read_line_files(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    assert sorted((r.line_no, r.line) for r in spark.read.parquet(f"{scratch}/out").collect()) == [(1, "1"), (2, "")]


def test_loads_start_again_from_a_folder_without_data(spark, scratch):
    os.makedirs(f"{scratch}/table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, day string")
    for _ in range(2):
        insert_new(spark, rows, f"{scratch}/table", ["id"], partition_by=["day"])
    assert spark.read.parquet(f"{scratch}/table").count() == 2


def test_stream_alerts_keep_large_integers(spark, scratch):
    big = 2**53 + 1
    rows = spark.createDataFrame([(big, 1, 0, 0.5), (big + 2, 1, 5, 900.0)], "seq long, account_id long, ts_ms long, amount double")
    land(rows, f"{scratch}/in")
    jobs.fraud_alert_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/out", checkpoint=f"{scratch}/cp", once=True)[0].awaitTermination()
    assert [(r.prev_seq, r.seq) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(big, big + 2)]


def test_redelivered_records_are_known_by_ranges_of_offsets(spark, scratch, monkeypatch):
    from cardflow.streaming import ingest

    monkeypatch.setattr(ingest, "RANGE_OFFSETS", 100)
    deliveries = [
        [(0, o) for o in range(0, 90)] + [(1, 5), (1, 5)],
        [(0, o) for o in range(80, 260)] + [(1, 4), (1, 7), (1, 5)],
        [(0, o) for o in range(0, 260, 7)] + [(1, 6), (0, 300)],
    ]
    for part in deliveries:
        land(records(spark, *part), f"{scratch}/in")
        drain(ingest.distinct_records(sources.read_topic_files(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/cp")
    got = [(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(got) == sorted(set(sum(deliveries, [])))
    # Four stretches of partition 0 and one of partition 1, each a single range.
    state = spark.read.format("statestore").load(f"{scratch}/cp").select("value.*").collect()
    assert sorted(str(r) for r in state) and len(state) == 5
    ranges = sorted((s, e) for r in state for s, e in zip(*r[0][:2]))
    assert ranges == [(0, 100), (4, 8), (100, 200), (200, 260), (300, 301)]


def test_loads_read_only_the_parts_that_new_ids_fall_into(spark, scratch, monkeypatch):
    from cardflow.operators import loads

    monkeypatch.setattr(loads, "NEIGHBOUR_BITS", 4)
    table = lambda first: spark.range(first, first + 16).withColumn("part", loads.id_part(F.col("id")))
    assert table(0).select("part").distinct().count() == 1
    for first in (0, 160, 0, 320):
        insert_new(spark, table(first), f"{scratch}/table", ["id", "part"], partition_by=["part"])
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/table").collect()) == [*range(16), *range(160, 176), *range(320, 336)]
    # Parts that a batch doesn't touch may even be unreadable.
    part = table(160).first()["part"]
    folder = f"{scratch}/table/part={part}"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "w") as file:
                file.write("made-up damage")
    others = [first for first in range(480, 4800, 16) if table(first).first()["part"] != part][:1]
    insert_new(spark, table(others[0]), f"{scratch}/table", ["id", "part"], partition_by=["part"])


def test_loads_leave_one_small_file_in_each_partition(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).withColumn("part", (F.col("id") % 5).cast("int"))
    insert_new(spark, rows, f"{scratch}/table", ["id", "part"], partition_by=["part"])
    for part in range(5):
        assert len([n for n in os.listdir(f"{scratch}/table/part={part}") if n.endswith(".parquet")]) == 1
    assert spark.read.parquet(f"{scratch}/table").count() == 4000


def land_values(spark, files, folder):
    """Land the offsets and values of each file as records of one partition; return how many there are."""
    for rows in files:
        values = spark.createDataFrame(rows, "offset long, value binary")
        land(values.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"),
        ), folder)
    return sum(map(len, files))


def decode_job_input(spark, folder):
    """Made-up records of three files: accepted and unreadable ones, and a copy in the same file and in a later one."""
    good, large = b'{"accountId":1,"timestamp":5,"amount":0.5}', b'{"accountId":9007199254740993,"timestamp":9007199254740995,"amount":2}'
    files = [[(0, good), (1, b"{bad"), (1, b"{bad"), (2, large)], [(2, large), (3, None), (4, large)], [(5, good), (1, b"{bad")]]
    return land_values(spark, files, folder)


def run_decode_job(spark, scratch):
    queries = jobs.topic_decode_job(spark, source=f"{scratch}/in", output=f"{scratch}/out", quarantine=f"{scratch}/bad",
                                    checkpoint=f"{scratch}/cp", max_files_per_trigger=1, once=True)
    for query in queries:
        query.awaitTermination()
    return queries


def check_decoded(spark, scratch):
    large = (9007199254740993, 9007199254740995, 2.0)
    accepted = spark.read.parquet(f"{scratch}/out").select("offset", "account_id", "ts_ms", "amount").collect()
    assert sorted(map(tuple, accepted)) == [(0, 1, 5, 0.5), (2, *large), (4, *large), (5, 1, 5, 0.5)]
    rejected = spark.read.parquet(f"{scratch}/bad").select("offset", "value", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, "{bad", "not_json"), (3, None, "null_value")]


def test_decode_job_reads_the_topic_once_for_both_tables(spark, scratch):
    rows = decode_job_input(spark, f"{scratch}/in")
    queries = run_decode_job(spark, scratch)
    assert sum(p["numInputRows"] for query in queries for p in query.recentProgress) == rows
    check_decoded(spark, scratch)


def test_decode_job_stopped_between_its_tables_repeats_nothing(spark, scratch, monkeypatch):
    decode_job_input(spark, f"{scratch}/in")
    append = jobs.append_batch

    def stop_in_second_batch(rows, path, batch_id):
        if batch_id == 1 and path.endswith("/bad"):
            raise OSError("made-up stop")
        append(rows, path, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "append_batch", stop_in_second_batch)
        with pytest.raises(Exception, match="made-up stop"):
            run_decode_job(spark, scratch)
    run_decode_job(spark, scratch)
    check_decoded(spark, scratch)


def test_decode_job_goes_on_with_a_checkpoint_of_two_streams(spark, scratch):
    decode_job_input(spark, f"{scratch}/in")
    os.makedirs(f"{scratch}/cp/quarantine")
    assert len(run_decode_job(spark, scratch)) == 2
    check_decoded(spark, scratch)


def check_fraud_job(spark, scratch, monkeypatch, start):
    """Alerts on made-up records with copies, and with unreadable ones beside a long account number."""
    small, large = (b'{"accountId":9007199254740993,"timestamp":5,"amount":%d}' % amount for amount in (0, 900))
    # A record counts as it was first delivered, so offset 4 stays unreadable.
    files = [[(0, small), (1, None), (2, large), (2, large)], [(2, large), (3, small), (4, b"{bad")], [(0, small), (4, small), (5, large)]]
    land_values(spark, files, f"{scratch}/in")
    shuffled = []
    distinct_records = jobs.ingest.distinct_records
    monkeypatch.setattr(
        jobs.ingest, "distinct_records", lambda rows, **options: shuffled.append(rows.columns) or distinct_records(rows, **options)
    )
    start(source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp", topic="t", max_files_per_trigger=1,
          once=True).awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts").select("offset", "account_id", "amount", "prev_offset", "prev_amount")
    assert sorted(map(tuple, alerts.collect())) == [(2, 9007199254740993, 900.0, 0, 0.0), (5, 9007199254740993, 900.0, 3, 0.0)]
    assert len(shuffled) == 1 and not {"key", "value"} & set(shuffled[0])


def test_takeover_drops_copies_of_decoded_records(spark, scratch, monkeypatch):
    offsets = spark.sql("select 'g' group_id, 't' topic, 0 partition, 0L committed_offset, timestamp_seconds(0) committed_at")
    check_fraud_job(spark, scratch, monkeypatch, lambda **args: jobs.topic_fraud_takeover_job(spark, offsets=offsets, group="g", **args))


def test_fraud_job_drops_copies_of_decoded_records(spark, scratch, monkeypatch):
    check_fraud_job(spark, scratch, monkeypatch, lambda **args: jobs.topic_fraud_job(spark, max_gap_ms=3_600_000, **args))
