import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import fraud, topics, windows
from cardflow.operators.decode import accepted_records, quarantine
from cardflow.sources import tables
from tests.made_up_feed import synthetic_transactions
from cardflow.streaming.ingest import starting_offsets_json
from cardflow.streaming.sinks import PART
from cardflow.streaming.windows import open_windows


def land_topic(spark, records, folder, parts):
    """Write topic rows as ``parts`` files ordered by broker time, oldest first."""
    staged = folder + "-tmp"
    records.repartitionByRange(parts, "timestamp").sortWithinPartitions("timestamp").write.parquet(staged)
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    moved = []
    for i, n in enumerate(names):
        target = os.path.join(folder, n)
        os.rename(os.path.join(staged, n), target)
        os.utime(target, (base + i, base + i))
        moved.append(target)
    return moved


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_topic_load_inserts_each_id_once_across_replays(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir)
    land_topic(spark, records, f"{scratch}/in", 3)
    args = dict(source=f"{scratch}/in", table=f"{scratch}/table", quarantine=f"{scratch}/q",
                checkpoint=f"{scratch}/cp", max_files_per_trigger=1, once=True)
    run(jobs.topic_transaction_load_job(spark, **args))
    run(jobs.topic_transaction_load_job(spark, **args))
    loaded = spark.read.parquet(f"{scratch}/table")
    assert loaded.count() == loaded.select("id").distinct().count()
    assert loaded.select("id").distinct().count() == topics.first_by_id(records).count()


def test_topic_counts_and_alerts_streams_equal_batch(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir).filter(F.col("topic") == "card-tx")
    land_topic(spark, records, f"{scratch}/in", 4)
    run(jobs.topic_count_job(spark, source=f"{scratch}/in", counts=f"{scratch}/counts", rejects=f"{scratch}/rej",
                             checkpoint=f"{scratch}/cp1", max_files_per_trigger=1, once=True))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/counts").drop(PART).collect())
    want = sorted(tuple(r) for r in windows.window_counts(accepted_records(records)).collect())
    assert got == want

    run(jobs.topic_fraud_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/alerts",
                             checkpoint=f"{scratch}/cp2", max_files_per_trigger=1, once=True))
    from cardflow.plans.topic import topic_fraud_alerts

    stream = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").drop("batch").collect())
    batch = sorted(tuple(r) for r in topic_fraud_alerts(spark, odd_dir).collect())
    assert stream == batch


def test_file_jobs(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/d1")
    # Made-up landed files: a small-then-large pair split across two files, and a bad line.
    with open(f"{root}/d1/a.jsonl", "w") as fh:
        fh.write('{"accountId":5,"timestamp":1,"amount":0.5}\n{"accountId":6,"timestamp":2,"amount":9}\nnot json\n')
    with open(f"{root}/d1/b.jsonl", "w") as fh:
        fh.write('{"accountId":5,"timestamp":3,"amount":900}\n')
    os.utime(f"{root}/d1/b.jsonl", (time.time() + 5, time.time() + 5))
    run(jobs.file_fraud_job(spark, source=root, alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp",
                            max_files_per_trigger=1, once=True))
    rows = [tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert len(rows) == 1 and rows[0][2:4] == (5, 900.0) and rows[0][5] == 1

    jobs.transaction_file_load(spark, source=root, table=f"{scratch}/t", quarantine=f"{scratch}/q")
    jobs.transaction_file_load(spark, source=root, table=f"{scratch}/t", quarantine=f"{scratch}/q")
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == 3 and "event_date" in table.columns
    assert spark.read.parquet(f"{scratch}/q").count() == 1

    jobs.file_json_ingest(spark, source=root, output=f"{scratch}/docs", rejects=f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/docs").count() == 3
    with pytest.raises(FileNotFoundError):
        jobs.file_json_ingest(spark, source=f"{scratch}/absent", output=f"{scratch}/x", rejects=f"{scratch}/y")


def test_committed_offsets_become_kafka_starting_offsets(spark):
    # Made-up commit history: the later commit of partition 0 wins, group h is ignored.
    offsets = spark.createDataFrame(
        [("g", "t", 0, 10, "2024-01-01 00:00:00"), ("g", "t", 0, 7, "2024-01-02 00:00:00"),
         ("g", "t", 1, 3, "2024-01-01 00:00:00"), ("h", "t", 2, 5, "2024-01-01 00:00:00")],
        "group_id string, topic string, partition int, committed_offset long, committed_at string",
    ).withColumn("committed_at", F.to_timestamp("committed_at"))
    assert json.loads(starting_offsets_json(offsets, "t", "g", 4)) == {"t": {"0": 7, "1": 3, "2": -1, "3": -1}}


def test_synthetic_feed_is_deterministic_and_skewed(spark):
    a = synthetic_transactions(spark, 20000, seed=3)
    b = synthetic_transactions(spark, 20000, seed=3, partitions=7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    share = a.filter(F.col("account_id") == 0).count() / 20000
    assert 0.08 < share < 0.12
    assert fraud.feed_alerts(a).count() > 0


def test_transaction_count_job_counts_within_watermark_bounds(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(root)
    # Made-up landed files in arrival order: the third file's 2nd line is far behind the watermark.
    files = [
        ['{"accountId":1,"timestamp":10000,"amount":1}', '{"accountId":1,"timestamp":20000,"amount":1}', "{bad"],
        ['{"accountId":1,"timestamp":400000,"amount":1}', '{"accountId":2}'],
        ['{"accountId":1,"timestamp":410000,"amount":1}', '{"accountId":1,"timestamp":30000,"amount":1}'],
    ]
    base = time.time() - 100
    for i, lines in enumerate(files):
        path = f"{root}/f{i}.jsonl"
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (base + i, base + i))
    run(jobs.transaction_count_job(spark, source=root, counts=f"{scratch}/counts", rejects=f"{scratch}/rej",
                                   prints=f"{scratch}/prints", checkpoint=f"{scratch}/cp",
                                   max_files_per_trigger=1, once=True))
    got = {(r["account_id"], r["window_start"]): r["txn_count"]
           for r in spark.read.parquet(f"{scratch}/counts").unionByName(open_windows(spark, f"{scratch}/cp/counts")).collect()}
    assert sum(got.values()) in (5, 6)  # the late row may be dropped, every safe row counts
    assert sorted(got.values()) in ([1, 2, 2], [1, 2, 3])
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/rej").collect()] == ["not_json"]
    assert len(spark.read.text(f"{scratch}/prints").collect()) == 6


def test_topic_ingest_stops_on_a_bad_value_unless_skipping(spark, scratch):
    # Made-up topic records: one good value, one null value, one truncated value.
    rows = [(b"1", b'{"a":1}', "card-tx", 0, 1, 0), (None, None, "card-tx", 0, 2, 0), (b"1", b"{bad", "card-tx", 0, 3, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, ts long")
    df = df.withColumn("timestamp", F.timestamp_seconds("ts")).withColumn("timestampType", F.lit(0)).drop("ts")
    df.coalesce(1).write.parquet(f"{scratch}/in")
    q = jobs.topic_json_ingest(spark, source=f"{scratch}/in", output=f"{scratch}/out", checkpoint=f"{scratch}/cp", once=True)
    with pytest.raises(Exception):
        q.awaitTermination()
    run(jobs.topic_json_ingest(spark, source=f"{scratch}/in", output=f"{scratch}/out2", checkpoint=f"{scratch}/cp2",
                               skip_bad=True, once=True))
    assert [r["offset"] for r in spark.read.parquet(f"{scratch}/out2").collect()] == [1]


def test_print_records_job_writes_one_line_per_transaction(spark, odd_dir, scratch):
    jobs.print_records_job(spark, tables_dir=odd_dir, output=f"{scratch}/printed")
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/printed").collect()]
    assert len(lines) == tables.feed(spark, odd_dir).count()
    assert all(set(x) == {"seq", "account_id", "ts_ms", "amount"} for x in lines)


def test_command_line_runs_jobs(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(root)
    # Made-up landed file for the command-line run.
    with open(f"{root}/a.jsonl", "w") as fh:
        fh.write('{"accountId":1,"timestamp":5,"amount":0.5}\n{"accountId":1,"timestamp":6,"amount":800}\nnope\n')
    jobs.main(["file-fraud", "--source", root, "--alerts", f"{scratch}/alerts", "--checkpoint", f"{scratch}/cp", "--once"])
    assert spark.read.parquet(f"{scratch}/alerts").count() == 1
    jobs.main(["file-ingest", "--source", root, "--output", f"{scratch}/docs", "--rejects", f"{scratch}/rej"])
    assert spark.read.parquet(f"{scratch}/rej").count() == 1


def test_bounded_dedupe_drops_copies_within_the_delay(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir)
    land_topic(spark, records, f"{scratch}/in", 3)
    run(jobs.topic_raw_archive(spark, source=f"{scratch}/in", output=f"{scratch}/out", checkpoint=f"{scratch}/cp",
                               dedupe_within="1 hour", max_files_per_trigger=1, once=True))
    archived = spark.read.parquet(f"{scratch}/out")
    keys = ["topic", "partition", "offset"]
    assert archived.count() == archived.select(*keys).distinct().count() == records.select(*keys).distinct().count()


def test_command_line_topic_tail(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir)
    land_topic(spark, records, f"{scratch}/in", 2)
    jobs.main(["topic-tail", "--source", f"{scratch}/in", "--output", f"{scratch}/out",
               "--checkpoint", f"{scratch}/cp", "--once"])
    # Everything present at the first start is behind the recorded log end.
    assert spark.read.parquet(f"{scratch}/out").count() == 0


def test_topic_decode_job_delivers_every_record_once(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir)
    files = land_topic(spark, records, f"{scratch}/all", 4)
    os.makedirs(f"{scratch}/in")
    for half in (files[:2], files[2:]):
        for path in half:
            os.link(path, f"{scratch}/in/{os.path.basename(path)}")
        run(jobs.topic_decode_job(spark, source=f"{scratch}/in", output=f"{scratch}/out",
                                  quarantine=f"{scratch}/bad", checkpoint=f"{scratch}/cp", once=True))
    for path, want in ((f"{scratch}/out", accepted_records(records)), (f"{scratch}/bad", quarantine(records))):
        got = spark.read.parquet(path)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_topic_fraud_flags_expire_in_broker_time(spark, data_root, scratch):
    hours = 6
    records = tables.topic_records(spark, f"{data_root}/sf0.01")
    land_topic(spark, records, f"{scratch}/in", 4)
    run(jobs.topic_fraud_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp",
                             max_gap_ms=hours * 3_600_000, max_files_per_trigger=1, once=True))
    last, want, all_alerts = {}, set(), 0
    rows = accepted_records(records.filter("topic = 'card-tx'")).collect()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        before = last.get(r.account_id)
        if before and before.amount < 1 and r.amount > 500:
            all_alerts += 1
            if (r.timestamp - before.timestamp).total_seconds() <= hours * 3600:
                want.add((r.partition, r.offset, r.timestamp, before.offset, before.timestamp))
        last[r.account_id] = r
    got = spark.read.parquet(f"{scratch}/alerts").collect()
    assert {(r.partition, r.offset, r.timestamp, r.prev_offset, r.prev_timestamp) for r in got} == want
    assert len(got) == len(want) and 0 < len(want) < all_alerts


def test_command_line_reads_topics_from_a_broker(monkeypatch, spark, odd_dir, scratch):
    asked = {}

    def no_broker(session, **options):
        asked.update(options)
        raise ConnectionError

    monkeypatch.setattr(jobs.sources, "read_kafka", no_broker)
    spark.createDataFrame([("g", "t", 1, 5, 0)], "group_id string, topic string, partition int, committed_offset long, at long").select(
        "*", F.timestamp_seconds("at").alias("committed_at")
    ).write.parquet(f"{scratch}/offsets")
    with pytest.raises(ConnectionError):
        jobs.main(["topic-ingest-resumable", "--source", "-", "--offsets", f"{scratch}/offsets", "--output", f"{scratch}/out",
                   "--checkpoint", f"{scratch}/cp", "--topic", "t", "--group", "g", "--bootstrap-servers", "broker:9092",
                   "--partitions", "3"])
    with pytest.raises(SystemExit):
        jobs.main(["topic-fraud-takeover", "--source", "-", "--offsets", f"{scratch}/offsets", "--alerts", f"{scratch}/a",
                   "--checkpoint", f"{scratch}/cp2", "--bootstrap-servers", "broker:9092"])
    assert asked["bootstrap_servers"] == "broker:9092" and asked["topics"] == "t"
    assert json.loads(asked["starting_offsets"]) == {"t": {"0": -1, "1": 5, "2": -1}}


def test_command_line_passes_kafka_settings_on(monkeypatch, spark, scratch):
    asked = {}

    def no_broker(session, **options):
        asked.update(options)
        raise ConnectionError

    monkeypatch.setattr(jobs.sources, "read_kafka", no_broker)
    for job, outputs in {"topic-tail": ["output"], "topic-load": ["table", "quarantine"]}.items():
        paths = [word for name in outputs for word in (f"--{name}", f"{scratch}/{name}")]
        with pytest.raises(ConnectionError):
            jobs.main([job, "--source", "-", *paths, "--checkpoint", f"{scratch}/cp", "--bootstrap-servers", "b:1",
                       "--max-offsets-per-trigger", "500", "--kafka-option", "kafka.security.protocol=SSL"])
        assert asked["max_offsets_per_trigger"] == 500 and asked["options"] == {"kafka.security.protocol": "SSL"}
    assert asked["topics"] == "card-tx,card-tx-retry"


def test_takeover_judges_live_records_by_history(spark, odd_dir, scratch):
    records = tables.topic_records(spark, odd_dir).filter("topic = 'card-tx'")
    land_topic(spark, records, f"{scratch}/in", 4)
    offsets = tables.group_offsets(spark, odd_dir)
    stopped = dt.datetime(2024, 3, 15)
    args = dict(source=f"{scratch}/in", offsets=offsets, checkpoint=f"{scratch}/cp", alerts=f"{scratch}/alerts",
                group="tx-fraud", stopped_at=f"{stopped}", max_files_per_trigger=1, once=True)
    run(jobs.topic_fraud_takeover_job(spark, **args))
    run(jobs.topic_fraud_takeover_job(spark, **args))
    got = {(r.partition, r.offset, r.account_id, r.amount, r.prev_offset, r.prev_amount, r.from_history)
           for r in spark.read.parquet(f"{scratch}/alerts").collect()}

    commits = {}
    for r in offsets.filter("group_id = 'tx-fraud' and topic = 'card-tx'").collect():
        if r.committed_at <= stopped:
            commits[r.partition] = max(commits.get(r.partition, (r.committed_at, 0)), (r.committed_at, r.committed_offset))
    ends = {r.partition: r.end for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    start = {p: commits[p][1] if p in commits else end for p, end in ends.items()}
    rows = sorted(accepted_records(records).collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    last, want = {}, set()
    for live in (False, True):
        for r in rows:
            if (r.offset >= start[r.partition]) == live:
                before, old = last.get(r.account_id, (None, False))
                if live and before and before.amount < 1 and r.amount > 500:
                    want.add((r.partition, r.offset, r.account_id, r.amount, before.offset, before.amount, old))
                last[r.account_id] = (r, not live)
    assert got == want and {w[-1] for w in want} == {True, False}
