import datetime as dt
import os
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq

from cardflow import jobs
from cardflow.operators import fraud
from cardflow.streaming import sinks
from cardflow.streaming.sinks import merge_batch
from cardflow.streaming.windows import open_windows

FEED = [("seq", pa.int64()), ("account_id", pa.int64()), ("ts_ms", pa.int64()), ("amount", pa.float64())]


def land(folder, batches, start=0):
    """Write each batch of made-up feed rows as its own file, in rising modification time."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    for i, rows in enumerate(batches, start=start):
        cols = list(zip(*rows)) if rows else [[] for _ in FEED]
        table = pa.table({name: pa.array(list(c), type=t) for (name, t), c in zip(FEED, cols)})
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def alerts(spark, path):
    return spark.read.parquet(path).drop("batch").collect()


def test_stream_alerts_equal_batch_alerts_across_batches(spark, scratch):
    rows = [
        (1, 1, 0, 0.5), (2, 2, 1, 0.5), (3, 1, 2, 501.0),  # account 1 pair in one batch
        (4, 2, 3, 20.0), (5, 3, 4, 0.2),
        (6, 3, 5, 900.0), (7, 2, 6, 0.1),                  # account 3 pair split across batches
        (8, 2, 7, 700.0), (9, 4, 8, float("nan")), (10, 4, 9, 900.0),
    ]
    land(f"{scratch}/in", [rows[0:3], rows[3:5], rows[5:7], rows[7:10]])
    run(jobs.fraud_alert_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/alerts", prints=f"{scratch}/prints",
                             checkpoint=f"{scratch}/cp", max_files_per_trigger=1, once=True))
    got = sorted(tuple(r) for r in alerts(spark, f"{scratch}/alerts"))
    feed = spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double")
    want = sorted(tuple(r) for r in fraud.feed_alerts(feed).collect())
    assert got == want == [(3, 1, 501.0, 1, 0.5), (6, 3, 900.0, 5, 0.2), (8, 2, 700.0, 7, 0.1)]
    assert len(spark.read.text(f"{scratch}/prints").collect()) == len(rows)


def test_restart_between_small_and_large_alerts_once(spark, scratch):
    land(f"{scratch}/in", [[(1, 1, 0, 0.5)]])
    args = dict(source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp", once=True)
    run(jobs.fraud_alert_job(spark, **args))
    land(f"{scratch}/in", [[(2, 1, 1, 600.0)]], start=1)
    run(jobs.fraud_alert_job(spark, **args))
    run(jobs.fraud_alert_job(spark, **args))
    assert [tuple(r) for r in alerts(spark, f"{scratch}/alerts")] == [(2, 1, 600.0, 1, 0.5)]


def _starts(table):
    return sorted(
        (int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r["txn_count"]) for r in table
    )


def test_watermark_drops_rows_of_closed_windows(spark, scratch):
    times = [10000, 200000, 20000, 30000, 130000, 1000000]
    land(f"{scratch}/in", [[(i, 1, t, 1.0)] for i, t in enumerate(times)])
    run(jobs.window_count_job(spark, source=f"{scratch}/in", counts=f"{scratch}/counts", checkpoint=f"{scratch}/cp",
                              watermark="1 minute", max_files_per_trigger=1, once=True))
    closed = spark.read.parquet(f"{scratch}/counts")
    assert _starts(closed.collect()) == [(0, 2), (120000, 2)]
    jobs.write_open_windows(spark, checkpoint=f"{scratch}/cp", output=f"{scratch}/open")
    got = _starts(closed.unionByName(spark.read.parquet(f"{scratch}/open")).collect())
    assert got == [(0, 2), (120000, 2), (960000, 1)]


def test_running_counts_keep_every_row_and_survive_restarts(spark, scratch):
    times = [10000, 200000, 20000, 30000, 130000, 1000000]
    args = dict(source=f"{scratch}/in", counts=f"{scratch}/counts", checkpoint=f"{scratch}/cp",
                watermark=None, max_files_per_trigger=1, once=True)
    land(f"{scratch}/in", [[(i, 1, t, 1.0)] for i, t in enumerate(times[:3])])
    run(jobs.window_count_job(spark, **args))
    land(f"{scratch}/in", [[(i, 1, t, 1.0)] for i, t in enumerate(times[3:], start=3)], start=3)
    run(jobs.window_count_job(spark, **args))
    got = _starts(spark.read.parquet(f"{scratch}/counts").collect())
    assert got == [(0, 3), (120000, 2), (960000, 1)]


def merge(spark, scratch, batch_id, *rows, part="coalesce(k, 0) % 2"):
    merge_batch(spark.createDataFrame(rows, "k int, v int"), f"{scratch}/t", ["k"], part, f"{scratch}/aside/{batch_id}")


def merged(spark, scratch):
    return sorted(((r.k, r.v) for r in spark.read.parquet(f"{scratch}/t").collect()), key=str)


def test_skewed_feed_alerts_as_in_one_table(spark, scratch, monkeypatch):
    from cardflow.operators import sequence
    from tests.made_up_feed import synthetic_transactions

    feed = synthetic_transactions(spark, 6000, accounts=40, hot_share=0.3, seed=11)
    rows = [tuple(r) for r in feed.orderBy("seq").collect()]
    land(f"{scratch}/in", [rows[i:i + 1000] for i in range(0, 6000, 1000)])
    # Every account with over 100 transactions in a micro-batch is cut into chunks of 64.
    monkeypatch.setattr(sequence.with_previous, "__kwdefaults__", {"prefix": "prev_", "hot_rows": 100})
    monkeypatch.setattr(jobs, "seq_chunk", lambda: fraud.seq_chunk(width=64))
    run(jobs.fraud_alert_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp",
                             max_files_per_trigger=1, once=True))
    batch = sorted(tuple(r) for r in fraud.feed_alerts(feed).collect())
    assert sorted(tuple(r) for r in alerts(spark, f"{scratch}/alerts")) == batch and batch


def test_merged_table_holds_one_row_per_key(spark, scratch):
    batches = [[(1, 1), (2, 1)], [(1, 2)], [(3, 1)], [(2, 5), (None, 1)], [(1, 9), (None, 2)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            merge(spark, scratch, batch_id, *rows)
        assert merged(spark, scratch) == sorted(dict(sum(batches[:batch_id + 1], [])).items(), key=str)


def test_merging_rewrites_only_the_parts_it_changes(spark, scratch):
    merge(spark, scratch, 0, (1, 1), (2, 1))
    before = sorted(os.listdir(f"{scratch}/t/part=0"))
    merge(spark, scratch, 1, (1, 2), (3, 1))
    assert sorted(os.listdir(f"{scratch}/t/part=0")) == before


def test_a_merge_that_died_between_two_parts_is_finished_by_its_replay(spark, scratch, monkeypatch):
    import shutil

    merge(spark, scratch, 0, (1, 1), (2, 1), (3, 1), (4, 1))

    def dying(rows, path, part):
        shutil.rmtree(f"{path}/part=1")
        raise OSError("made-up failure after one part was taken away")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace_parts", dying)
        with pytest.raises(OSError):
            merge(spark, scratch, 1, (1, 2), (2, 2))
    merge(spark, scratch, 1, (1, 2), (2, 2))
    assert merged(spark, scratch) == [(1, 2), (2, 2), (3, 1), (4, 1)]


def test_late_rows_are_those_the_stream_does_not_count(spark, scratch):
    from cardflow.operators.windows import closed_before_arrival

    # Made-up feed: event times jump back and forth, some far behind earlier files.
    rows = [(s, s % 3, (s * 7919) % 900_000 + s * 20_000, 1.0) for s in range(100, 160)]
    feed = spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double")
    late = closed_before_arrival(feed, files=6, delay_ms=60_000).collect()
    args = dict(source=f"{scratch}/in", counts=f"{scratch}/counts", checkpoint=f"{scratch}/cp", once=True)
    for file in range(6):
        land(f"{scratch}/in", [rows[file * 10:file * 10 + 10]], start=file)
        run(jobs.window_count_job(spark, **args))
    counted = {}
    for r in spark.read.parquet(f"{scratch}/counts").unionByName(open_windows(spark, f"{scratch}/cp")).collect():
        key = (r.account_id, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        assert key not in counted
        counted[key] = r.txn_count
    dropped, want = {r.seq for r in late}, {}
    for seq, account, ts, _ in rows:
        if seq not in dropped:
            key = (account, ts - ts % 120_000)
            want[key] = want.get(key, 0) + 1
    assert dropped and counted == want


BASE = 1_709_251_200_000  # made-up times from 2024-03-01


def test_max_gap_keeps_late_rows(spark, scratch):
    land(f"{scratch}/in", [
        [(1, 1, BASE, 0.5), (2, 2, BASE, 0.5), (3, 4, BASE + 500_000, 0.5)],
        [(4, 1, BASE + 10_000, 900.0)],
        [(5, 3, BASE + 500_000, 20.0), (6, 4, BASE, 50.0)],  # a late row between two of account 4
        [(7, 2, BASE + 10_001, 900.0), (8, 4, BASE + 500_001, 900.0)],
    ])
    run(jobs.fraud_alert_job(spark, source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp",
                             max_gap_ms=10_000, max_files_per_trigger=1, once=True))
    assert [tuple(r) for r in alerts(spark, f"{scratch}/alerts")] == [(4, 1, 900.0, 1, 0.5, 10_000)]


def flagged(spark, scratch):
    versions = f"{scratch}/cp/alerts/flags"
    last = max(int(name) for name in os.listdir(versions) if name.isdigit())
    return sorted(r.account_id for r in spark.read.parquet(f"{versions}/{last}/*").collect())


def test_flags_expire_without_news_of_their_account(spark, scratch):
    args = dict(source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp",
                max_gap_ms=10_000, late_by_ms=5_000, once=True)
    land(f"{scratch}/in", [[(1, 1, BASE, 0.5), (2, 2, BASE + 9_000, 0.5), (3, 5, BASE + 1_000, 0.1)]])
    run(jobs.fraud_alert_job(spark, **args))
    assert flagged(spark, scratch) == [1, 2, 5]
    # Account 3 moves time on to the last moment at which account 1 keeps its flag, then beyond it.
    land(f"{scratch}/in", [[(4, 3, BASE + 15_000, 20.0)]], start=1)
    run(jobs.fraud_alert_job(spark, **args))
    assert flagged(spark, scratch) == [1, 2, 5]
    land(f"{scratch}/in", [[(5, 3, BASE + 15_001, 20.0), (6, 5, BASE + 10_500, 700.0)]], start=2)
    run(jobs.fraud_alert_job(spark, **args))
    assert flagged(spark, scratch) == [2]
    assert [r.seq for r in alerts(spark, f"{scratch}/alerts")] == [6]  # late, but within the delay


def test_a_replayed_micro_batch_changes_nothing(spark, scratch):
    import shutil

    args = dict(source=f"{scratch}/in", alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/cp", max_files_per_trigger=1, once=True)
    land(f"{scratch}/in", [[(1, 1, 0, 0.5)], [(2, 1, 0, 800.0), (3, 1, 0, 0.5)], [(4, 1, 0, 900.0), (5, 1, 0, 0.5)]])
    run(jobs.fraud_alert_job(spark, **args))
    want = sorted(map(tuple, alerts(spark, f"{scratch}/alerts")))
    # As if the job had died before the last micro-batch was marked as done.
    for name in ("2", ".2.crc"):
        shutil.move(f"{scratch}/cp/alerts/commits/{name}", f"{scratch}/{name}")
    run(jobs.fraud_alert_job(spark, **args))
    assert sorted(map(tuple, alerts(spark, f"{scratch}/alerts"))) == want == [(2, 1, 800.0, 1, 0.5), (4, 1, 900.0, 3, 0.5)]


def test_every_micro_batch_reports_the_rows_it_drops(spark, scratch):
    from cardflow.operators.windows import closed_before_arrival

    # Made-up feed: event times jump back and forth, some far behind earlier files.
    rows = [(s, s % 3, (s * 7919) % 900_000 + s * 20_000, 1.0) for s in range(100, 160)]
    feed = spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double")
    late = {}
    for r in closed_before_arrival(feed, files=6, delay_ms=60_000).collect():
        late.setdefault(r.file, set()).add(r.seq)
    args = dict(source=f"{scratch}/in", counts=f"{scratch}/counts", report=f"{scratch}/report", checkpoint=f"{scratch}/cp",
                max_files_per_trigger=1, once=True)
    land(f"{scratch}/in", [rows[i:i + 10] for i in range(0, 40, 10)])
    run(jobs.window_report_job(spark, **args))
    land(f"{scratch}/in", [rows[40:50], rows[50:60]], start=4)
    for _ in range(2):
        run(jobs.window_report_job(spark, **args, flush=True))

    counted, closed, latest, want = {}, set(), None, []
    for file in range(6):
        part = rows[file * 10:file * 10 + 10]
        for seq, account, ts, _ in part:
            if seq not in late.get(file, ()):
                counted[account, ts - ts % 120_000] = counted.get((account, ts - ts % 120_000), 0) + 1
        latest = max([latest or 0, *(r[2] for r in part)])
        ended = {w for w in counted if w[1] + 120_000 <= latest - 60_000} - closed
        closed |= ended
        want.append((file, 10, len(late.get(file, ())), latest - 60_000, len(ended), len(counted) - len(closed)))
    report = spark.read.parquet(f"{scratch}/report").drop("batch").orderBy("batch_id").collect()
    assert [tuple(r) for r in report] == want and sum(r.rows_dropped for r in report) > 0
    got = spark.read.parquet(f"{scratch}/counts").selectExpr("account_id", "unix_millis(window_start) s", "txn_count").collect()
    assert len(got) == len(counted) and {(r.account_id, r.s): r.txn_count for r in got} == counted


def test_a_stream_that_goes_on_after_its_flush_writes_no_window_twice(spark, scratch):
    args = dict(source=f"{scratch}/in", counts=f"{scratch}/counts", report=f"{scratch}/report", checkpoint=f"{scratch}/cp",
                once=True, flush=True)
    land(f"{scratch}/in", [[(1, 1, 10_000, 1.0), (2, 2, 130_000, 1.0)]])
    run(jobs.window_report_job(spark, **args))
    # One row for a flushed window, one for a new window of the same time, and later one that closes both.
    land(f"{scratch}/in", [[(3, 2, 140_000, 1.0), (4, 1, 150_000, 1.0)]], start=1)
    run(jobs.window_report_job(spark, **args))
    land(f"{scratch}/in", [[(5, 2, 160_000, 1.0), (6, 3, 900_000, 1.0)]], start=2)
    run(jobs.window_report_job(spark, **args))
    got = sorted((r.account_id, r.s, r.txn_count) for r in spark.read.parquet(f"{scratch}/counts")
                 .selectExpr("account_id", "unix_millis(window_start) s", "txn_count").collect())
    assert got == [(1, 0, 1), (1, 120_000, 1), (2, 120_000, 1), (3, 840_000, 1)]
    report = spark.read.parquet(f"{scratch}/report").orderBy("batch_id").collect()
    assert [r.rows_dropped for r in report] == [0, 1, 1]
