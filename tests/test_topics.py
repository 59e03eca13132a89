import pytest
from pyspark.sql import functions as F

from cardflow.operators import decode, sketches, topics
from cardflow.sources import tables
from tests import json_model as ref

KEYS = ["topic", "partition", "offset"]


def _records(spark, folder):
    rows = tables.topic_records(spark, folder).dropDuplicates(KEYS).collect()
    out = []
    for r in rows:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        reason, vals = ref.lenient(text)
        out.append((r, text, reason, vals))
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_topic_checks_match_python(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = tables.topic_records(spark, folder)
    rows = _records(spark, folder)

    quarantine = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in decode.quarantine(records).collect()}
    want_q = {(r["topic"], r["partition"], r["offset"]): reason for r, _, reason, _ in rows if reason}
    assert quarantine == want_q

    mismatch = {(r["topic"], r["partition"], r["offset"]): r["key_text"] for r in topics.key_mismatch(records).collect()}
    want_m = {}
    for r, _, reason, vals in rows:
        if reason:
            continue
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        if key is None or not key.isdigit() or key != str(vals[0]):
            want_m[(r["topic"], r["partition"], r["offset"])] = key
    assert mismatch == want_m

    by_id = {}
    for r, text, reason, vals in rows:
        rid = None if reason else ref.record_id(text)
        if rid is not None:
            by_id.setdefault(rid, []).append((r, vals))
    dups = {r["id"]: (r["records"], r["versions"]) for r in topics.duplicate_ids(records).collect()}
    want_d = {i: (len(v), len({repr(x[1]) for x in v})) for i, v in by_id.items() if len(v) > 1}
    assert dups == want_d

    winners = {r["id"]: (r["topic"], r["partition"], r["offset"]) for r in topics.first_by_id(records).collect()}
    want_w = {
        i: min(((x[0]["timestamp"], x[0]["topic"], x[0]["partition"], x[0]["offset"]) for x in v))[1:]
        for i, v in by_id.items()
    }
    assert winners == want_w

    spread = {r["account_id"]: (r["partitions"], r["records"]) for r in topics.partition_spread(records, "card-tx").collect()}
    per_acc = {}
    for r, _, reason, vals in rows:
        if reason or r["topic"] != "card-tx":
            continue
        parts, n = per_acc.get(vals[0], (set(), 0))
        per_acc[vals[0]] = (parts | {r["partition"]}, n + 1)
    assert spread == {a: (len(p), n) for a, (p, n) in per_acc.items() if len(p) > 1}


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - q * n) for p in positions) <= 0.001 * n + 1


def test_quantiles_within_rank_bound(spark, sf001):
    feed = tables.feed(spark, sf001).filter(~F.isnan("amount"))
    levels = [0.01, 0.25, 0.5, 0.99]
    got = sketches.quantiles(feed, "amount", levels, out="amount").collect()
    values = [r["amount"] for r in feed.select("amount").collect()]
    assert len(got) == len(levels)
    for r in got:
        assert _rank_ok(values, r["q"], r["amount"]), r


def test_heavy_hitters_bounds_under_skew(spark):
    # Made-up skewed keys: key 0 holds a third of all rows, a few keys hold 1-3%.
    rows = [(0,)] * 30000 + [(k,) for k in range(1, 5) for _ in range(1000 * k)] + [(100 + i,) for i in range(50000)]
    df = spark.createDataFrame(rows, "account_id long").repartition(8)
    n = len(rows)
    got = {r["account_id"]: r["est_count"] for r in sketches.heavy_hitters(df, "account_id", share=0.01, error=0.001).collect()}
    truth = {}
    for (k,) in rows:
        truth[k] = truth.get(k, 0) + 1
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - truth[k]) <= 0.001 * n


def test_distinct_estimates_within_two_percent(spark, sf001):
    from cardflow.functions.time import utc_day

    feed = tables.feed(spark, sf001).withColumn("day", utc_day("ts_ms"))
    est = {r["day"]: r["est_accounts"] for r in sketches.distinct_per_group(feed, "day", "account_id", out="est_accounts").collect()}
    exact = {r["day"]: r["n"] for r in feed.groupBy("day").agg(F.countDistinct("account_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.02 * n and est[d] >= 1


def test_quarantine_and_reject_reports_match_python(spark, odd_dir):
    import datetime as dt

    from cardflow.plans.files import file_reject_reasons
    from cardflow.plans.topic import quarantine_reasons_daily

    want = {}
    for r, _, reason, _ in _records(spark, odd_dir):
        if reason:
            day = r["timestamp"].astimezone(dt.timezone.utc).date() if r["timestamp"].tzinfo else r["timestamp"].date()
            key = (r["topic"], day, reason)
            want[key] = want.get(key, 0) + 1
    got = {(r["topic"], r["broker_date"], r["reason"]): r["records"] for r in quarantine_reasons_daily(spark, odd_dir).collect()}
    assert got == want

    lines = tables.transaction_lines(spark, odd_dir).dropDuplicates(["path", "line_no"]).collect()
    want_lines = {}
    for r in lines:
        reason, _ = ref.lenient(r["line"])
        if reason:
            n, first = want_lines.get((r["path"], reason), (0, None))
            want_lines[(r["path"], reason)] = (n + 1, r["line_no"] if first is None else min(first, r["line_no"]))
    got_lines = {(r["path"], r["reason"]): (r["lines"], r["first_line_no"]) for r in file_reject_reasons(spark, odd_dir).collect()}
    assert got_lines == want_lines


def test_decoding_before_or_after_dropping_copies_agrees(spark, odd_dir):
    records = tables.topic_records(spark, odd_dir)
    cols = ["topic", "partition", "offset", "reason", "account_id", "ts_ms", "amount", "id"]
    first = decode.decode_records(records, with_id=True)
    later = decode.decode_records(decode.distinct_records(records), with_id=True, distinct=False)
    assert sorted(map(repr, first.select(*cols).collect())) == sorted(map(repr, later.select(*cols).collect()))
    bad_first = first.filter("reason is not null").select("offset", "text").collect()
    bad_later = later.filter("reason is not null").select("offset", "text").collect()
    assert sorted(map(repr, bad_first)) == sorted(map(repr, bad_later))
