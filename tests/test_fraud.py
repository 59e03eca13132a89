import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.operators import fraud
from cardflow.operators.sequence import even_chunks, max_before, with_previous

NAN = float("nan")

# Made-up sequences, one per account, each showing one part of the rule.
SEQUENCES = {
    1: ([0.5, 501], [2]),
    2: ([1, 501], []),
    3: ([0.5, 500], []),
    4: ([0.5, 20, 501], []),
    5: ([0.5, 0.2, 501], [3]),
    6: ([0.5, 501, 502], [2]),
    7: ([0.5, 501, 0.1, 900], [2, 4]),
    8: ([-5, 501], [2]),
    9: ([501, 0.5], []),
    10: ([0.5, NAN, 501], []),
    11: ([0, 500.01], [2]),
}


def _feed(spark, sequences, interleave=True):
    rows = []
    width = max(len(a) for a, _ in sequences.values())
    seq = 0
    order = range(width) if interleave else None
    if interleave:
        for pos in order:
            for acc, (amounts, _) in sorted(sequences.items()):
                if pos < len(amounts):
                    seq += 1
                    rows.append((seq, acc, 1_000 * seq, float(amounts[pos]), pos + 1))
    return spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double, pos int")


def test_rule_on_golden_sequences(spark):
    feed = _feed(spark, SEQUENCES)
    alerts = fraud.feed_alerts(feed, extra=["pos"]).collect()
    got = {}
    for a in alerts:
        got.setdefault(a["account_id"], []).append(a["pos"])
    want = {acc: pos for acc, (_, pos) in SEQUENCES.items() if pos}
    assert {k: sorted(v) for k, v in got.items()} == want


def _model(amounts, small=1.0, large=500.0):
    """The detector as a state machine: flag, alert, clear."""
    flag, out = False, []
    for i, a in enumerate(amounts):
        if flag and a > large and not math.isnan(a):
            out.append(i)
        flag = a < small
    return out


AMOUNT = st.sampled_from([-1.0, 0.0, 0.5, 1.0, 20.0, 500.0, 500.01, 900.0, NAN])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(AMOUNT, min_size=1, max_size=6), min_size=1, max_size=4))
def test_rule_matches_state_machine(spark, accounts):
    seqs = {i + 1: (amts, [p + 1 for p in _model(amts)]) for i, amts in enumerate(accounts)}
    feed = _feed(spark, seqs)
    got = sorted((a["account_id"], a["pos"]) for a in fraud.feed_alerts(feed, extra=["pos"]).collect())
    want = sorted((acc, p) for acc, (_, ps) in seqs.items() for p in ps)
    assert got == want


def test_hot_account_split_equals_plain_lag(spark):
    # Made-up feed where account 100 holds two thirds of the rows.
    rows = [(s, 100 if s % 3 else s % 7, s * 10, float((s * 37) % 11) / 10.0 * (600 if s % 5 == 0 else 1))
            for s in range(1, 3001)]
    feed = spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double")
    split = with_previous(feed, ["account_id"], ["seq"], ["seq", "amount"],
                          chunk=F.floor(F.col("seq") / 97), hot_rows=50)
    w = Window.partitionBy("account_id").orderBy("seq")
    plain = feed.select("seq", F.lag("seq").over(w).alias("p_seq"), F.lag("amount").over(w).alias("p_amount"))
    a = sorted(tuple(r) for r in split.select("seq", "prev_seq", "prev_amount").collect())
    b = sorted(tuple(r) for r in plain.collect())
    assert a == b


def test_even_chunks_follow_time_and_table_size(spark):
    df = spark.range(100).select(F.timestamp_seconds("id").alias("t"))
    chunks = [r.c for r in df.select("t", even_chunks(df, "t", rows=30).alias("c")).orderBy("t").collect()]
    assert chunks == sorted(chunks) and set(chunks) == {0, 1, 2, 3}
    assert max(chunks.count(c) for c in set(chunks)) <= 30


def test_without_hot_keys_one_shuffle_and_no_join(spark):
    df = spark.createDataFrame([(1, 1), (1, 2)], "k int, s int")
    prev = with_previous(df, ["k"], ["s"], ["s"], chunk=F.col("s"))
    plan = spark._jvm.PythonSQLUtils.explainString(prev._jdf.queryExecution(), "simple")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_max_before_is_a_global_running_max(spark):
    rows = [(s, (s * 7919) % 1000) for s in range(0, 500)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = {r["seq"]: r["m"] for r in max_before(df, "seq", "ts", "m", bucket_width=13).collect()}
    best = None
    for s, ts in rows:
        assert got[s] == best
        best = ts if best is None else max(best, ts)


def test_max_gap_limits_the_rule(spark):
    # Made-up pairs: within the gap, beyond it, and with the small row's time later.
    rows = [(1, 1, 0, 0.5), (2, 1, 10, 900.0), (3, 1, 20, 0.5), (4, 1, 10_000, 900.0), (5, 2, 50, 0.5), (6, 2, 0, 900.0)]
    feed = spark.createDataFrame(rows, "seq long, account_id long, ts_ms long, amount double")
    got = sorted((r["seq"], r["gap_ms"]) for r in fraud.feed_alerts(feed, max_gap_ms=100).collect())
    assert got == [(2, 10), (6, -50)]


def test_flag_state_holds_last_small_transaction(spark):
    feed = _feed(spark, {1: ([900, 0.5], []), 2: ([0.5, 900], []), 3: ([NAN], []), 4: ([-3], [])})
    got = sorted((r["account_id"], r["amount"]) for r in fraud.flag_state(feed).collect())
    assert got == [(1, 0.5), (4, -3.0)]
