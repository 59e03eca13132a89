import datetime as dt

from cardflow.operators import windows

# Made up for this test: two accounts share a window, one row lies on a window's
# first millisecond and one on its last.
START = 1_700_000_040_000
ROWS = [(START, 7), (START + 119_999, 7), (START + 120_000, 7), (START + 60_000, 8), (START + 500_000, 9)]


def test_two_minute_counts(spark):
    df = spark.createDataFrame(ROWS, "ts_ms long, account_id long")
    got = sorted(
        (int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - START, r["account_id"], r["txn_count"])
        for r in windows.window_counts(df).collect()
    )
    assert START % 120_000 == 0
    assert got == [(0, 7, 2), (0, 8, 1), (120_000, 7, 1), (480_000, 9, 1)]


def test_windows_before_the_epoch(spark):
    df = spark.createDataFrame([(-1, 1), (0, 1)], "ts_ms long, account_id long")
    got = sorted(
        (r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp(), r["txn_count"])
        for r in windows.window_counts(df).collect()
    )
    assert got == [(-120.0, 1), (0.0, 1)]


def test_window_end_is_start_plus_size(spark):
    df = spark.createDataFrame(ROWS, "ts_ms long, account_id long")
    for r in windows.window_counts(df, size_ms=86_400_000).collect():
        assert r["window_end"] - r["window_start"] == dt.timedelta(days=1)


def test_sums_propagate_nan_and_refunds(spark):
    df = spark.createDataFrame(
        [(1, 0, 10.0), (1, 1, -4.0), (2, 0, float("nan")), (2, 1, 1.0)], "account_id long, ts_ms long, amount double"
    )
    got = {r["account_id"]: r["amount_sum"] for r in windows.window_amount_sums(df).collect()}
    assert got[1] == 6.0 and got[2] != got[2]


def test_extreme_times_do_not_fail_the_job(spark):
    # Made-up decoded times at the edges of the 64-bit range.
    df = spark.createDataFrame([(9223372036854775000, 1), (-9223372036854775000, 1), (0, 1)], "ts_ms long, account_id long")
    rows = windows.window_counts(df).collect()
    assert sum(r["txn_count"] for r in rows) == 3
