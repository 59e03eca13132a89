"""Analyses without reference SQL, checked row by row against the plain-Python rules."""

import json
import math

import pytest

from cardflow.plans import events, feed, files
from cardflow.sources import tables
from tests import json_model as ref

ALLOWED = {"id", "timestamp", "accountId", "amount"}


def _keys(text):
    """Top-level keys of the first JSON value, repeats included."""
    seen = []

    def hook(pairs):
        if not seen:
            seen.append([k for k, _ in pairs])
        return dict(pairs)

    s = ref.clean(text)
    try:
        decoder = json.JSONDecoder(object_pairs_hook=hook, parse_constant=ref._reject_constant)
        value, _ = decoder.raw_decode(s)
    except ValueError:
        return None
    return list(value.keys()) if isinstance(value, dict) else None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_strict_validation(spark, data_root, name):
    base = f"{data_root}/{name}"
    got = {(r["path"], r["line_no"]): (r["valid"], r["account_id"], r["ts_ms"], r["amount"])
           for r in files.decode_transactions_strict(spark, base).collect()}
    lines = tables.transaction_lines(spark, base).dropDuplicates(["path", "line_no"]).collect()
    assert len(got) == len(lines)
    for r in lines:
        reason, vals = ref.lenient(r["line"])
        valid = reason is None and set(_keys(r["line"]) or []) <= ALLOWED
        row = got[(r["path"], r["line_no"])]
        assert row[0] == valid, r["line"]
        if valid:
            assert row[1:3] == vals[:2] and (row[3] == vals[2] or (math.isnan(row[3]) and math.isnan(vals[2])))
        else:
            assert row[1:] == (None, None, None)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_file_load_report(spark, data_root, name):
    base = f"{data_root}/{name}"
    got = {r["path"]: tuple(r)[1:] for r in files.file_load_report(spark, base).collect()}
    rows = tables.transaction_lines(spark, base).collect()
    per_path = {}
    copies = {}
    for r in rows:
        copies[(r["path"], r["line_no"])] = copies.get((r["path"], r["line_no"]), 0) + 1
        per_path.setdefault(r["path"], {})[r["line_no"]] = r["line"]
    want = {}
    for path, lines in per_path.items():
        decoded = [ref.lenient(line) for line in lines.values()]
        accepted = [v for reason, v in decoded if reason is None]
        ts = [v[1] for v in accepted]
        want[path] = (
            len(lines),
            max(copies[(path, n)] for n in lines),
            sum(1 for line in lines.values() if ref.clean(line) == ""),
            len(accepted),
            len(lines) - len(accepted),
            min(ts) if ts else None,
            max(ts) if ts else None,
        )
    assert got == want


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_event_property_k(spark, data_root, name):
    base = f"{data_root}/{name}"
    def order(pair):
        return (pair[0], pair[1] is None, pair[1] or 0)

    got = sorted(((r["event_id"], r["k"]) for r in events.events_props_decode(spark, base).collect()), key=order)
    want = []
    for r in tables.read_table(spark, base, "events").select("event_id", "props").collect():
        k = None
        if r["props"] is not None:
            ok, v = ref.first_value(r["props"])
            if ok and isinstance(v, dict):
                x = v.get("k")
                if isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63:
                    k = x
        want.append((r["event_id"], k))
    assert got == sorted(want, key=order)


def test_print_records_read_back(spark, odd_dir):
    rows = {r["seq"]: r for r in tables.feed(spark, odd_dir).collect()}
    printed = feed.print_records(spark, odd_dir).collect()
    assert len(printed) == len(rows)
    for p in printed:
        obj = json.loads(p["line"])
        src = rows[p["seq"]]
        assert set(obj) == {"seq", "account_id", "ts_ms", "amount"} and "\n" not in p["line"]
        assert (obj["seq"], obj["account_id"], obj["ts_ms"]) == (src["seq"], src["account_id"], src["ts_ms"])
        if math.isnan(src["amount"]):
            assert obj["amount"] == "NaN"
        else:
            assert obj["amount"] == src["amount"]
