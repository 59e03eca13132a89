import math

import pytest
from pyspark.sql import functions as F

from cardflow.functions.json import transaction_struct
from cardflow.operators import decode
from cardflow.sources import tables
from tests import json_model as ref

# Made-up transaction lines covering each kind of damage the decoders must handle.
CASES = [
    ('{"id":1,"accountId":1,"timestamp":5,"amount":342}', None, (1, 5, 342.0)),
    ('{"accountId":1}', None, (1, 0, 0.0)),
    ('{"accountId":1,"timestamp":5,"amount":null}', None, (1, 5, 0.0)),
    ("{}", None, (0, 0, 0.0)),
    ('{"AccountId":1}', None, (0, 0, 0.0)),
    ('{"accountId":"7","timestamp":5,"amount":"2.5"}', None, (7, 5, 2.5)),
    ('{"accountId":1.9,"timestamp":-5.7,"amount":1}', None, (1, -5, 1.0)),
    ('{"accountId":1,"accountId":2}', None, (2, 0, 0.0)),
    ('{"accountId":1} x', None, (1, 0, 0.0)),
    ('﻿  {"accountId":3}\r', None, (3, 0, 0.0)),
    ('{"accountId":"12.0","amount":"1e2"}', None, (12, 0, 100.0)),
    ('{"accountId":1,"timestamp":5,"amount":"abc"}', "bad_field", None),
    ('{"accountId":true,"timestamp":5,"amount":1}', "bad_field", None),
    ('{"accountId":[1]}', "bad_field", None),
    ('{"amount":{"v":1}}', "bad_field", None),
    ('{"accountId":99999999999999999999}', "bad_field", None),
    ("{'accountId':1}", "not_json", None),
    ('{"accountId":1,"amount":NaN}', "not_json", None),
    ('{"accountId":1,', "not_json", None),
    ("abc", "not_json", None),
    ("42", "not_object", None),
    ('[{"accountId":1}]', "not_object", None),
    ('"7000454700"', "not_object", None),
    ("", "blank", None),
    ("  \t ", "blank", None),
    (None, "null_value", None),
]


def _decode_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = df.select("i", transaction_struct("text").alias("t")).select(
        "i", "t.reason", "t.account_id", "t.ts_ms", "t.amount"
    )
    return {r["i"]: r for r in out.collect()}


def _same(got, want_reason, want_values):
    if got["reason"] != want_reason:
        return False
    if want_reason is not None:
        return True
    acc, ts, amt = want_values
    same_amount = (math.isnan(amt) and math.isnan(got["amount"])) or got["amount"] == amt
    return got["account_id"] == acc and got["ts_ms"] == ts and same_amount


def test_golden_cases(spark):
    got = _decode_texts(spark, [c[0] for c in CASES])
    for i, (text, reason, values) in enumerate(CASES):
        assert _same(got[i], reason, values), (text, got[i])


def test_python_model_agrees_on_golden_cases():
    for text, reason, values in CASES:
        assert ref.lenient(text) == (reason, values), text


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lenient_rule_matches_python_model_on_landed_data(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines = [r["line"] for r in tables.transaction_lines(spark, base).select("line").distinct().collect()]
    values = [
        r["t"] for r in tables.topic_records(spark, base).select(F.decode("value", "UTF-8").alias("t")).distinct().collect()
    ]
    texts = lines + values
    got = _decode_texts(spark, texts)
    wrong = []
    for i, text in enumerate(texts):
        reason, vals = ref.lenient(text)
        if not _same(got[i], reason, vals):
            wrong.append((text, reason, vals, got[i]))
    assert not wrong, wrong[:5]


def test_lenient_decode_keeps_each_line_once(spark, odd_dir):
    lines = tables.transaction_lines(spark, odd_dir)
    out = decode.lenient(lines)
    assert out.count() == out.select("path", "line_no").distinct().count()
    assert out.columns == ["path", "line_no", "account_id", "ts_ms", "amount"]


def test_strict_rejects_unknown_fields(spark):
    # Made-up lines: allowed fields only, an unknown field, a misspelt field, a bad quote.
    rows = [
        ("f", 1, '{"id":1,"timestamp":5,"accountId":1,"amount":2}'),
        ("f", 2, '{"timestamp":5,"accountId":1,"amount":2,"memo":"x"}'),
        ("f", 3, '{"AccountId":1}'),
        ("f", 4, '{"accountId":1}'),
        ("f", 5, "{'accountId':1}"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r["line_no"]: r for r in decode.strict(df).collect()}
    assert [got[i]["valid"] for i in range(1, 6)] == [True, False, False, True, False]
    assert got[4]["ts_ms"] == 0 and got[2]["account_id"] is None


def test_strict_fail_mode_stops_on_invalid_line(spark):
    # A made-up line with an unknown field.
    df = spark.createDataFrame([("f", 1, '{"memo":1}')], "path string, line_no long, line string")
    with pytest.raises(Exception, match="invalid transaction line"):
        decode.strict(df, fail=True).collect()


def test_quarantine_and_good_records_cover_each_record_once(spark, odd_dir):
    records = tables.topic_records(spark, odd_dir)
    bad = decode.quarantine(records)
    good = decode.accepted_records(records)
    keys = ["topic", "partition", "offset"]
    distinct = records.select(*keys).distinct().count()
    assert bad.count() + good.count() == distinct
    assert bad.join(good.select(*keys), keys).count() == 0
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "blank", "not_json", "not_object", "bad_field"}
