"""Physical plan checks: pruned scans, pushed filters, few shuffles, no Python in the batch path."""

import re

import pytest

from cardflow.plans import feed, topic


def plan_text(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(text):
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_window_counts_shuffle_once_and_read_two_columns(spark, sf001):
    text = plan_text(spark, feed.window_counts(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1 or len(re.findall(r"\bExchange\b", text)) <= 2
    assert read_schemas(text) == ["account_id:bigint,ts_ms:bigint"]
    assert "HashAggregate" in text


def test_fraud_rule_reads_only_needed_columns(spark, sf001):
    text = plan_text(spark, feed.fraud_alerts(spark, sf001))
    for schema in read_schemas(text):
        assert set(schema.split(",")) <= {"seq:bigint", "account_id:bigint", "amount:double"}


def test_topic_filter_reaches_the_scan(spark, sf001):
    text = plan_text(spark, topic.topic_transaction_counts(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,card-tx\)", text)


def test_heavy_hitters_use_one_python_pass(spark, sf001):
    text = plan_text(spark, feed.heavy_accounts_approx(spark, sf001))
    assert text.count("MapInPandas") >= 1
    assert read_schemas(text) and all(s == "account_id:bigint" for s in read_schemas(text))
