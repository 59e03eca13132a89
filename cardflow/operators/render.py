"""Rendering records as JSON text lines (the jobs' print output)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_number(c: Column) -> Column:
    """A double as JSON: a number that reads back to the same value, or a string
    for NaN and the infinities, which JSON numbers cannot hold."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit('"NaN"'))
        .when(c == F.lit(float("inf")), F.lit('"Infinity"'))
        .when(c == F.lit(float("-inf")), F.lit('"-Infinity"'))
        .otherwise(c.cast("string"))
    )


def transaction_json(df: DataFrame) -> Column:
    """One single-line JSON object per transaction with keys seq, account_id, ts_ms, amount."""
    def integer(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("null"))

    return F.concat(
        F.lit('{"seq":'), integer("seq"),
        F.lit(',"account_id":'), integer("account_id"),
        F.lit(',"ts_ms":'), integer("ts_ms"),
        F.lit(',"amount":'), json_number(F.col("amount")),
        F.lit("}"),
    )
