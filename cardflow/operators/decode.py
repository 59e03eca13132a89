"""Decoding transaction records, and setting aside those that cannot be read.

Copies of one record (the same file line, or the same topic offset) are
dropped first with ``dropDuplicates``, which Spark runs as a map-side
combined aggregate keyed by the record's address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.json import (
    classify_transaction,
    clean_text,
    raw_transaction,
    top_level_keys,
    utf8_text,
)

LINE_KEY = ["path", "line_no"]
RECORD_KEY = ["topic", "partition", "offset"]
DECODED = ["account_id", "ts_ms", "amount"]

STRICT_FIELDS = ("id", "timestamp", "accountId", "amount")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each file line once (repeated listings of a file are copies)."""
    return lines.dropDuplicates(LINE_KEY)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each topic record once (the export is at-least-once)."""
    return records.dropDuplicates(RECORD_KEY)


def decode_text(
    df: DataFrame, keep: list[str], text: Column, *, is_null: Column | None = None, with_id: bool = False
) -> DataFrame:
    """``keep`` columns plus ``reason, account_id, ts_ms, amount`` (and ``id``).

    The JSON parse is emitted through a one-element generator.  Catalyst
    cannot push a later filter (say, "accepted only") beneath a generator,
    so the parse runs once per record instead of once in the filter and
    again in the projection; the cheap field checks above it may repeat.
    """
    is_null = text.isNull() if is_null is None else is_null
    staged = df.select(*keep, clean_text(text).alias("_clean"), is_null.alias("_is_null"))
    parsed = staged.select(
        *keep, "_clean", "_is_null",
        F.inline(F.array(F.struct(raw_transaction("_clean", with_id=with_id).alias("_raw")))),
    )
    fields = classify_transaction(F.col("_raw"), F.col("_clean"), F.col("_is_null"), with_id=with_id)
    return parsed.select(*keep, *fields)


def decode_lines(lines: DataFrame, *, distinct: bool = True) -> DataFrame:
    """``path, line_no, line, reason, account_id, ts_ms, amount`` for every line.

    ``reason`` is null for accepted lines.
    """
    src = distinct_lines(lines) if distinct else lines
    return decode_text(src, [*LINE_KEY, "line"], F.col("line"))


def lenient(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed transactions: ``path, line_no, account_id, ts_ms, amount``."""
    return decode_lines(lines).filter(F.col("reason").isNull()).select(*LINE_KEY, *DECODED)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the lenient rule rejects: ``path, line_no, line, reason``."""
    return decode_lines(lines).filter(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def strict(
    lines: DataFrame, *, allowed: Sequence[str] = STRICT_FIELDS, fail: bool = False
) -> DataFrame:
    """Validate lines against a field list; unknown top-level fields make a line invalid.

    One row per line: ``path, line_no, valid, account_id, ts_ms, amount``
    (decoded values only when valid).  With ``fail=True`` the first invalid
    line stops the job; the check sits inside the returned ``valid`` column
    so the optimizer cannot prune it away.
    """
    decoded = decode_lines(lines)
    unknown = F.array_except(top_level_keys("line"), F.array(*[F.lit(a) for a in allowed]))
    valid = F.col("reason").isNull() & (F.size(unknown) == 0)
    out = decoded.withColumn("valid", F.coalesce(valid, F.lit(False)))
    if fail:
        message = F.concat(
            F.lit("invalid transaction line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string")
        )
        out = out.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))
    return out.select(
        *LINE_KEY,
        "valid",
        *[F.when(F.col("valid"), F.col(c)).alias(c) for c in DECODED],
    )


def decode_records(records: DataFrame, *, with_id: bool = False, distinct: bool = True) -> DataFrame:
    """Topic records with ``text`` (UTF-8 value), ``reason`` and decoded fields.

    Keeps the record address, key and broker timestamp.  Copies share their
    address and are dropped after decoding, so that only the small decoded
    columns are shuffled (``text`` is then kept for rejected records only,
    the ones that need it) instead of every raw value.
    """
    with_text = records.select(*RECORD_KEY, "key", "timestamp", utf8_text("value").alias("text"))
    decoded = decode_text(
        with_text, [*RECORD_KEY, "key", "timestamp", "text"], F.col("text"),
        is_null=F.col("text").isNull(), with_id=with_id,
    )
    if not distinct:
        return decoded
    return decoded.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))).dropDuplicates(RECORD_KEY)


def accepted_records(records: DataFrame, *, with_id: bool = False) -> DataFrame:
    """Topic records the lenient rule accepts, each address once."""
    return decode_records(records, with_id=with_id).filter(F.col("reason").isNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Bad topic records with the first reason that applies."""
    return (
        decode_records(records)
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, F.col("text").alias("value"), "reason")
    )
