"""Word patterns and keys shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but space and the control characters tab to carriage return.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

#: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def free_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    free = []
    for name in names:
        while name in taken:
            name += "_"
        free.append(name)
    return free


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as written."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, pattern: str = WORD) -> Column:
    """The words of ``text`` in order; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that identify a row by the named columns.

    Safe with nulls and with repeated ids; rows equal in all of the columns
    share a key.
    """
    return [
        F.xxhash64(F.lit(seed), *(F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in columns)).alias(name)
        for seed, name in ((1, "key_a"), (2, "key_b"))
    ]
