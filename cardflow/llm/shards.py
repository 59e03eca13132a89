"""Size-bounded shards by extendible hashing.

Every row has a 63-bit address, the hash of its identifying columns.  A shard
is a bucket of addresses that share their first bits.  The directory starts
with one bucket for everything; a bucket over the byte limit splits on its
next bit, and only such buckets do, so shards stay as large as the limit
allows while a later table with more rows splits only the shards it fills.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.landing import landed

ADDRESS_BITS = 63


def _prefix(address: Column, bits: Column | int, width: int = ADDRESS_BITS) -> Column:
    bits = bits if isinstance(bits, Column) else F.lit(bits)
    return F.call_function("shiftright", address, (F.lit(width) - bits).cast("int"))


def _directory(rows: DataFrame, max_bytes: int, low: int, high: int) -> DataFrame:
    """For each used ``high``-bit prefix, the shallowest bucket of at least ``low``
    bits that holds it and fits.  Prefixes whose every bucket is too large are absent.

    A bucket whose rows all share one address can't be split by more bits, so
    it counts as fitting; ``assign_shards`` cuts it into parts.
    """
    leaves = rows.groupBy(_prefix(F.col("address"), high).alias("leaf")).agg(
        F.sum("n_bytes").alias("b"),
        F.count(F.lit(1)).alias("n"),
        F.min("address").alias("first"),
        F.max("address").alias("last"),
    )
    nested = leaves.withColumn("bits", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "bucket", _prefix(F.col("leaf"), F.col("bits"), high)
    )
    buckets = nested.groupBy("bits", "bucket").agg(
        F.sum("b").alias("shard_bytes"),
        F.sum("n").alias("shard_rows"),
        (F.min("first") == F.max("last")).alias("one_address"),
    )
    fits = buckets.filter((F.col("shard_bytes") <= max_bytes) | F.col("one_address"))
    found = F.struct("bits", "bucket", "shard_bytes", "shard_rows", "one_address")
    return (
        nested.select("leaf", "bits", "bucket")
        .join(fits, ["bits", "bucket"])
        .groupBy("leaf")
        .agg(F.min_by(found, "bits").alias("found"))
        .select("leaf", "found.*")
    )


def assign_shards(
    docs: DataFrame,
    *,
    keys: Sequence[str] = ("doc_id", "text"),
    content: str = "text",
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` bytes of ``content``.

    Returns ``keys`` other than ``content``, ``n_bytes``, ``shard`` (the
    bucket's bits, ``*`` when one shard holds everything, with ``-part`` where
    copies of one row had to be dealt over several shards), ``shard_bytes``
    and ``shard_rows``.

    Null content has no bytes.  Rows equal in every key share an address; if
    together they exceed the limit they are dealt out in parts that fit.  One
    row larger than the limit has a shard of its own.  Other columns are
    ignored; an empty table gives no rows.
    """
    kept = [c for c in keys if c != content]
    address = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in keys))
    narrow = docs.select(
        *kept,
        address.bitwiseAND(F.lit((1 << ADDRESS_BITS) - 1)).alias("address"),
        F.coalesce(F.octet_length(F.col(content)), F.lit(0)).cast("long").alias("n_bytes"),
    )
    rows = landed(narrow, "addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    wanted = math.ceil(math.log2(max(total / max_bytes, 1)))
    low, high = 0, min(wanted + 4, 24)
    done: list[DataFrame] = []
    while True:
        directory = landed(_directory(rows, max_bytes, low, high), "directory")
        leaf = _prefix(F.col("address"), high).alias("leaf")
        addressed = rows.withColumn("leaf", leaf)
        done.append(addressed.join(directory, "leaf").drop("leaf"))
        open_rows = addressed.join(directory, "leaf", "left_anti").drop("leaf")
        if high == ADDRESS_BITS or open_rows.isEmpty():
            break
        rows, low, high = landed(open_rows, "oversized"), high + 1, min(high + 8, ADDRESS_BITS)
    placed = reduce(DataFrame.unionByName, done)
    return _label(placed, kept, max_bytes)


def _label(placed: DataFrame, kept: list[str], max_bytes: int) -> DataFrame:
    bits = F.when(F.col("bits") == 0, F.lit("*")).otherwise(
        F.lpad(F.bin("bucket"), F.col("bits"), F.lit("0"))
    )
    over = F.col("one_address") & (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    out = [*kept, "n_bytes"]
    whole = placed.filter(~over).select(*out, bits.alias("shard"), "shard_bytes", "shard_rows")
    # Copies of one row: all have the same size, so a part takes a fixed number.
    in_part = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes"))).cast("long")
    nth = F.row_number().over(Window.partitionBy("address").orderBy("n_bytes")) - 1
    parts = (
        placed.filter(over)
        .withColumn("in_part", in_part)
        .withColumn("part", F.floor(nth / F.col("in_part")).cast("long"))
        .withColumn("shard_rows", F.least("in_part", F.col("shard_rows") - F.col("part") * F.col("in_part")))
    )
    return whole.unionByName(
        parts.select(
            *out,
            F.concat(bits, F.lit("-"), F.col("part")).alias("shard"),
            (F.col("shard_rows") * F.col("n_bytes")).alias("shard_bytes"),
            "shard_rows",
        )
    )
