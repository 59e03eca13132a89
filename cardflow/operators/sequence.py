"""Order-dependent operators that stay distributed under skew.

The fraud rule needs each row's *previous* row of the same account, and the
lateness check needs the largest event time among all *earlier* rows.  The
textbook forms, ``lag`` over ``Window.partitionBy(account)`` and ``max`` over
an unpartitioned window, put a whole account (or the whole table) into one
task.  One account can hold a third of all rows, so both are split here:

* :func:`with_previous` gives hot keys (more than ``hot_rows`` rows) a second
  partitioning column, a *chunk* that never decreases along the order (for
  example ``seq // 2^22``).  ``lag`` runs per (key, chunk); the first row of a
  chunk then takes the last row of the key's previous non-empty chunk from a
  per-chunk summary, whose size is bounded by the number of chunks.
* :func:`max_before` computes a global running maximum as a two-level scan:
  within fixed-width buckets of the order column, plus a prefix over the
  per-bucket maxima (one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.session import stored

HOT_ROWS = 1 << 22
CHUNK_ROWS = 1 << 22

_HOT = "_hot"
_CHUNK = "_chunk"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    carry: Sequence[str],
    *,
    chunk: Column,
    prefix: str = "prev_",
    hot_rows: int | None = HOT_ROWS,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: that column of the previous row
    of the same key in ``order`` (null for a key's first row).

    ``order`` must be a total order within a key, up to rows that are
    identical in every carried column.  ``chunk`` must never decrease along
    ``order``; it only matters for keys with more than ``hot_rows`` rows.  ``None`` says
    that ``df`` is so small that no key needs it, which saves the count.

    The hot keys are counted first (a map-side combined aggregate) and stored as a
    table.  All joins go without a hint: Spark broadcasts that table and the
    per-chunk summary when they are small, and where no key is hot its optimizer
    removes both, which leaves one shuffle and one ``lag``.  ``df`` is read up to three times; pass a
    :func:`~cardflow.session.stored` table if its rows are costly to compute.
    """
    keys = list(keys)
    order_cols = _cols(order)
    if hot_rows is None:
        before = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select("*", *[F.lag(c).over(before).alias(prefix + c) for c in carry])
    hot = df.groupBy(*keys).count().filter(F.col("count") > hot_rows).select(*keys)
    # A condition that is never true tells the optimizer that no key is hot.
    hot = hot.filter(F.lit(False)) if hot.isEmpty() else stored(hot)
    hot = hot.withColumn(_HOT, F.lit(True))
    tagged = (
        df.join(hot, keys, "left")
        .withColumn(_HOT, F.coalesce(F.col(_HOT), F.lit(False)))
        .withColumn(_CHUNK, F.when(F.col(_HOT), chunk))
    )
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
    in_chunk = tagged.withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for c in carry:
        in_chunk = in_chunk.withColumn(f"_lag_{c}", F.lag(c).over(w))

    # Last row of every hot chunk, then the previous chunk's last row per chunk.
    last = (
        tagged.filter(F.col(_HOT))
        .groupBy(*keys, _CHUNK)
        .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order_cols)).alias("_last"))
    )
    chunk_w = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = last.select(*keys, _CHUNK, F.lag("_last").over(chunk_w).alias("_before"))

    joined = in_chunk.join(before, keys + [_CHUNK], "left")
    out = joined
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_has_prev"), F.col(f"_lag_{c}")).otherwise(F.col("_before")[c]),
        )
    drop = [_HOT, _CHUNK, "_has_prev", "_before"] + [f"_lag_{c}" for c in carry]
    return out.drop(*drop)


def even_chunks(df: DataFrame, time: str, rows: int = CHUNK_ROWS) -> Column:
    """Chunks of the timestamp ``time`` for ``df``: equal spans, one for every ``rows`` rows of the table."""
    moment = F.unix_micros(time)
    first, last = df.select(F.min(moment)).scalar(), df.select(F.max(moment)).scalar()
    chunks = F.ceil(df.select(F.count(F.lit(1))).scalar() / F.lit(rows))
    return F.floor((moment - first) / (last - first + 1) * chunks)


def max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    *,
    bucket_width: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order`` (all keys).

    ``order`` is a numeric, unique arrival number.  Rows are cut into buckets
    of ``bucket_width`` consecutive order values; each bucket is scanned on
    its own, and the maxima of all earlier buckets come from a one-row-per-
    bucket prefix table.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    rows = df.withColumn("_bucket", bucket)
    per_bucket = rows.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bmax")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prefix"),
    )
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_within", F.max(value).over(within))
    return (
        scanned.join(prefix, "_bucket", "left")
        .withColumn(out, F.greatest(F.col("_within"), F.col("_prefix")))
        .drop("_bucket", "_within", "_prefix")
    )
