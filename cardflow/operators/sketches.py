"""Bounded-memory summaries: frequent items, distinct counts, quantiles.

* Frequent items use Misra-Gries summaries (Misra and Gries, 1982), which are
  mergeable (Agarwal et al., *Mergeable Summaries*, PODS 2012): every task
  folds its rows into at most ``k`` counters inside ``mapInPandas``, and the
  summaries meet in one small grouped sum.  Each estimate undercounts by at
  most ``N / (k + 1)``.
* Distinct counts are Spark's DataSketches HyperLogLog aggregate.
* Quantiles are Spark's Greenwald-Khanna based ``percentile_approx``, whose
  answers are values present in the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fold(keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate keys, then cut the summary back to at most ``k`` counters."""
    if len(keys) == 0:
        return keys, counts
    uniq, inv = np.unique(keys, return_inverse=True)
    summed = np.bincount(inv, weights=counts).astype(np.int64)
    if len(uniq) > k:
        cut = np.partition(summed, len(summed) - (k + 1))[len(summed) - (k + 1)]
        summed = summed - cut
        keep = summed > 0
        uniq, summed = uniq[keep], summed[keep]
    return uniq, summed


def _misra_gries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        for pdf in batches:
            values = pdf[column].dropna().to_numpy(dtype=np.int64)
            if len(values) == 0:
                continue
            batch_keys, batch_counts = np.unique(values, return_counts=True)
            keys, counts = _fold(
                np.concatenate([keys, batch_keys]), np.concatenate([counts, batch_counts]), k
            )
        yield pd.DataFrame({"key": keys, "est": counts})

    return run


def heavy_hitters(df: DataFrame, column: str, *, share: float, error: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    Every key with a true count of at least ``share * N`` is reported, no key
    below ``(share - error) * N`` is, and each estimate is within
    ``error * N`` of the truth.  Memory per task is ``O(1 / error)``; the
    merged summary has at most ``k`` rows per input partition.
    """
    k = int(math.ceil(1.0 / error)) + 1
    summaries = df.select(column).mapInPandas(_misra_gries(column, k), "key long, est long")
    merged = summaries.groupBy("key").agg(F.sum("est").alias("est_count"))
    total = df.select(F.count(F.col(column))).scalar()
    return merged.filter(F.col("est_count") >= F.lit(share - error) * total).select(
        F.col("key").alias(column), F.col("est_count").cast("bigint").alias("est_count")
    )


def distinct_per_group(
    df: DataFrame, group: str, column: str, *, out: str, lg_k: int = 15
) -> DataFrame:
    """Estimated distinct ``column`` values per ``group`` (at least 1 for a non-empty group).

    Uses Spark's DataSketches HyperLogLog aggregate with 2^``lg_k``
    registers: each task builds one compact sketch per group, the sketches
    are merged after the shuffle, and small groups stay in the sketch's
    exact sparse mode.  At ``lg_k = 15`` the relative standard error is
    about 0.6%, so a 2% bound holds at roughly 3.5 standard errors.
    """
    return df.groupBy(group).agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(1)).cast("bigint").alias(out)
    )


def quantiles(
    df: DataFrame,
    column: str,
    levels: Sequence[float],
    *,
    out: str,
    group: Sequence[str] = (),
    accuracy: int = 20_000,
) -> DataFrame:
    """Approximate quantiles of ``column`` at ``levels``: one row per (group, level).

    The rank error is at most ``N / accuracy``.
    """
    lv = [float(q) for q in levels]
    agg = df.groupBy(*group).agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in lv]), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in lv]).alias("q"), F.col("_values").alias(out))
    return agg.select(*group, F.inline(pairs))
