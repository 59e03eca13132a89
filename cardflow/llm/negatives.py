"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Every anchor meets every row, in blocks.  The anchors of a block are linked to a
minimum spanning tree.  A row's score with an anchor lies within the length
of the anchor's edge, times the row's own length, of its score with the
parent anchor, so walking down the tree bounds all scores.  Only rows whose
bounds reach into a window that the anchor looks for are scored exactly.

Blocks of anchors are stored in the shared folder and read one at a time, so
neither a task nor Spark's driver ever holds all anchors.  The anchors are rows
too: searching them first tells from which score on a row can matter at all.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.files import open_folder
from cardflow.llm.landing import landed, scratch_path

#: Anchors of a block, and rows that meet them at a time.
ANCHORS, ROWS = 512, 4096
#: Scores are cut to this, so that a hundred times a score fits 64 bits.
MOST = 1 << 56

FOUND = "anchor long, part int, id long, score long"


class Block(NamedTuple):
    """Anchors by their depth in the tree, and the windows of scores each looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    high: np.ndarray


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Every component times ``scale``, rounded down; short vectors are filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[row, place] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * width < 2**53:
        return one @ other.T
    big = [np.array([int(x) for x in m.ravel()], object).reshape(m.shape) for m in (one, other)]
    return np.clip(big[0] @ big[1].T, -MOST, MOST).astype(np.float64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of every row in a minimum spanning tree rooted at the first."""
    n = len(vectors)
    square = (vectors**2).sum(axis=1)
    parent, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    nearest = np.full(n, np.inf)
    edge = np.zeros(n)
    outside = np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        outside[at] = False
        away = np.sqrt(np.maximum(square + square[at] - 2 * (vectors @ vectors[at]), 0))
        closer = outside & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(outside, nearest, np.inf)))
        # Measured again without cancellation, as bounds rely on it.
        edge[at] = np.linalg.norm(vectors[at] - vectors[parent[at]])
        depth[at] = depth[parent[at]] + 1
    return parent, edge, depth


def _blocks(scale: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ANCHORS):
                batch = whole.slice(at, ANCHORS)
                vectors = whole_numbers(batch.column("embedding"), scale)
                parent, edge, depth = spanning_tree(vectors)
                order = np.argsort(depth, kind="stable")
                place = np.argsort(order)
                windows = batch.column("windows").to_pylist()
                most = max(map(len, windows))
                # Windows that an anchor doesn't have are empty.
                low = np.array([[w["low"] for w in ws] + [MOST] * (most - len(ws)) for ws in windows]).reshape(-1, most)
                high = np.array([[w["high"] for w in ws] + [-MOST] * (most - len(ws)) for ws in windows]).reshape(-1, most)
                ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
                block = Block(
                    ids[order], labels[order], vectors[order], place[parent[order]], edge[order],
                    np.searchsorted(depth[order], np.arange(depth.max() + 2)), low[order], high[order],
                )
                yield pa.record_batch({"block": pa.array([pickle.dumps(tuple(block))], pa.binary())})

    return build


def near_scores(block: Block, labels: np.ndarray, vectors: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score wherever the row may fall into a window of the anchor and has the wanted label."""
    length = np.linalg.norm(vectors, axis=1)
    least, most = block.low.min(axis=1, initial=MOST), block.high.max(axis=1, initial=-MOST)
    # Rounding moves a bound by far less than this share of the largest score.
    spare = 1e-9 * np.linalg.norm(block.vectors, axis=1).max() * length
    below, above = (np.empty((len(block.ids), len(vectors))) for _ in range(2))
    found = []
    for depth, (start, stop) in enumerate(zip(block.levels[:-1], block.levels[1:])):
        level = slice(start, stop)
        wanted = (block.labels[level, None] == labels) == same
        if depth:
            reach = block.edge[level, None] * length + spare
            below[level] = below[block.parent[level]] - reach
            above[level] = above[block.parent[level]] + reach
            wanted &= (above[level] >= least[level, None]) & (below[level] <= most[level, None])
        if not depth or wanted.mean() > 0.05:
            below[level] = above[level] = products(block.vectors[level], vectors)
            anchor, row = np.nonzero(wanted)
        else:
            anchor, row = np.nonzero(wanted)
            for i in np.unique(anchor):
                rows = row[anchor == i]
                below[start + i, rows] = above[start + i, rows] = products(block.vectors[start + i : start + i + 1], vectors[rows])[0]
        anchor = anchor + start
        score = below[anchor, row]
        hit = (score >= least[anchor]) & (score <= most[anchor])
        found.append((anchor[hit], row[hit], score[hit].astype(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _first(block: Block, ids: np.ndarray, anchor: np.ndarray, row: np.ndarray, score: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of every window: highest scores first, ties by smaller id."""
    other = ids[row] != block.ids[anchor]
    anchor, row, score = anchor[other], row[other], score[other]
    order = np.lexsort([ids[row], -score, anchor])
    anchor, id_, score = anchor[order], ids[row[order]], score[order]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (id_[1:] != id_[:-1]) | (score[1:] != score[:-1])
    anchor, id_, score = anchor[new], id_[new], score[new]
    for part in range(block.low.shape[1]):
        inside = np.flatnonzero((score >= block.low[anchor, part]) & (score <= block.high[anchor, part]))
        rank = np.arange(len(inside)) - np.searchsorted(anchor[inside], anchor[inside])
        kept = inside[rank < count]
        columns = [block.ids[anchor[kept]], np.full(len(kept), part, np.int32), id_[kept], score[kept]]
        yield pa.record_batch([pa.array(c) for c in columns], ["anchor", "part", "id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, same: bool, count: int, scale: int) -> DataFrame:
    """For every window of every anchor its first ``count`` of ``rows``: ``anchor, part, found``."""
    spark = rows.sparkSession
    folder = scratch_path(spark, "anchors")
    anchors.mapInArrow(_blocks(scale), "block binary").write.option("parquet.block.size", 16 << 20).parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        stored = dataset.dataset(path, filesystem=system, format="parquet")
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
                vectors = whole_numbers(batch.column("embedding"), scale)
                for blocks in stored.to_batches(batch_size=1, batch_readahead=1, fragment_readahead=1):
                    for block in (Block(*pickle.loads(b.as_py())) for b in blocks.column("block")):
                        yield from _first(block, ids, *near_scores(block, labels, vectors, same), count)

    hit = F.struct((-F.col("score")).alias("cost"), "id")
    found = rows.mapInArrow(search, FOUND).groupBy("anchor", "part").agg(F.slice(F.array_sort(F.collect_set(hit)), 1, count).alias("found"))
    return landed(found, "found")


def first_in_windows(rows: DataFrame, anchors: DataFrame, same: bool, count: int, scale: int) -> DataFrame:
    """As :func:`_search`, after the anchors themselves have raised the lower ends of the windows."""
    full = _search(anchors.drop("windows"), anchors, same, count, scale).filter(F.size("found") == count)
    last = F.struct("part", (-F.element_at("found", -1)["cost"]).alias("score"))
    floors = full.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(last)).alias("floors"))
    raised = F.transform(
        "windows",
        lambda w, i: F.struct(F.greatest(w["low"], F.try_element_at("floors", i)).alias("low"), w["high"].alias("high")),
    )
    return _search(rows, anchors.join(floors, "id", "left").withColumn("windows", raised).drop("floors"), same, count, scale)


def _divided(value: Column) -> Column:
    """A hundredth, rounded down, without leaving whole numbers."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for the positives of every anchor among ``vectors`` (``vec_id, label, embedding``).

    Components are multiplied by ``scale`` and rounded down, so scores are inner
    products of whole numbers and equal on every machine.  An anchor's positives are
    its first ``positives`` other rows of the same label; a positive's negatives
    are the first ``negatives`` rows of other labels that score from ``low`` to ``high`` percent
    of the positive's score.  Higher scores come first, ties by smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, ranks from 1.  Positives without a negative give no rows.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no
    part.  Short vectors count as filled with zeros.  Rows of one id and one score
    count once, an id is never compared with itself, and of several anchors with
    one id the smallest (by label, then vector) stands for all.  Scores beyond 2^56 count as 2^56.
    Other columns are ignored; an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    complete = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = complete.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
    chosen = complete.filter(is_anchor).groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")
    )
    anchors = landed(chosen.select("id", "row.*"), "chosen")
    # Anchors of one label lie side by side, which keeps the edges of a tree short.
    anchors = anchors.repartitionByRange("label", "id")

    everything = F.array(F.struct(F.lit(-MOST).cast("long").alias("low"), F.lit(MOST).cast("long").alias("high")))
    best = first_in_windows(rows, anchors.withColumn("windows", everything), True, positives, scale)
    score = -F.col("found")["cost"]
    window = F.transform(
        "found",
        lambda f: F.struct((-_divided(f["cost"] * low)).alias("low"), _divided(-f["cost"] * high).alias("high")),
    )
    looking = anchors.join(best.select(F.col("anchor").alias("id"), window.alias("windows")), "id")
    hard = first_in_windows(rows, looking, False, negatives, scale)

    pairs = best.select("anchor", F.posexplode("found").alias("part", "found")).select(
        "anchor", "part", F.col("found.id").alias("positive_id"), score.alias("positive_score")
    )
    return hard.select("anchor", "part", F.posexplode("found").alias("place", "found")).join(pairs, ["anchor", "part"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.id").alias("negative_id"),
        "positive_score",
        score.alias("negative_score"),
    )
