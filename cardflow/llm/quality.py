"""Scoring the quality of texts by the labels of the texts most like them.

A text is described by how often its trigrams of bytes occur, weighted by how few
documents have them, and by the share of its words that only repeat the word
before.  A singular value decomposition of labelled texts turns this into a
short latent-semantic vector.  Every document is then compared with every
labelled vector, in blocks, and the nearest ones vote, each with its
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.landing import landed
from cardflow.llm.wordhash import hash_words, small_batches

#: Trigrams share this many counters.
TERMS = 1 << 12
#: Texts compared at a time.
BLOCK = 256

Features = tuple[np.ndarray, np.ndarray]


class Voters(NamedTuple):
    """What a text is scored with: term weights, latent axes, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def text_features(texts: pa.Array) -> Iterator[Features]:
    """For blocks of texts: the counts of their trigrams, and the share of words that repeat the one before."""
    for at in range(0, len(texts), BLOCK):
        words = hash_words(texts.slice(at, BLOCK))
        data = words.data.astype(np.uint32)
        terms = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(20)
        n = len(words.first) - 1
        counts = np.zeros((n, TERMS), np.float32)
        for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if end - start > 2:
                counts[i] = np.bincount(terms[start : end - 2], minlength=TERMS)
        doc = np.repeat(np.arange(n), np.diff(words.first))
        again = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
        repeats = np.bincount(doc[1:][again], minlength=n) / np.maximum(np.diff(words.first), 1)
        yield counts, repeats.astype(np.float32)


def weighted(features: Features, weights: np.ndarray) -> np.ndarray:
    """Term vectors of length 1 with the share of repeats as last value; zero without any term."""
    counts, repeats = features
    terms = np.log1p(counts) * weights
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    return np.hstack([terms, repeats[:, None]])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_voters(features: Features, labels: np.ndarray, weights: np.ndarray, size: int) -> Voters:
    """Latent axes by a randomised singular value decomposition, and the labelled texts along them."""
    terms = weighted(features, weights)
    draw = np.random.default_rng(0).normal(size=(terms.shape[1], size + 16)).astype(np.float32)
    span = np.linalg.qr(terms.T @ (terms @ draw))[0]
    for _ in range(2):
        span = np.linalg.qr(terms.T @ (terms @ span))[0]
    _, strength, turned = np.linalg.svd(terms @ span, full_matrices=False)
    kept = strength[:size] > 1e-4 * strength[0] if strength[0] > 0 else np.zeros(len(strength[:size]), bool)
    # Half-levelled, so that the language of a text doesn't outweigh all else.
    axes = (span @ turned.T)[:, :size][:, kept] / np.sqrt(strength[:size][kept])
    return Voters(weights, axes.astype(np.float32), _unit(terms @ axes).astype(np.float32), labels.astype(np.float32))


def vote(voters: Voters, features: Features, neighbours: int) -> np.ndarray:
    """The similarity-weighted share of label 1 among each text's nearest labelled texts."""
    near = _unit(weighted(features, voters.weights) @ voters.axes) @ voters.vectors.T
    n = min(neighbours, near.shape[1])
    nearest = np.argpartition(-near, n - 1, axis=1)[:, :n]
    weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0)
    total = weight.sum(axis=1)
    score = (weight * voters.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
    return np.clip(np.where(total > 1e-6, score, voters.labels.mean()), 0, 1).astype(np.float64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(TERMS, np.int64), 0
        for batch in small_batches(batches):
            for counts, _ in text_features(batch.column("text")):
                found += (counts > 0).sum(axis=0)
                n += len(counts)
        if n:
            terms = np.append(np.arange(TERMS), -1)
            yield pa.record_batch({"term": pa.array(terms, pa.int32()), "n": pa.array(np.append(found, n))})

    # One row per term reaches the driver.
    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    known = {r.term: r.n for r in rows}
    found = np.array([known.get(t, 0) for t in range(TERMS)])
    return np.log((1 + known.get(-1, 0)) / (1 + found)).astype(np.float32)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[Features, np.ndarray]:
    """Features and labels of up to ``sample_rows`` labelled texts, in an order that hashes the ids."""
    ddl = "place long, label int, terms array<int>, counts array<int>, repeats float"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = 0
            for counts, repeats in text_features(batch.column("text")):
                used = [np.flatnonzero(row) for row in counts]
                part = batch.slice(at, len(counts))
                at += len(counts)
                columns = [
                    part.column("place"), part.column("label"), pa.array(used, pa.list_(pa.int32())),
                    pa.array([row[u].astype(np.int32) for row, u in zip(counts, used)], pa.list_(pa.int32())), pa.array(repeats),
                ]
                yield pa.record_batch(columns, ["place", "label", "terms", "counts", "repeats"])

    place = F.xxhash64("doc_id")
    known = labels.filter(F.col("quality").isin(0, 1) & ~_held_out()).select("doc_id", F.col("quality").alias("label")).distinct()
    drawn = landed(known.orderBy(place, "label").limit(sample_rows), "labelled")
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(place.alias("place"), "label", "text")
    # An id may have many documents.
    rows = texts.mapInArrow(describe, ddl).orderBy("place", "label", "repeats").limit(sample_rows).collect()
    counts = np.zeros((len(rows), TERMS), np.float32)
    for i, row in enumerate(rows):
        counts[i, row.terms] = row.counts
    return (counts, np.array([r.repeats for r in rows], np.float32)), np.array([r.label for r in rows])


def score_quality(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 4096, size: int = 32, neighbours: int = 15
) -> DataFrame:
    """The quality of every text, learnt from ``labels`` (``doc_id, quality`` of 0 or 1).

    Returns ``doc_id``; ``held_out``, true for the third of documents (by the
    checksum of the id) whose labels aren't learnt from; ``score``, from 0 to 1, higher where
    label 1 is likelier; and ``predicted``, 1 from a score of 0.5.

    Up to ``sample_rows`` labelled texts vote, which bounds what is fitted and
    sent to every executor.  Term weights are counted over all documents,
    and a score reads the whole text and nothing else.

    Null texts and texts under three bytes get the share of label 1 among the voters, and
    so does every text that is like none of them; without labels all scores are 0.5.
    Labels other than 0 and 1 are left out.  Repeated rows are scored one by
    one; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", _held_out().alias("held_out"), "text")
    features, known = sample_labelled(docs, labels, sample_rows)
    if not len(known):
        return rows.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    voters = docs.sparkSession.sparkContext.broadcast(tuple(fit_voters(features, known, term_weights(docs), size)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Voters(*voters.value)
        for batch in small_batches(batches):
            found = np.concatenate([vote(model, part, neighbours) for part in text_features(batch.column("text"))])
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))]
            yield pa.record_batch(columns, ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")
