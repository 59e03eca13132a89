"""Removing passages that repeat anywhere in the corpus.

A passage is a window of consecutive words.  Hashing every window would
shuffle a row for every word, so the search goes in two steps.  First, short anchors are
hashed only at positions whose remainder modulo a period lies in a difference
cover: for any two positions some common shift takes both into the cover, so
two equal windows always share an anchor at the same place within them.  Then,
only windows around repeated anchors are extended to full length and compared.

Hashes that repeat within a batch of documents are settled there, and one of
them speaks for the batch, so a passage found in a third of all documents
doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.landing import landed
from cardflow.llm.wordhash import U64, Words, hash_words, mix, rolling, run_hashes, small_batches

#: Perfect difference covers: every shift modulo the period is a difference of two members.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

#: Anchors only point to candidates, so 48 bits of their hashes are enough.
ANCHOR_SHIFT = U64(16)

#: ``run`` is 0 where the place ``start`` asks for partners, the length of a run of places
#: known to repeat, or -1 where a hash only answers others.
SPAN = pa.schema([("hash", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("run", pa.int32())])
SPAN_DDL = "hash long, doc long, start int, run int"


def pick_period(length: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    fitting = [p for p in COVERS if length - p + 1 >= max(length // 3, 1)]
    return max(fitting, default=1)


def _spans(doc_ids: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows for the hashes of one batch.

    A hash found once asks whether other batches have it.  One found more
    often is known to repeat: its places are returned as runs, and one row
    tells the other batches.
    """
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(order))) > 1
    # In text order, so that equal ids lie side by side and compress.
    single, spokesman = np.sort(order[first[~many]]), order[first[many]]

    repeats = np.ones(len(order), bool)
    repeats[single] = False
    at = np.flatnonzero(repeats)
    begins = np.ones(len(at), bool)
    begins[1:] = (doc[at[1:]] != doc[at[:-1]]) | (start[at[1:]] != start[at[:-1]] + 1)
    head = np.flatnonzero(begins)
    tail = np.append(head[1:], len(at))[: len(head)] - 1
    runs_doc, runs_start = doc_ids[doc[at[head]]], start[at[head]]
    # Runs need no partner; any evenly spread value will do for their hash.
    spread = mix(runs_doc.astype(U64) + runs_start.astype(U64))

    columns = [
        np.concatenate([hashes[single], hashes[spokesman], spread]).view(np.int64),
        np.concatenate([doc_ids[doc[single]], np.zeros(len(spokesman), np.int64), runs_doc]),
        np.concatenate([start[single], np.zeros(len(spokesman), np.int64), runs_start]).astype(np.int32),
        np.concatenate([np.zeros(len(single)), np.full(len(spokesman), -1), start[at[tail]] + 1 - runs_start]).astype(np.int32),
    ]
    return pa.record_batch([pa.array(c) for c in columns], schema=SPAN)


def _repeated(spans: DataFrame) -> DataFrame:
    """Per document, the places whose hash occurs more than once: ``doc, starts, stops``."""
    found = spans.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash"))).filter(
        (F.col("run") > 0) | ((F.col("run") == 0) & (F.col("n") > 1))
    )
    stop = F.col("start") + F.greatest("run", F.lit(1))
    return found.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list(stop).alias("stops"))


def _covered(lengths: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which words of a batch lie in any of the half-open ranges, given per document."""
    first = np.concatenate([[0], np.cumsum(lengths)])
    start = np.clip(start, 0, lengths[doc]) + first[doc]
    stop = np.clip(stop, 0, lengths[doc]) + first[doc]
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    return np.cumsum(change[:-1]) > 0


def _ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists ``starts`` and ``stops`` of a batch, flat, with the row each value belongs to."""
    starts = batch.column("starts")
    counts = np.diff(starts.offsets.to_numpy())
    doc = np.repeat(np.arange(len(batch)), counts)
    return doc, starts.flatten().to_numpy().astype(np.int64), batch.column("stops").flatten().to_numpy().astype(np.int64)


def kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    # The white space after a word stays, as a space, if another kept word follows.
    spaced = np.zeros(len(doc), bool)
    spaced[:-1] = doc[1:] == doc[:-1]
    data = words.data.copy()
    data[ends[spaced]] = ord(" ")
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[ends + spaced] -= 1
    mask = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(mask)])[words.bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[mask]))


def _anchors(length: int):
    period = pick_period(length)
    cover = np.array(COVERS.get(period, (0,)))
    anchor = length - period + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(batch.column("text"))
            counts = np.diff(words.first)
            doc = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(doc)) - words.first[doc]
            use = np.isin(at % period, cover) & (at + anchor <= counts[doc])
            # An anchor of a document too short for a window can't lead to one.
            use &= counts[doc] >= length
            place = np.flatnonzero(use)
            hashes = run_hashes(rolling(words.hashes, 0xD6E8FEB86659FD93), place, anchor)
            yield _spans(batch.column("doc").to_numpy(), doc[place], at[place], hashes >> ANCHOR_SHIFT)

    return find


def _extensions(length: int):
    reach = pick_period(length)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(batch.column("text"))
            counts = np.diff(words.first)
            of, start, stop = _ranges(batch)
            # Windows that hold the anchor begin at most a period before it.
            near = _covered(counts, of, start - reach + 1, stop)
            doc = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(doc)) - words.first[doc]
            place = np.flatnonzero(near & (at + length <= counts[doc]))
            hashes = run_hashes(rolling(words.hashes, 0xD6E8FEB86659FD93), place, length)
            yield _spans(batch.column("doc").to_numpy(), doc[place], at[place], hashes)

    return extend


def _removal(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.large_string())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(batch.column("text"))
            counts = np.diff(words.first)
            of, start, stop = _ranges(batch)
            gone = _covered(counts, of, start, stop + length - 1)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept_text(words, ~gone)],
                schema=schema,
            )

    return remove


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Every document without the words of windows that occur more than once.

    Returns ``doc_id, n_words, n_removed, kept_text``; kept words are joined by one
    space.  Words are what space and the control characters tab to carriage return separate.
    A window is ``length`` consecutive words of one document; it repeats if the
    same words also start anywhere else, in another document or in the same one.
    Windows are judged on the input, so every copy goes, the first one too.

    Windows are compared by 64-bit hashes; among 10^11 windows about one in 10^8
    would be taken for a repeat by chance.

    Null has no words; documents shorter than a window are returned whole.
    Repeated rows are copies like any other.  Other columns are ignored; an
    empty table gives no rows.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    anchors = _repeated(keyed.select("doc", "text").mapInArrow(_anchors(length), SPAN_DDL))
    # Both joins take the same columns of the texts, so Spark shuffles them once.
    near = keyed.join(landed(anchors, "anchors"), "doc").select(*keyed.columns, "starts", "stops")
    windows = _repeated(near.mapInArrow(_extensions(length), SPAN_DDL))
    none = F.array().cast("array<int>")
    marked = keyed.join(windows, "doc", "left").select(
        "doc_id", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("stops", none).alias("stops")
    )
    return marked.mapInArrow(_removal(length), "doc_id long, n_words long, n_removed long, kept_text string")
