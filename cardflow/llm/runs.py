"""Finding stretches of text that repeat themselves, such as ``a b c a b c a b``.

A stretch of period ``p`` holds a multiple of ``p`` in its first ``p`` places, and
the word there is the same as the one ``p`` places on.  Testing the multiples
of every period thus finds a place in every stretch after ``n log n`` looks at
single words.  How far the two places agree to the right and to the left is
then read from a grammar of the text (recompression): equal neighbours are
joined into blocks and chosen pairs into new symbols, in turns, until one
symbol is left.  Equal stretches get equal symbols away from their edges, so
two places are compared by a few symbols per level however long they agree.

All texts of a batch share one grammar.  A symbol of its own stands between
them, so no stretch crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.passages import kept_text
from cardflow.llm.wordhash import U64, hash_words, mix, small_batches

#: Pairs of places that are compared at once.
SLAB = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


class Level(NamedTuple):
    """One step of the grammar: ``names`` and how they are joined into the symbols of the next level.

    ``inner`` marks places that don't begin such a symbol, ``up`` gives the symbol
    that holds a place and ``down`` the place where a symbol begins.  ``stop`` is
    the end of the block that holds a place, or None where pairs were joined.
    """

    names: np.ndarray
    inner: np.ndarray
    up: np.ndarray
    down: np.ndarray
    stop: np.ndarray | None


def build_grammar(names: np.ndarray) -> list[Level]:
    """Join ``names`` (from 0 on, below 2^31) until one symbol is left."""
    levels: list[Level] = []
    fresh = int(names.max(initial=0)) + 1
    turn = 0
    while len(names) > 1:
        blocks = turn % 2 == 0
        inner = np.zeros(len(names), bool)
        if blocks:
            inner[1:] = names[1:] == names[:-1]
        else:
            left = (mix(names.astype(U64) + U64(turn << 32)) & U64(1)).astype(bool)
            inner[1:] = left[:-1] & ~left[1:]
        turn += 1
        if not inner.any():
            continue
        down = np.flatnonzero(~inner)
        up = np.cumsum(~inner) - 1
        ends = np.append(down[1:], len(names))
        joined = np.flatnonzero(ends - down > 1)
        begin = down[joined]
        other = ends[joined] - begin if blocks else names[begin + 1]
        above = names[down]
        distinct, number = np.unique(names[begin] << 32 | other, return_inverse=True)
        above[joined] = fresh + number
        fresh += len(distinct)
        levels.append(Level(names, inner, up, down, ends[up] if blocks else None))
        names = above
    return levels


def common_length(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many places agree from ``one`` and from ``other`` on, for many pairs of places.

    The places of a pair differ, and the last name of the text occurs nowhere else.
    """
    a, b = one.copy(), other.copy()
    left_at: list[np.ndarray] = []
    active = np.arange(len(a))
    # Upwards: step to where both places begin a symbol of the next level, as long as they agree.
    for level in levels:
        x, y = a[active], b[active]
        agree = level.names[x] == level.names[y]
        step = level.inner[x] | level.inner[y]
        if level.stop is None:
            step = (step & agree).astype(np.int64)
        else:
            rest_x, rest_y = level.stop[x] - x, level.stop[y] - y
            passed = step & agree
            agree &= ~step | (rest_x == rest_y)
            step = np.where(passed, np.minimum(rest_x, rest_y), 0)
        a[active], b[active] = x + step, y + step
        left_at.append(active[~agree])
        active = active[agree]
        a[active], b[active] = level.up[a[active]], level.up[b[active]]
    # Downwards: the symbols differ, but what they were joined from may still begin alike.
    active = np.zeros(0, np.int64)
    for level, waiting in zip(reversed(levels), reversed(left_at)):
        x, y = level.down[a[active]], level.down[b[active]]
        agree = level.names[x] == level.names[y]
        step = 1 if level.stop is None else np.minimum(level.stop[x] - x, level.stop[y] - y)
        a[active], b[active] = x + agree * step, y + agree * step
        active = np.concatenate([active, waiting])
    return a - one


def _grid(names: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods worth comparing: multiples of a period whose word recurs one period on."""
    places, periods, held = [], [], 0
    for period in range(1, longest + 1):
        marks = names[::period]
        found = np.flatnonzero(marks[1:] == marks[:-1]) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= SLAB or (held and period == longest):
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(names: np.ndarray, longest: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    A run has a length of ``least`` or more and at least twice its period, which
    is ``longest`` at most.  The first and the last of ``names`` occur once.
    """
    found = []
    forward = backward = None
    for place, period in _grid(names, longest):
        if forward is None:
            forward, backward = build_grammar(names), build_grammar(names[::-1].copy())
        right = common_length(forward, place, place + period)
        # Where the places agree for a whole period to the left, the multiple before has found the run.
        hopeful = right + period > np.maximum(period, least - period)
        place, period, right = place[hopeful], period[hopeful], right[hopeful]
        left = common_length(backward, len(names) - place, len(names) - place - period)
        run = (left < period) & (left + right >= np.maximum(period, least - period))
        found.append(np.stack([place - left, left + right + period, period])[:, run])
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    # A run is also found by multiples of its period.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _collapse(least: int):
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(item)), ("kept_text", pa.large_string())]
    )

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(batch.column("text"))
            counts = np.diff(words.first)
            doc = np.repeat(np.arange(len(counts)), counts)
            distinct, number = np.unique(words.hashes, return_inverse=True)
            # The words of text d lie behind d + 1 separators.
            names = np.empty(len(doc) + len(counts) + 1, np.int64)
            between = words.first + np.arange(len(counts) + 1)
            names[between] = len(distinct) + np.arange(len(between))
            names[np.arange(len(doc)) + doc + 1] = number
            start, length, period = find_runs(names, int(counts.max(initial=0)) // 2, least)
            of = np.searchsorted(between, start, side="right") - 1
            change = np.zeros(len(doc) + 1, np.int64)
            first = start - of - 1
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            runs = pa.StructArray.from_arrays([pa.array(first - words.first[of]), pa.array(length), pa.array(period)], fields=list(item))
            offsets = pa.array(np.searchsorted(of, np.arange(len(counts) + 1)), pa.int32())
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(offsets, runs),
                    kept_text(words, np.cumsum(change[:-1]) == 0),
                ],
                schema=schema,
            )

    return collapse


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Every document with its periodic runs, and its text with each run cut to one period.

    Returns ``doc_id, n_words, runs, kept_text``; ``runs`` lists ``start, length, period``
    in words, by start and period.  Words are what space and the control
    characters tab to carriage return separate, compared by 64-bit hashes within a batch.

    A run is a longest stretch of at least ``least`` words that repeats with its
    smallest period, twice at least.  A word is dropped if it lies behind the first
    period of any run.  Kept words are joined by one space.

    Null and empty texts have no words and no runs.  Repeated rows are treated
    one by one; other columns are ignored; an empty table gives no rows.  A
    text is worked on whole, which takes some 200 bytes a word.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_collapse(least), f"doc_id long, n_words long, runs {RUNS}, kept_text string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One short row per document of :func:`collapse_runs`.

    Returns ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the longest run (of
    equal ones the first, then that of the smallest period; null without runs), the last
    being a thousand times how often it repeats; and digests of all runs and of the kept text.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "kept_text", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(-F.col("best.shorter") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
