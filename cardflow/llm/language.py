"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of a language;
the fewer phrases it takes, the closer the text is to that language.  The
sample's suffix automaton gives each longest match by plain steps from state
to state.  All texts of a batch take their steps together, as one array
operation per position.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.wordhash import small_batches, text_buffer

#: Long texts are parsed in blocks of this many bytes, all counted together.
BLOCK = 1024

#: Labelled texts are dealt into this many parts, of which a sample takes the first.
DRAWS = 4096

UNKNOWN = "und"

RESULT = pa.struct([("language", pa.string()), ("score", pa.float64())])


class Model(NamedTuple):
    """Automata of all languages in one table of steps.

    ``steps[state + symbol]`` holds twice the next state, plus one where a phrase
    ends; states are offsets into the table.
    """

    languages: list[str]
    bits: np.ndarray
    roots: np.ndarray
    symbols: np.ndarray
    steps: np.ndarray


def _alphabet(samples: dict[str, bytes]) -> np.ndarray:
    """Symbol of each byte: letters without regard to case, one symbol for
    everything in ASCII that isn't a letter, 0 for bytes in no sample."""
    folded = np.arange(256)
    folded[65:91] += 32
    folded[:128][~((folded[:128] >= 97) & (folded[:128] <= 122))] = 0x20
    used = np.unique(folded[np.frombuffer(b"".join(samples.values()), np.uint8)])
    return np.where(np.isin(folded, used), np.searchsorted(used, folded) + 1, 0).astype(np.int32)


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return steps


def build_model(samples: dict[str, bytes]) -> Model:
    """Fit one automaton per language on its sample."""
    symbols = _alphabet(samples)
    width = int(symbols.max(initial=0)) + 1
    # An automaton has fewer than two states a symbol, so one table of that size takes
    # them all; memory that stays unused is never touched.
    most = sum(2 * len(sample) + 1 for sample in samples.values()) * width
    table = np.empty(most, np.int32 if 2 * most < 2**31 else np.int64).reshape(-1, width)
    roots, at = [], 0
    for sample in samples.values():
        states = suffix_automaton(symbols[np.frombuffer(sample, np.uint8)].tolist())
        root = at * width
        # Where a phrase can't go on, the next one begins with the same symbol.
        fresh = np.full(width, root * 2 + 1, np.int64)
        for symbol, target in states[0].items():
            fresh[symbol] = (at + target) * width * 2 + 1
        table[at : at + len(states)] = fresh
        for state, steps in enumerate(states, at):
            for symbol, target in steps.items():
                table[state, symbol] = (at + target) * width * 2
        roots.append(root)
        at += len(states)
    steps = table[:at].ravel()
    # A phrase costs the bits that point to a place in the sample.
    bits = np.array([math.log2(max(len(s), 2)) for s in samples.values()])
    return Model(list(samples), bits, np.array(roots), symbols, steps)


def phrase_counts(model: Model, texts: pa.Array) -> np.ndarray:
    """How many phrases each text takes in each language, ``(texts, languages)``."""
    data, bounds = text_buffer(texts)
    symbols = model.symbols[data]
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = bounds[:-1][text] + nth * BLOCK
    length = np.minimum(sizes[text] - nth * BLOCK, BLOCK)
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    running = np.searchsorted(-length, -np.arange(BLOCK), side="left")

    counts = np.zeros((len(model.languages), len(start)), np.int32)
    states = np.repeat(model.roots.astype(model.steps.dtype)[:, None], len(start), axis=1)
    for step in range(BLOCK):
        n = running[step]
        if not n:
            break
        moved = model.steps[states[:, :n] + symbols[start[:n] + step]]
        counts[:, :n] += moved & 1
        states[:, :n] = moved >> 1
    out = np.zeros((len(sizes), len(model.languages)))
    np.add.at(out, text[order], counts.T + 1)
    return out


def sample_languages(labelled: DataFrame, sample_bytes: int) -> dict[str, bytes]:
    """A sample of up to ``sample_bytes`` bytes of each language, in an order that hashes the ids.

    Of texts over a quarter of that, an excerpt from a place that the hash
    gives is used, so the sample has many authors and no language is left out.
    """
    longest = max(sample_bytes // 4, 4)
    # A character has up to four bytes.
    excerpt = longest // 4
    draw = F.xxhash64("doc_id")
    start = F.pmod(draw, F.greatest(F.length("text") - excerpt, F.lit(0)) + 1).cast("int") + 1
    texts = labelled.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select(
        "lang",
        F.when(F.octet_length("text") <= longest, F.col("text")).otherwise(F.substring("text", start, F.lit(excerpt))).alias("text"),
        draw.alias("draw"),
        F.pmod(draw, F.lit(DRAWS)).alias("part"),
    )
    # Only the parts that fill the sample are put in order.
    width = F.octet_length("text") + 1
    parts = texts.groupBy("lang", "part").agg(F.sum(width).alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("lang").orderBy("part")) - F.col("bytes")
    needed = parts.withColumn("before", before).filter(F.col("before") < sample_bytes).select("lang", "part")
    order = Window.partitionBy("lang").orderBy("part", "draw", "text").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (
        texts.join(F.broadcast(needed), ["lang", "part"])
        .withColumn("upto", F.sum(width).over(order))
        .filter(F.col("upto") - width < sample_bytes)
        .orderBy("lang", "upto")
    )
    samples: dict[str, bytes] = {}
    for row in drawn.select("lang", "text").collect():
        sample = samples.get(row.lang, b"")
        text = row.text.encode() + b"\n"
        if not sample or len(sample) + len(text) <= sample_bytes:
            samples[row.lang] = sample + text
    return samples


def language_of(spark: SparkSession, samples: dict[str, bytes]):
    """A function of a text column that gives ``language, score`` by a model fitted on ``samples``."""
    model_of = spark.sparkContext.broadcast(tuple(build_model(samples)))

    def identify(texts: pa.Array) -> pa.Array:
        model = Model(*model_of.value)
        names = np.array(model.languages, dtype=object)
        found = []
        for batch in small_batches([pa.record_batch({"text": texts})]):
            cost = phrase_counts(model, batch.column("text")) * model.bits
            rows = np.arange(len(cost))
            best = np.argmin(cost, axis=1)
            lowest = cost[rows, best]
            cost[rows, best] = np.inf
            saved = 1 - lowest / np.maximum(cost.min(axis=1), 1e-9)
            found.append(
                pa.StructArray.from_arrays(
                    [pa.array(names[best], pa.string()), pa.array(np.clip(saved, 0, 1))], ["language", "score"]
                )
            )
        return pa.concat_arrays(found) if found else pa.array([], RESULT)

    # Spark repeats deterministic functions in a filter and in what follows it.
    return F.arrow_udf(identify, "language string, score double").asNondeterministic()


def with_language(docs: DataFrame, name: str = "identified", *, sample_bytes: int = 64 << 10) -> DataFrame:
    """``docs`` with one more column ``name`` of ``language, score``; see ``identify_languages``."""
    samples = sample_languages(docs.filter(_part() != 2), sample_bytes)
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not samples:
        return docs.withColumn(name, unknown)
    found = language_of(docs.sparkSession, samples)(F.col("text"))
    return docs.withColumn(name, found).withColumn(name, F.when(has_letters(), F.col(name)).otherwise(unknown))


def has_letters() -> Column:
    """Whether the text has a letter of any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _part() -> Column:
    """Documents of part 2 of 4 are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def identify_languages(docs: DataFrame, *, sample_bytes: int = 64 << 10) -> DataFrame:
    """The language of every text, learnt from the ``lang`` labels of three in four documents.

    Returns ``doc_id``; ``held_out``, true for the quarter (by the checksum of
    the id) whose labels aren't learnt from; ``lang_pred``; and ``score``, the
    share of bits that the best language saves over the second best.

    The model is fitted on a sample of ``sample_bytes`` bytes of each language, so
    its memory grows with the number of languages; each prediction reads the
    whole text and nothing else.  Null texts and texts
    without a letter are ``und`` with score 0, and so is everything when there
    are no labels.  A null ``doc_id`` is neither held out nor learnt from.
    Other columns are ignored; an empty table gives no rows.
    """
    known = with_language(docs.select("doc_id", "text", "lang"), sample_bytes=sample_bytes)
    return known.select(
        "doc_id",
        F.coalesce(_part() == 2, F.lit(False)).alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        F.col("identified.score").alias("score"),
    )
