"""Mixing sources to target weights by Pareto order sampling.

A source whose target exceeds its size is repeated: each document is taken
whole as often as the target holds the source.  What remains is less than one
pass over the source and is drawn without replacement: every document gets
random odds divided by its inclusion odds, and documents are taken in that
order, passing over those that no longer fit, until the remaining words are
reached.  The order depends only on the
seed and the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.landing import landed
from cardflow.llm.text import SPACED_WORD, free_names, row_key

#: The order is cut in two steps: first between this many equal ranges of ranks,
#: then between the documents of one range.
RANGES = 4096

#: About so many documents of a source are gone through one by one at a time.
IN_ORDER = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, get ``weights`` in turn.  A
    target stops at ``max_repeats`` times its source; what that frees goes to the
    others by weight.  The result is ``least(cap, level * weight)`` with the
    one level at which targets add up to all words, found by going through
    the sources in the order in which they reach their cap.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1)
    ).withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", left / weight_left).withColumn(
        "capped", F.col("cap") <= F.col("level") * F.col("weight")
    )
    # Beyond the first source under its cap, levels only fall, so the largest is that source's.
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    target = F.when(F.col("capped") | level.isNull(), F.col("cap")).otherwise(level * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _pareto_rank(chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1 that keeps their order."""
    draw = F.xxhash64(F.lit(seed), "key_a", "key_b").bitwiseAND(F.lit((1 << 52) - 1))
    u = (draw + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = u / (1 - u) * (1 - chance) / chance
    return odds / (1 + odds)


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    favour: float = 0.25,
    seed: int = 20240301,
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size`` (words), ``source, source_size, target`` and
    ``taken``: a multiple of ``size``, at most ``max_repeats`` times it; then ``key_a, key_b``,
    hashes of id, text and source.  Each
    source's taken words end so near to its target that no document left out
    would bring them closer.

    Documents have unequal chances: the inclusion odds grow with the size to
    the power ``favour``, because longer documents carry more context (0
    treats all alike).  Documents without words are never taken.  Null is a
    source of its own, ordered last.  Rows repeated with the same id, text
    and source share their draw and are taken or left together.  Other columns
    are ignored; an empty table gives no rows.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD)).cast("long")
    keyed = docs.select("doc_id", "source", size.alias("size"), *row_key("doc_id", "text", "source"))
    rows = landed(keyed.groupBy(*keyed.columns).agg(F.count("*").alias("rows")), "sizes")
    rows = rows.withColumn("words", F.col("size") * F.col("rows"))
    sizes = rows.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.pow("size", F.lit(1.0 + favour)) * F.col("rows")).alias("favoured"),
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        targets.withColumnRenamed("source", "of")
        .join(sizes.select("source", "favoured"), F.equal_null("of", "source"))
        .select("of", "source_size", "target", "favoured", F.floor(copies).alias("copies"))
    )
    plan = landed(plan.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "plan")

    drawn = rows.join(plan, F.equal_null("source", "of")).drop("of")
    share = F.least(F.col("rest") / F.greatest(F.col("source_size"), F.lit(1)), F.lit(1 - 1e-9))
    favoured = F.pow("size", F.lit(favour)) * F.col("source_size") / F.greatest("favoured", F.lit(1.0))
    odds = share / (1 - share) * favoured
    chance = F.greatest(F.least(odds / (1 + odds), F.lit(1 - 1e-9)), F.lit(1e-9))
    may_draw = (F.col("size") > 0) & (F.col("rest") > 0)
    ranked = drawn.withColumn("rank", F.when(may_draw, _pareto_rank(chance, seed))).withColumn(
        "range", F.floor(F.col("rank") * RANGES).cast("int")
    )
    taken = F.col("size") * (F.col("copies") + F.col("drawn").cast("long"))
    return _draw(ranked).withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "key_a", "key_b"
    )


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of the mix: every document as often as ``mix_sources`` takes it.

    Takes the settings of ``mix_sources``.
    """
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mix = mix_sources(docs, **settings).filter("taken > 0")
    one, other, n, nth = free_names(docs, "mix_a", "mix_b", "mix_times", "mix_nth")
    plan = mix.select(F.col("key_a").alias(one), F.col("key_b").alias(other), times.alias(n)).distinct()
    keyed = docs.withColumns(dict(zip((one, other), row_key("doc_id", "text", "source")))).join(plan, [one, other])
    return keyed.withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(n)))).select(*docs.columns)


def _fill_gap(docs: pd.DataFrame) -> pd.DataFrame:
    """The documents of one source that are taken by rank, each if it fits what is still missing."""
    docs = docs.sort_values(["rank", "key_a", "key_b"])
    gap, fits = docs["missing"].iloc[0], []
    for words in docs["words"]:
        fits.append(words <= gap)
        gap -= words * fits[-1]
    taken = docs[fits]
    return pd.DataFrame({"source": taken["of"], "pick_a": taken["key_a"], "pick_b": taken["key_b"], "words": taken["words"]})


def _draw(ranked: DataFrame) -> DataFrame:
    """Mark as ``drawn`` the documents that make up each source's ``rest``.

    They are taken by rank; one that doesn't fit what is then missing is passed
    over.  One more document, that whose size is nearest to what is missing at
    the end, closes the gap if it brings the total closer.
    """
    ranked = landed(ranked, "ranks")
    may_draw = ranked.filter(F.col("rank").isNotNull())
    left = may_draw.groupBy(F.col("source").alias("of")).agg(F.first("rest").alias("gap")).withColumn("first", F.lit(0))
    steps, picks = [], []
    while True:
        # Whole ranges are taken up to the one that would exceed the gap.
        fits = may_draw.join(left, F.equal_null("source", "of")).filter("range >= first AND words <= gap")
        ranges = fits.groupBy("of", "gap", "first", "range").agg(F.sum("words").alias("words"), F.count("*").alias("n"))
        so_far = Window.partitionBy("of").orderBy("range")
        ranges = ranges.withColumns({"upto": F.sum("words").over(so_far), "n_upto": F.sum("n").over(so_far)})
        n_before = F.max(F.expr("if(upto <= gap, n_upto, 0)")).over(Window.partitionBy("of"))
        step = landed(
            ranges.withColumn("n_before", n_before).groupBy("of", "gap", "first").agg(
                F.expr("min(if(upto > gap, range, null))").alias("cut"),
                F.expr(f"max(if(n_upto <= n_before + {IN_ORDER}, range, null))").alias("last"),
                F.expr("gap - max(if(upto <= gap, upto, 0))").alias("missing"),
            ).withColumn("last", F.greatest("cut", "last")),
            "step",
        )
        steps.append(step.select("of", "first", "cut", "gap"))
        cut = step.filter("cut IS NOT NULL").drop("gap", "first")
        if cut.isEmpty():
            break
        # From there on, some documents are gone through one by one.
        block = may_draw.join(cut, F.equal_null("source", "of")).filter("range BETWEEN cut AND last AND words <= missing")
        picked = block.select("of", "missing", "rank", "key_a", "key_b", "words").groupBy("of").applyInPandas(
            _fill_gap, "source string, pick_a long, pick_b long, words double"
        )
        picked = landed(picked, "picked")
        picks.append(picked.select("pick_a", "pick_b"))
        filled = picked.groupBy("source").agg(F.sum("words").alias("filled"))
        left = landed(
            cut.join(filled, F.equal_null("source", "of"), "left").selectExpr(
                "of", "last + 1 AS first", "missing - coalesce(filled, 0) AS gap"
            ),
            "left",
        )

    rules = reduce(DataFrame.unionByName, steps).groupBy("of").agg(F.collect_list(F.struct("first", "cut", "gap")).alias("rules"))
    whole = F.expr("exists(rules, r -> range >= r.first AND (r.cut IS NULL OR range < r.cut) AND words <= r.gap)")
    marked = ranked.join(rules, F.equal_null("source", "of"), "left").withColumn(
        "drawn", F.col("rank").isNotNull() & F.coalesce(whole, F.lit(False))
    ).drop("of", "rules")
    if picks:
        picked = reduce(DataFrame.unionByName, picks)
        same = (F.col("key_a") == F.col("pick_a")) & (F.col("key_b") == F.col("pick_b"))
        marked = marked.join(picked, same, "left").withColumn("drawn", F.col("drawn") | F.col("pick_a").isNotNull())
        marked = marked.drop("pick_a", "pick_b")
    marked = landed(marked, "draws")

    missing = marked.groupBy("source", "rest").agg(
        (F.col("rest") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("words"))), F.lit(0))).alias("gap")
    )
    gaps = missing.filter(F.col("gap") > 0).select(F.col("source").alias("of"), "gap")
    distance = F.abs(F.col("words") - F.col("gap"))
    closing = (
        marked.filter(F.col("rank").isNotNull() & ~F.col("drawn"))
        .join(gaps, F.equal_null("source", "of"))
        .filter(distance < F.col("gap"))
        .groupBy("of")
        .agg(F.min_by(F.struct("key_a", "key_b"), F.struct(distance, "rank", "key_b")).alias("key"))
        .select("of", F.col("key.key_a").alias("closing_a"), F.col("key.key_b").alias("closing_b"))
    )
    closes = F.coalesce((F.col("key_a") == F.col("closing_a")) & (F.col("key_b") == F.col("closing_b")), F.lit(False))
    return marked.join(closing, F.equal_null("source", "of"), "left").withColumn("drawn", F.col("drawn") | closes)
