"""Removing benchmark passages from training text by a prefix-filtered join.

A benchmark item is a set of windows of consecutive words.  A document
contains a window only if it has every word of it, so the window's rarest word
is a necessary prefix: joining on that one word finds every containment, and
rare words have few partners.  A candidate must leave room for the whole
window around the shared word (length and position bounds), and is then
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm import landing
from cardflow.llm.landing import broadcast_if_small, landed
from cardflow.llm.text import free_names, lower_ascii, row_key, words


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` consecutive words of every item, ``item_id, tokens``.

    An item of fewer words is one window; an item without words has none.
    """
    tokens = items.select("item_id", words(lower_ascii(F.col("text"))).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - F.lit(length - 1), F.lit(1)))
    return tokens.select("item_id", "w", F.explode(starts).alias("start")).select(
        "item_id", F.slice("w", F.col("start"), F.lit(length)).alias("tokens")
    )


def _by_rarest_word(windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word: ``word, offset, size, passage, items``."""
    distinct = windows.groupBy(F.array_join("tokens", " ").alias("passage"), "tokens").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    placed = distinct.select("passage", "items", F.size("tokens").alias("size"), F.posexplode("tokens").alias("offset", "exact"))
    placed = placed.withColumn("word", F.lower("exact"))
    counted = placed.join(frequency, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return counted.groupBy("passage", "size").agg(
        F.min_by(F.struct("word", "offset", "items"), F.struct("n", "word", "offset")).alias("rarest")
    ).select("rarest.*", "size", "passage")


def contaminated_spans(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Occurrences of item windows: ``key_a, key_b, start, size, items``, words counted from 0."""
    tokens = docs.select(*row_key("doc_id", "text"), words(F.col("text")).alias("w"))
    windows = landed(item_windows(items, length), "windows")
    vocabulary = windows.select(F.explode("tokens").alias("word")).select(F.lower("word").alias("word")).distinct()
    spoken = tokens.select(F.explode("w").alias("word")).select(F.lower("word").alias("word"))
    frequency = spoken.join(broadcast_if_small(landed(vocabulary, "vocabulary")), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    wanted = landed(_by_rarest_word(windows, frequency), "prefixes")

    small = wanted.count() <= landing.BROADCAST_ROWS
    # A row per word may hold the text's words only as long as it isn't shuffled.
    text = ["w"] if small else []
    heard = tokens.select("key_a", "key_b", *text, F.size("w").alias("n_words"), F.posexplode("w").alias("at", "spoken"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    near = heard.join(F.broadcast(wanted) if small else wanted, F.lower("spoken") == F.col("word")).filter(fits)
    near = near.select("key_a", "key_b", *text, start.alias("start"), "size", "passage", "items")
    if not small:
        near = near.join(tokens, ["key_a", "key_b"])
    passage = F.array_join(F.slice("w", F.greatest("start", F.lit(0)) + 1, F.col("size")), " ")
    return near.filter(lower_ascii(passage) == F.col("passage")).select("key_a", "key_b", "start", "size", "items")


def find_contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per document, the words inside any occurrence of a window of ``items``.

    Returns the columns of ``docs`` that identify it (``doc_id``) and
    ``n_words, n_hit, n_items`` and ``item_ids``, a sorted list of strings.

    A window is ``length`` consecutive words of one item, A to Z lower-cased.
    Null and empty texts have no words; documents without a hit are returned
    with zeros.  Rows equal in id and text get equal results.  Other columns
    are ignored; without items nothing is hit.
    """
    spans = landed(contaminated_spans(docs, items, length).distinct(), "spans")
    document = ["key_a", "key_b"]
    earlier = Window.partitionBy(*document).orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hit = spans.select(*document, "start", "size").distinct().withColumn("fresh", F.greatest(fresh, F.lit(0)))
    n_hit = hit.groupBy(*document).agg(F.sum("fresh").alias("n_hit"))
    named = spans.select(*document, F.explode("items").alias("item")).distinct()
    named = named.groupBy(*document).agg(F.sort_array(F.collect_list("item")).alias("item_ids"))
    # Items without an id count for the words they hit, but can't be named.
    found = n_hit.join(named, document, "left")

    all_docs = docs.select("doc_id", *row_key("doc_id", "text"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return all_docs.join(found, document, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        ids.alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without those that contain a window of ``items``; see ``find_contamination``."""
    found = landed(contaminated_spans(docs, items, length).select("key_a", "key_b").distinct(), "contaminated")
    names = free_names(docs, "leak_a", "leak_b")
    keyed = docs.withColumns(dict(zip(names, row_key("doc_id", "text"))))
    return keyed.join(found.toDF(*names), names, "left_anti").select(*docs.columns)
