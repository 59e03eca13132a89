"""Near-duplicate groups by DartMinHash signatures.

A text is a weighted set of word shingles.  Every shingle owns a region whose
width is its weight, and hashed darts land on it with growing rank; each dart also hits one of the
signature's coordinates, which keeps its earliest dart.  Two texts agree in a
coordinate with the probability of their weighted Jaccard similarity.  Only
darts up to a rank that should fill all coordinates are thrown, so the cost
follows the text's size, not size times coordinates.

Signatures are cut into bands; texts that agree in a band share a bucket.
Short bands find the few texts that resemble any other.  Only those get a longer
signature with long bands, whose buckets stay small even where thousands of
different texts share a passage.  Within a bucket texts are compared with its most connected member instead of
with each other, groups are joined, and only members that no comparison has
joined yet are compared further.  Every reported link is verified on the
shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.landing import broadcast_if_small, join_spread, landed
from cardflow.llm.text import free_names, row_key
from cardflow.llm.wordhash import U64, hash_words, mix, plain_bytes, rolling, run_hashes, small_batches

#: Bits of a shingle's hash; the bits above them number the texts of a batch.
SHINGLE_BITS = 44

#: Another pass with one member per bucket is cheaper than comparing the rest
#: of all buckets outright while that would look at more pairs than this per text.
PAIRS_PER_TEXT = 1000


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a batch: ``text``, ``hash`` and ``count``, ordered by text and hash.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = hash_words(texts, plain_bytes())
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(doc)) - words.first[doc]
    width = np.minimum(counts, words_each)[doc]
    place = np.flatnonzero(at + width <= counts[doc])
    hashes = run_hashes(rolling(words.hashes, 0xE7037ED1A0B428DB), place, width[place])
    keys = (doc[place].astype(U64) << U64(SHINGLE_BITS)) | (hashes >> U64(64 - SHINGLE_BITS))
    keys, repeats = np.unique(keys, return_counts=True)
    return (keys >> U64(SHINGLE_BITS)).astype(np.int64), keys & U64((1 << SHINGLE_BITS) - 1), repeats


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> U64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Ranks of the earliest dart in each coordinate, ``(texts, size)``; infinite for empty texts.

    Rows give each text's elements and positive weights.  An element's region
    is made of unit cells, the last one only partly its own: darts that land
    beyond the weight miss.  Equal ranks mean the same dart.
    """
    cells = np.ceil(weight).astype(np.int64)
    own = np.repeat(np.arange(len(text)), cells)
    cell = np.arange(len(own)) - np.repeat(np.cumsum(cells) - cells, cells)
    part = np.minimum(weight[own] - cell, 1.0)
    seeds = mix(element[own] + mix(cell.astype(U64) + U64(1)))
    owner = text[own]
    total = np.bincount(text, weights=weight, minlength=n_texts)
    earliest = np.full((n_texts, size), np.inf)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    open_texts = total > 0
    while open_texts.any():
        live = np.flatnonzero(open_texts[owner])
        seed, doc, width, top = seeds[live], owner[live], part[live], limit[owner[live]]
        rank = np.zeros(len(live))
        throw = 0
        while len(seed):
            throw += 1
            dart = mix(seed ^ mix(np.array([throw], U64)))
            rank = rank - np.log(_uniform(dart))
            inside = rank < top
            seed, doc, width, top, rank, dart = (x[inside] for x in (seed, doc, width, top, rank, dart))
            spot = mix(dart + U64(0x2545F4914F6CDD1D))
            hit = _uniform(mix(spot)) < width
            np.minimum.at(earliest.reshape(-1), doc[hit] * size + (spot[hit] % U64(size)).astype(np.int64), rank[hit])
        # A coordinate that no dart reached needs later ones.
        open_texts &= ~np.isfinite(earliest).all(axis=1)
        limit = limit * 2
    return earliest


def _band_column(earliest: np.ndarray, bands: int, rows: int) -> pa.Array:
    """One hash for every band of ``rows`` coordinates, as a list per text."""
    n = len(earliest)
    ranks = earliest.view(U64).reshape(n, bands, rows)
    keys = np.zeros((n, bands), U64)
    for row in range(rows):
        keys = mix(keys + ranks[:, :, row])
    keys ^= mix(np.arange(bands, dtype=U64) + U64(1))
    offsets = np.arange(n + 1, dtype=np.int32) * bands
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))


def _sketch(words_each: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n = len(batch)
            text, element, count = shingle_sets(batch.column("text"), words_each)
            weight = np.ones(len(text))
            earliest = dart_signatures(text, element, weight, n, bands * rows)
            size = np.bincount(text, minlength=n)
            # Equal sets have equal sums of scrambled elements.
            summed = np.concatenate([np.zeros(1, U64), np.cumsum(mix(element + U64(7)))])
            first = np.searchsorted(text, np.arange(n + 1))
            node = mix(summed[first[1:]] - summed[first[:-1]] + size.astype(U64))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "key": batch.column("key"),
                    "node": pa.array(node.view(np.int64), mask=size == 0),
                    "size": pa.array(size, pa.int64()),
                    "bands": _band_column(earliest, bands, rows),
                }
            )

    return sketch


def _sets(words_each: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            # Repeated rows needn't be sent more than once.
            batch = batch.take(pa.array(np.unique(batch.column("node").to_numpy(), return_index=True)[1]))
            text, element, _ = shingle_sets(batch.column("text"), words_each)
            first = np.searchsorted(text, np.arange(len(batch) + 1))
            # 32 of the bits are enough to compare two texts.
            offsets = (first * 4).astype(np.int32)
            data = pa.py_buffer(element.astype(np.uint32))
            yield pa.record_batch(
                {
                    "node": batch.column("node"),
                    "shingles": pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets), data]),
                }
            )

    return sets


def _elements(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 4
    pair = np.repeat(np.arange(len(column)), np.diff(bounds))
    return pair, np.frombuffer(data, np.uint32)[bounds[0] : bounds[-1]]


def _fine_bands(bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "shingles", 1 << 20):
            text, element = _elements(batch.column("shingles"))
            size = np.bincount(text, minlength=len(batch))
            earliest = dart_signatures(text, element.astype(U64), np.ones(len(text)), len(batch), bands * rows)
            # One bit of every coordinate: equal for equal darts, else equal half of the time.
            marks = np.packbits((mix(earliest.view(U64)) & U64(1)).astype(bool)[:, : bands * rows // 64 * 64], axis=1)
            marks = np.ascontiguousarray(marks).view(np.int64)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * marks.shape[1]
            yield pa.record_batch(
                {
                    "node": batch.column("node"),
                    "size": pa.array(size, pa.int64()),
                    "bands": _band_column(earliest, bands, rows),
                    "marks": pa.ListArray.from_arrays(pa.array(offsets), pa.array(marks.reshape(-1))),
                }
            )

    return sketch


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "other", 8 << 20):
            sides = [_elements(batch.column(name)) for name in ("one", "other")]
            sizes = sum(np.bincount(pair, minlength=len(batch)) for pair, _ in sides)
            merged = np.sort(np.concatenate([(pair.astype(U64) << U64(32)) | x for pair, x in sides]))
            both = merged[1:][merged[1:] == merged[:-1]]
            shared = np.bincount((both >> U64(32)).astype(np.int64), minlength=len(batch))
            alike = shared >= similarity * (sizes - shared) - 1e-9
            yield pa.record_batch({k: batch.column(k) for k in ("a", "b")}).filter(pa.array(alike))

    return compare


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: ``node, root``."""
    both = landed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = landed(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        heard = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("heard"))
        nearer = roots.join(heard.withColumnRenamed("a", "node"), "node").select("node", "root", F.least("root", "heard").alias("next"))
        # Following the root's own root halves the way that is left.
        ahead = roots.select(F.col("node").alias("next"), F.col("root").alias("ahead"))
        moved = nearer.join(ahead, "next", "left").select(
            "node", F.least("next", F.coalesce("ahead", "next")).alias("root"), F.col("root").alias("before")
        )
        moved = landed(moved, "roots")
        roots = moved.drop("before")
        if moved.filter("root <> before").isEmpty():
            return roots


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return landed(pairs.join(one, "a").join(other, "b").mapInArrow(_compare(similarity), "a long, b long"), "verified")


def _pairs(buckets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs of nodes whose set sizes allow the similarity."""
    sized = F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity
    return buckets.filter((F.col("node") != F.col("other")) & sized).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    ).distinct()


def _may_match(marks: Column, other: Column, similarity: float) -> Column:
    """Whether two texts' marks allow the similarity, with four standard deviations to spare.

    Of links just at the similarity, about one in thirty thousand is missed.
    """
    differ = F.aggregate(F.zip_with(marks, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)
    bits = F.size(marks) * 64
    expected = (1 - similarity) / 2
    return differ <= bits * expected + 4 * F.sqrt(bits * expected * (1 - expected))


def _links(buckets: DataFrame, sets: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Links that join all nodes which a chain of similar bucket mates connects.

    ``buckets`` has ``bucket, node, size, crowd``, where ``crowd`` counts a node's
    bucket mates.  Each pass compares one member of every bucket with the rest, the
    most crowded that hasn't had its turn and isn't in the bucket's largest
    group; once few pairs remain, all whose ``marks`` allow it are compared.
    """
    texts = buckets.select("node").distinct().count()
    pivot = F.max_by(F.struct(F.col("node").alias("other"), F.col("size").alias("other_size")), F.struct("crowd", "node"))
    chosen = landed(buckets.groupBy("bucket").agg(pivot.alias("p")).select("bucket", "p.*"), "pivots")
    links = _verified(_pairs(buckets.join(chosen, "bucket"), similarity), sets, similarity)
    turns = chosen.select("bucket", F.col("other").alias("node"))
    while True:
        roots = connected(links)
        grouped = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        shares = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
        largest = shares.groupBy("bucket").agg(
            F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("members"), F.count(F.lit(1)).alias("groups")
        ).filter("groups > 1")
        apart = landed(
            grouped.join(largest, "bucket").filter("root <> main").join(turns, ["bucket", "node"], "left_anti"), "apart"
        )
        todo = apart.agg(F.sum("members")).first()[0] or 0
        if not todo:
            return links
        last = todo <= PAIRS_PER_TEXT * texts
        asking = apart.select("bucket", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("root").alias("other_root"), "crowd")
        if not last:
            asking = asking.groupBy("bucket").agg(
                F.max_by(F.struct("other", "other_size", "other_root"), F.struct("crowd", "other")).alias("p")
            ).select("bucket", "p.*")
            asking = landed(asking, "pivots")
            turns = turns.unionByName(asking.select("bucket", F.col("other").alias("node")))
        more = grouped
        if last:
            more = more.join(marks, "node")
            asking = asking.join(marks.toDF("other", "other_marks"), "other")
        more = more.join(asking.drop("crowd"), "bucket").filter("root <> other_root")
        if last:
            more = more.filter(_may_match(F.col("marks"), F.col("other_marks"), similarity))
        links = links.unionByName(_verified(_pairs(more, similarity), sets, similarity))
        if last:
            return links


def _with_mates(spread: DataFrame) -> DataFrame:
    """Rows whose ``bucket`` isn't theirs alone, with its number of ``mates``."""
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("mates")).filter("mates > 1")
    return spread.join(shared, "bucket")


def near_duplicates(
    docs: DataFrame,
    *,
    words_each: int = 5,
    similarity: float = 0.8,
    bands: int = 24,
    rows: int = 5,
    fine_bands: tuple[int, int] = (130, 12),
) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``; ``group_id``, the smallest ``doc_id`` of the group; ``group_size``;
    ``kept``, true for the document of that id; and ``key``, a hash of id and text.  Texts are linked if the Jaccard similarity of their distinct shingles
    of ``words_each`` words (lower-cased, without ASCII punctuation) is at least
    ``similarity``, and a group is what links connect.  As repeats don't count, all shingles
    have weight 1.

    With 24 bands of 5 rows, two texts at similarity 0.8 are found with probability
    0.9999; with 130 of 12 for those that have a match, they share a bucket with
    the same probability.  Texts with equal shingles are one node of the search.
    Texts without words (null, empty) are each a group of their own, with
    their ``doc_id`` for an id.  Other columns are ignored; an empty table gives no rows.
    """
    key = row_key("doc_id", "text")[0].alias("key")
    keyed = docs.select(F.col("doc_id").cast("long"), key, "text")
    sketches = landed(
        keyed.mapInArrow(_sketch(words_each, bands, rows), "doc_id long, key long, node long, size long, bands array<long>"),
        "sketches",
    )
    nodes = sketches.filter(F.col("node").isNotNull())
    distinct = nodes.groupBy("node").agg(F.min(F.struct("key", "size", "bands")).alias("one")).select("node", "one.*")
    spread = distinct.select("node", "key", "size", F.explode("bands").alias("bucket"))
    met = landed(_with_mates(spread).select("node", "key").distinct(), "met")
    texts = keyed.join(broadcast_if_small(met), "key").select("node", "text")
    sets = landed(texts.mapInArrow(_sets(words_each), "node long, shingles binary"), "shingles")
    if sets.count() > met.count():  # rows repeated with id and text
        sets = landed(sets.dropDuplicates(["node"]), "shingles")
    fine = landed(
        sets.mapInArrow(_fine_bands(*fine_bands), "node long, size long, bands array<long>, marks array<long>"), "fine"
    )
    mates = landed(_with_mates(fine.select("node", "size", F.explode("bands").alias("bucket"))), "mates")
    crowds = mates.groupBy("node").agg(F.sum("mates").alias("crowd"))
    buckets = landed(mates.join(crowds, "node").select("bucket", "node", "size", "crowd"), "buckets")
    roots = connected(_links(buckets, sets, fine.select("node", "marks"), similarity))

    members = sketches.select("doc_id", "key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = landed(members, "members")
    groups = members.filter(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("doc_id").alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("kept_key"),
    )
    groups = landed(groups.filter("group_size > 1"), "groups")
    return join_spread(members, groups, "root", "key").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | (F.col("key") == F.col("kept_key"))).alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, that of the smallest id.

    Takes the settings of ``near_duplicates``.  Documents without words all stay.
    """
    found = landed(near_duplicates(docs, **settings), "groups")
    (name,) = free_names(docs, "near_key")
    keyed = docs.withColumn(name, row_key("doc_id", "text")[0])
    dropped = found.filter(~F.col("kept")).select(F.col("key").alias(name)).distinct()
    left = keyed.join(dropped, name, "left_anti")
    # Rows repeated with id and text are one document that came more than once.
    again = found.filter(F.col("kept") & (F.col("group_size") > 1)).groupBy(F.col("key").alias(name)).count().filter("count > 1")
    if not again.isEmpty():
        again = landed(again.select(name), "repeats")
        once = left.join(again, name, "left_semi").dropDuplicates([name])
        left = left.join(again, name, "left_anti").unionByName(once)
    return left.select(*docs.columns)
