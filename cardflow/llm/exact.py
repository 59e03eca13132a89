"""Exact deduplication as a stateful stream.

Documents stream in; the state keeps one entry per text digest, for ever: the
identifier of the copy that stays, where its content lies, and how many copies
came.  The state lives on disk (RocksDB), so its size isn't bound by memory, and
its changelog in the checkpoint folder outlives lost executors.  A digest seen
again is only a hit: the full texts of hits are compared before rows count as
copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.landing import join_spread, landed, scratch_path

#: State on disk, without the megabytes that each partition's store would reserve in advance.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Digest of a text's UTF-8 bytes in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def _located(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Text, digest and place of every document; a place is a file and a row in it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.struct(
        F.col("doc_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return rows.select(place.alias("place"), text.alias("text"), digest(text).alias("digest"))


def digest_table(
    spark: SparkSession,
    path: str,
    state: str,
    *,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream over the documents that lie at ``path`` and haven't been read yet.

    ``state`` keeps the checkpoint and the table of changes; call again with
    the same folder after new files have landed.  Returns ``digest, keep,
    group_size`` for every digest seen so far.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a folder or a single file.
    seen = (
        _located(reader.parquet(f"{path[:-1]}[{path[-1]}]"), digest)
        .groupBy("digest")
        .agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )

    def save(changes: DataFrame, batch: int) -> None:
        # A replayed batch overwrites its own folder, so no change counts twice.
        changes.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(seen.schema).parquet(f"{state}/changes")
    # Both only grow from batch to batch, so the largest is the latest.
    return changes.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def deduplicate(
    spark: SparkSession,
    path: str,
    state: str | None = None,
    *,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document at ``path`` with the copy that stays of its text.

    Returns ``doc_id, keep_id, group_size, kept`` and ``digest``.  Of equal
    texts the largest ``doc_id`` stays; among rows that repeat it, one row
    stays.  Null counts as an empty text, a null ``doc_id`` as the smallest.
    Different texts that share a digest are told apart.  Other columns are
    ignored; an empty table gives no rows.
    """
    table = landed(digest_table(spark, path, state or scratch_path(spark, "seen"), digest=digest,
                                files_per_batch=files_per_batch), "digests")
    docs = _located(spark.read.parquet(path), digest)
    # Copies of a text meet before the shuffle, so a frequent text is compared once per task.
    hits = docs.join(table.filter(F.col("group_size") > 1).select("digest"), "digest", "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    compared = landed(texts.select("digest", F.xxhash64("text").alias("text_hash"), F.col("text"), "keep", "group_size")
                      .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("digest")))
                      .withColumn("text", F.when(F.col("texts") > 1, F.col("text"))), "compared")
    shared = compared.filter(F.col("texts") > 1)

    repeated = landed(table.filter(F.col("group_size") > 1), "repeated")
    narrow = docs.select("place", "digest", F.col("place.doc_id").alias("id"))
    same = join_spread(narrow, repeated, "digest", "id").select(
        "digest", "place", F.coalesce("keep", "place").alias("keep"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    if not shared.isEmpty():
        same = same.join(shared.select("digest").distinct(), "digest", "left_anti").unionByName(
            docs.join(shared.select("digest", "text", "keep", "group_size"), ["digest", "text"]).select(*same.columns)
        )
    return same.select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep")).alias("kept"),
        "digest",
    )
