"""The text operators over whole tables, with production parameters.

Each function takes the session and a folder of Parquet tables and returns its
operator's result in columns that are easy to compare: counts, ids and digests
in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.contamination import find_contamination
from cardflow.llm.exact import deduplicate
from cardflow.llm.language import identify_languages
from cardflow.llm.licenses import scan_licenses
from cardflow.llm.mixing import mix_sources
from cardflow.llm.near import near_duplicates
from cardflow.llm.passages import remove_repeated_passages
from cardflow.llm.quality import score_quality
from cardflow.llm.shards import assign_shards
from cardflow.llm.tokens import write_training_order
from cardflow.llm.warc import archive_pages
from cardflow.session import table_path
from cardflow.sources.tables import read_table


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document, each of at most 64 MiB of text."""
    return assign_shards(read_table(spark, base, "documents"), max_bytes=64 << 20)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document when all repeated runs of 35 words are removed."""
    kept = remove_repeated_passages(read_table(spark, base, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_table(spark, base, "documents"))


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of 2,048 ids, written in training order."""
    return write_training_order(read_table(spark, base, "documents"), length=2048)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    return mix_sources(read_table(spark, base, "documents"), weights=(5, 2, 1), max_repeats=3).drop("key_a", "key_b")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    found = deduplicate(spark, table_path(base, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its record in normalised web archives."""
    return archive_pages(read_table(spark, base, "pages")).drop("payload", "url")


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in 10-word passages of benchmark items."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), length=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of texts whose 5-word shingles are 80% alike."""
    return near_duplicates(read_table(spark, base, "documents")).drop("key")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from the table of labels."""
    return score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
