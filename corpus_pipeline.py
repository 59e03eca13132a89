"""From raw documents to token files in training order.

Every stage takes the documents that the one before it kept, as a stored table,
and returns documents with the same columns; the last writes their tokens.
``run`` applies all stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.llm.contamination import drop_contaminated
from cardflow.llm.landing import landed
from cardflow.llm.language import UNKNOWN, has_letters, with_language
from cardflow.llm.mixing import take_mix
from cardflow.llm.near import drop_near_duplicates
from cardflow.llm.text import free_names
from cardflow.llm.tokens import write_training_order
from cardflow.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without a letter, and give documents that lack a label the one identified, if any."""
    (name,) = free_names(docs, "identified")
    known = with_language(docs.filter(has_letters()), name)
    return known.selectExpr(
        *(f"coalesce(lang, nullif({name}.language, '{UNKNOWN}')) AS lang" if c == "lang" else f"`{c}`" for c in docs.columns)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take every source by its weight; a document may be left out or repeated."""
    return take_mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the tokens in training order; one row per sequence."""
    return write_training_order(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, base), name)
    return docs
