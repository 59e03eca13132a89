"""Checks and loads over a message-topic export (rows shaped like Kafka records)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.json import utf8_text
from cardflow.operators.decode import RECORD_KEY, accepted_records

PARTITION_KEY = ["topic", "partition"]


def offset_copies(records: DataFrame) -> DataFrame:
    """One row per record address with the number of rows delivered for it."""
    return records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing and repeated offsets.

    Two combined aggregates: by address (which makes offsets distinct without
    ``count(DISTINCT)`` holding a partition's offsets in one task), then by
    partition.
    """
    per_partition = offset_copies(records).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("rows"),
    )
    return per_partition.select(
        *PARTITION_KEY,
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("repeated"),
    )


def redelivered(records: DataFrame) -> DataFrame:
    """Record addresses delivered more than once, with their number of copies."""
    return offset_copies(records).filter(F.col("copies") > 1)


def current_commits(offsets: DataFrame) -> DataFrame:
    """Each group's current commit per topic partition: the latest ``committed_at``
    (ties: the larger offset)."""
    return offsets.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset")).alias(
            "committed_offset"
        )
    )


def partition_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Committed offset, log range and records still to read, per group and partition.

    The commits table has one row per (group, topic, partition), a size fixed
    by the deployment rather than the data, so joining it to the distinct
    offsets lets adaptive execution broadcast it.
    """
    commits = current_commits(offsets)
    present = records.select(*RECORD_KEY).distinct()
    ranges = present.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    ahead = (
        present.join(commits, PARTITION_KEY)
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        commits.join(ranges, PARTITION_KEY, "left")
        .join(ahead, ["group_id", *PARTITION_KEY], "left")
        .select(
            "group_id",
            *PARTITION_KEY,
            "committed_offset",
            "earliest_offset",
            "end_offset",
            F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag"),
            F.coalesce(F.col("committed_offset") < F.col("earliest_offset"), F.lit(False)).alias(
                "behind_retention"
            ),
        )
    )


def start_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Where a job that takes over from a consumer group starts, for every group and partition.

    A group without a commit starts behind the last record.  ``to_read`` and
    ``skipped`` count the records present from there on and before.  Groups and
    partitions are fixed by the deployment, so only their combinations meet the records.
    """
    present = records.select(*RECORD_KEY).distinct()
    ends = present.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_end"))
    groups = offsets.select(F.array_sort(F.collect_set("group_id"))).scalar()
    partitions = offsets.select(*PARTITION_KEY).unionByName(records.select(*PARTITION_KEY)).distinct()
    commits = current_commits(offsets).select("group_id", *PARTITION_KEY, "committed_offset")
    starts = (
        partitions.select(F.explode(groups).alias("group_id"), *PARTITION_KEY)
        .join(commits, ["group_id", *PARTITION_KEY], "left")
        .join(ends, PARTITION_KEY, "left")
        .select(
            "group_id",
            *PARTITION_KEY,
            F.col("committed_offset").isNotNull().alias("committed"),
            F.coalesce("committed_offset", "_end").alias("start_offset"),
        )
    )
    counts = present.join(starts, PARTITION_KEY).groupBy("group_id", *PARTITION_KEY).agg(
        F.count_if(F.col("offset") >= F.col("start_offset")).alias("to_read"),
        F.count_if(F.col("offset") < F.col("start_offset")).alias("skipped"),
    )
    return starts.join(counts, ["group_id", *PARTITION_KEY], "left").fillna(0, ["to_read", "skipped"])


def with_usable_id(records: DataFrame) -> DataFrame:
    """Accepted records whose ``id`` decodes to a 64-bit integer."""
    return accepted_records(records, with_id=True).filter(F.col("id").isNotNull())


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one record, and how many distinct versions.

    Versions are counted as distinct (id, account, time, amount) groups first,
    so a hot id never gathers its copies in one task.
    """
    decoded = with_usable_id(records)
    versions = decoded.groupBy("id", "account_id", "ts_ms", "amount").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("records") > 1)
    )


def key_mismatch(records: DataFrame) -> DataFrame:
    """Accepted records whose message key is not the account id's decimal digits."""
    decoded = accepted_records(records)
    key_text = utf8_text("key")
    digits = F.col("account_id").cast("string")
    matches = key_text.rlike("^[0-9]+$") & (key_text == digits)
    return decoded.filter(~F.coalesce(matches, F.lit(False))).select(
        *RECORD_KEY, key_text.alias("key_text"), "account_id"
    )


def partition_spread(records: DataFrame, topic: str) -> DataFrame:
    """Accounts whose records of ``topic`` sit in more than one partition.

    Counted as (account, partition) groups first, then per account.
    """
    decoded = accepted_records(records.filter(F.col("topic") == topic))
    per_partition = decoded.groupBy("account_id", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_partition.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("bigint").alias("records"))
        .filter(F.col("partitions") > 1)
    )


def first_by_id(records: DataFrame) -> DataFrame:
    """One row per transaction id: the record with the earliest broker time wins
    (ties: topic, partition, offset)."""
    return first_by_id_of(with_usable_id(records))


def first_by_id_of(decoded: DataFrame) -> DataFrame:
    """:func:`first_by_id` over already decoded records with a usable ``id``."""
    rank = F.struct("timestamp", "topic", "partition", "offset")
    winner = F.min_by(F.struct("account_id", "ts_ms", "amount", *RECORD_KEY), rank)
    return decoded.groupBy("id").agg(winner.alias("w")).select(
        "id", "w.account_id", "w.ts_ms", "w.amount", "w.topic", "w.partition", "w.offset"
    )


def broker_delay_ms(decoded: DataFrame) -> DataFrame:
    """Broker time (epoch ms, fraction dropped) minus decoded event time."""
    return decoded.withColumn(
        "delay_ms", F.try_subtract(F.unix_millis("timestamp"), F.col("ts_ms"))
    )
