"""Analyses of the message-topic export (``txn_topic``) and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.defaults import TOPIC
from cardflow.operators import decode, fraud, sketches, topics, windows
from cardflow.operators.sequence import even_chunks
from cardflow.session import stored
from cardflow.sources import tables


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot be decoded, each with the first reason that applies."""
    return decode.quarantine(tables.topic_records(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing and repeated offsets."""
    return topics.offset_gaps(tables.topic_records(spark, tables_dir))


def topic_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records the export delivered more than once, with their number of copies."""
    return topics.redelivered(tables.topic_records(spark, tables_dir))


def topic_partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: current commit, log range and records still to read."""
    return topics.partition_lag(
        tables.group_offsets(spark, tables_dir), tables.topic_records(spark, tables_dir)
    )


def topic_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: where a job taking over starts, and what it reads and skips."""
    return topics.start_offsets(tables.group_offsets(spark, tables_dir), tables.topic_records(spark, tables_dir))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids carried by several topic records, and how many distinct versions they have."""
    return topics.duplicate_ids(tables.topic_records(spark, tables_dir))


def topic_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records whose message key is not the account id's decimal digits."""
    return topics.key_mismatch(tables.topic_records(spark, tables_dir))


def account_partition_spread(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Accounts whose records of ``topic`` sit in more than one partition."""
    return topics.partition_spread(tables.topic_records(spark, tables_dir), topic)


def topic_transaction_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction id from both topics; the earliest broker record wins."""
    return topics.first_by_id(tables.topic_records(spark, tables_dir))


def topic_transaction_counts(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Final two-minute window counts of decoded records of ``topic``, however late."""
    records = tables.topic_records(spark, tables_dir).filter(F.col("topic") == topic)
    return windows.window_counts(decode.accepted_records(records))


def topic_fraud_alerts(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """The fraud rule over decoded records of ``topic`` in broker arrival order per account."""
    records = tables.topic_records(spark, tables_dir).filter(F.col("topic") == topic)
    accepted = decode.accepted_records(records)
    txns = stored(accepted.select(*decode.RECORD_KEY, "timestamp", "account_id", "amount"))
    prev = fraud.with_previous_transaction(
        txns,
        order=["timestamp", "partition", "offset"],
        carry=["offset", "amount"],
        chunk=even_chunks(txns, "timestamp"),
    )
    return prev.filter(fraud.alert_condition()).select(
        "topic", "partition", "offset", "account_id", "amount", "prev_offset", "prev_amount"
    )


DELAY_LEVELS = (0.5, 0.9, 0.99, 0.999)


def event_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, approximate quantiles of broker time minus event time."""
    decoded = topics.broker_delay_ms(decode.accepted_records(tables.topic_records(spark, tables_dir)))
    return sketches.quantiles(
        decoded.filter(F.col("delay_ms").isNotNull()), "delay_ms", DELAY_LEVELS, out="delay_ms", group=["topic"]
    )


# Reference SQL (DuckDB) stating what the analyses above return.

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM txn_topic GROUP BY ALL
"""

TOPIC_REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM txn_topic GROUP BY ALL HAVING count(*) > 1
"""

TOPIC_PARTITION_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset FROM group_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM txn_topic),
r AS (SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset
      FROM o GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, r.earliest_offset, r.end_offset,
       (SELECT count(*) FROM o WHERE o.topic = c.topic AND o."partition" = c."partition"
          AND o."offset" >= c.committed_offset) AS lag,
       coalesce(c.committed_offset < r.earliest_offset, false) AS behind_retention
FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition"
"""

TOPIC_START_OFFSETS_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset FROM group_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM txn_topic),
p AS (SELECT topic, "partition" FROM group_offsets UNION SELECT topic, "partition" FROM txn_topic),
s AS (
  SELECT g.group_id, p.topic, p."partition", c.committed_offset IS NOT NULL AS committed,
         coalesce(c.committed_offset, (SELECT max("offset") + 1 FROM o
           WHERE o.topic = p.topic AND o."partition" = p."partition")) AS start_offset
  FROM (SELECT DISTINCT group_id FROM group_offsets WHERE group_id IS NOT NULL) g CROSS JOIN p
  LEFT JOIN c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition")
SELECT s.*, count(o."offset") FILTER (o."offset" >= start_offset) AS to_read,
       count(o."offset") FILTER (o."offset" < start_offset) AS skipped
FROM s LEFT JOIN o ON o.topic = s.topic AND o."partition" = s."partition" GROUP BY ALL
"""


def quarantine_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined topic records per topic, UTC broker day and reason."""
    bad = decode.decode_records(tables.topic_records(spark, tables_dir)).filter(F.col("reason").isNotNull())
    return bad.groupBy("topic", F.to_date("timestamp").alias("broker_date"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
