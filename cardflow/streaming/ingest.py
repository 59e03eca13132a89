"""Topic and file ingest transforms, for streams and tables alike."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow.functions.json import clean_text, document_text, parse_document, utf8_text
from cardflow.operators.decode import RECORD_KEY
from cardflow.operators.topics import current_commits

#: Offsets of a partition that share a row of state, and so a task.
RANGE_OFFSETS = 1 << 20


def _add_offsets(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges with further offsets, none of which they held; touching ranges become one."""
    starts, ends = np.concatenate([starts, new]), np.concatenate([ends, new + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] != ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def _first_deliveries(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records whose offset is in none of the ranges seen so far."""
    starts, ends = (np.array(c, np.int64) for c in (state.get if state.exists else ([], [])))
    for piece in pieces:
        offsets = piece["offset"].to_numpy()
        # Below the first range, place -1 picks the last one, which ends too late to tell.
        place = np.searchsorted(starts, offsets, side="right") - 1
        known = (place >= 0) & (offsets < ends[place]) if len(starts) else np.zeros(len(offsets), bool)
        fresh = ~known & ~piece["offset"].duplicated().to_numpy()
        if fresh.any():
            starts, ends = _add_offsets(starts, ends, offsets[fresh])
            yield piece[fresh]
    state.update((starts.tolist(), ends.tolist()))


def distinct_records(records: DataFrame, *, within: str | None = None) -> DataFrame:
    """Drop redelivered copies of a record (same topic, partition and offset).

    A stream remembers the ranges of offsets it has seen: one range for every
    :data:`RANGE_OFFSETS` offsets of a partition, and one more for every gap.  With a
    delay such as ``"1 hour"`` for ``within`` it remembers single records instead, until the broker-time
    watermark passes them.
    """
    if within:
        return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(RECORD_KEY)
    if not records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    numbered = records.withColumn("_range", F.floor(F.col("offset") / RANGE_OFFSETS))
    return (
        numbered.groupBy("topic", "partition", "_range")
        .applyInPandasWithState(
            _first_deliveries, numbered.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
        )
        .drop("_range")
    )


def parse_values(records: DataFrame, *, skip_bad: bool = False) -> DataFrame:
    """``topic, partition, offset, doc``: each value parsed as one JSON value of any kind.

    By default a null or malformed value stops the job with an error, raised
    from inside the output column so the optimizer cannot drop the check;
    with ``skip_bad`` such records are left out.
    """
    v = parse_document(clean_text(utf8_text("value")))
    parsed = records.select(*RECORD_KEY, v.alias("_v"))
    if skip_bad:
        return parsed.filter(F.col("_v").isNotNull()).select(
            *RECORD_KEY, document_text(F.col("_v")).alias("doc")
        )
    failure = F.raise_error(
        F.concat(
            F.lit("unreadable value at "),
            F.col("topic"),
            F.lit("/"),
            F.col("partition").cast("string"),
            F.lit("@"),
            F.col("offset").cast("string"),
        )
    )
    return parsed.select(
        *RECORD_KEY,
        F.when(F.col("_v").isNotNull(), document_text(F.col("_v"))).otherwise(failure).alias("doc"),
    )


def committed_start(offsets: DataFrame, topic: str, group: str) -> DataFrame:
    """Per partition of ``topic``: the offset ``group`` will read next."""
    return (
        current_commits(offsets.filter((F.col("topic") == topic) & (F.col("group_id") == group)))
        .select("topic", "partition", F.col("committed_offset").alias("_start"))
    )


def starting_offsets_json(offsets: DataFrame, topic: str, group: str, partitions: int) -> str:
    """Kafka ``startingOffsets`` JSON: the group's committed offsets, ``-1`` (latest)
    for those of the topic's ``partitions`` that it never committed.

    Spark requires every partition to be listed.  One row per partition
    reaches the driver, a size fixed by the topic's layout."""
    starts = dict.fromkeys(map(str, range(partitions)), -1)
    starts |= {str(r["partition"]): int(r["_start"]) for r in committed_start(offsets, topic, group).collect()}
    return json.dumps({topic: starts})


def resume_points(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Where each partition starts: at the committed offset, else behind the last of ``records``."""
    latest = log_end(records).withColumn("_latest", F.col("_end") + 1).drop("_end")
    return latest.join(committed, ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("_start", "_latest").alias("_start")
    )


def from_committed(records: DataFrame, start: DataFrame) -> DataFrame:
    """Records at or above each partition's start offset; partitions that
    appear later are read from their first record."""
    return (
        records.join(F.broadcast(start), ["topic", "partition"], "left")
        .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .drop("_start")
    )


def log_end(records: DataFrame) -> DataFrame:
    """Per partition, the largest offset present (the log end when a job starts)."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))


def after_end(records: DataFrame, end: DataFrame) -> DataFrame:
    """Records past the log end recorded at job start (latest-only tail);
    partitions that were empty at start are read from their first record."""
    return (
        records.join(F.broadcast(end), ["topic", "partition"], "left")
        .filter(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
        .drop("_end")
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Raw records with their UTC broker date, nothing decoded or rejected."""
    return records.select(
        *RECORD_KEY, "key", "value", "timestamp", F.to_date("timestamp").alias("broker_date")
    )


def line_documents(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, v`` with ``v`` the parsed document (null for a bad line)."""
    return lines.select("path", "line_no", "line", parse_document(clean_text("line")).alias("v"))
