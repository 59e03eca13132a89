"""Tables written between two steps, in storage that every executor reaches."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import CHECKPOINT_CONF


#: A table of up to this many short rows (under 100 MB) is sent to every
#: executor; a larger one is joined by shuffling.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark ``table`` for a broadcast join if it has few rows; counts it, so pass a stored one."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


#: Tasks that the rows of one key are dealt over.
SPREAD = 32


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str) -> DataFrame:
    """Left join of ``rows`` with a stored ``table`` of one row per ``key``.

    A third of all rows may share a key.  A small table is therefore sent to every
    executor; of a larger one, each row is copied so that the rows of one key, told
    apart by the column ``by``, are dealt over many tasks.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, "left")
    copies = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    return dealt.join(copies, [key, "_share"], "left").drop("_share")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path below the session's checkpoint folder.

    Only where that setting is missing (a local session) is a temporary
    folder made and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither repeat the work
    nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
