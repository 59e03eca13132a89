"""Session helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cardflow", master: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Event times are epoch milliseconds read as UTC, so the session zone is
    pinned to UTC.  Adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time; skew-join splitting handles hot accounts
    that survive the operators' own skew handling.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; timestamps are epoch based."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(base, f"{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, for plans that read it several times.

    The rows go to the shared checkpoint folder, so a lost executor does not
    force recomputing them; without such a folder they are cached.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
