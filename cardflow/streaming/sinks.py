"""Sinks whose tables are right after every stop and restart.

* Outputs that only grow (documents, archives, closed windows) use Spark's file
  sink, whose commit log in the checkpoint makes a replayed micro-batch write
  nothing twice.
* Other tables are cut into parts, and a micro-batch overwrites whole parts
  (Spark's dynamic partition overwrite): :func:`write_batch` gives each
  micro-batch a part of its own, :func:`merge_batch` keeps one row per key.
* :func:`saved_once` keeps what a job decided before it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The column that cuts a merged table into parts.
PART = "part"
#: The column that names the micro-batch a row came from.
BATCH = "batch"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _finished(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` whose write was completed."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = [s.getPath() for s in fs.listStatus(root)]
    return sorted(p.toString() for p in found if fs.exists(_fs(spark, f"{p.toString()}/_SUCCESS")[1]))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether :func:`saved_once` has saved a table to ``path``."""
    return bool(_finished(spark, path))


def saved_once(table: DataFrame, path: str) -> DataFrame:
    """``table`` as it was when it was first saved to ``path``; later calls read that."""
    spark = table.sparkSession
    if not _finished(spark, path):
        table.write.parquet(f"{path}/{uuid.uuid4().hex}")
    return spark.read.schema(table.schema).parquet(_finished(spark, path)[0])


def has_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to the table at ``path`` with Spark's file sink.

    ``writeStream`` gives a stream one such sink.  A micro-batch function can add to several
    tables with this one, and they keep the sink's commit log: a replayed micro-batch writes
    nothing twice.  The sink's class isn't part of Spark's public interface.
    """
    spark = rows.sparkSession
    jvm = spark._jvm
    execution = jvm.org.apache.spark.sql.execution
    parquet = execution.datasources.parquet.ParquetFileFormat()
    no_partitions, no_options = jvm.PythonUtils.toSeq([]), jvm.PythonUtils.toScalaMap({})
    sink = execution.streaming.sinks.FileStreamSink(spark._jsparkSession, path, parquet, no_partitions, no_options)
    sink.addBatch(batch_id, rows._jdf)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that the stream with this checkpoint keeps and no other stream has."""
    name = spark.createDataFrame([(uuid.uuid4().hex,)], "name string")
    return saved_once(name, f"{checkpoint}/name").first()["name"]


def _replace_parts(rows: DataFrame, path: str, part: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part).parquet(path)


def write_batch(rows: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to the table at ``path``.

    They form the part ``batch=<stream>-<batch_id>``, so a replay replaces them.
    """
    _replace_parts(rows.withColumn(BATCH, F.lit(f"{stream}-{batch_id}")), path, BATCH)


def merge_batch(changes: DataFrame, path: str, keys: Sequence[str], part: str, aside: str) -> None:
    """Insert ``changes`` into the table at ``path``, in place of the rows that have their ``keys``.

    ``part``, an SQL expression over the keys that is never null, cuts the table.
    Only parts that hold changed keys are read and written.  The merged rows are first
    saved below ``aside``, a path for this micro-batch alone: if the job dies
    while parts are replaced, the replayed batch writes them again in full.
    Readers may miss a part for the moment in which it is replaced.
    """
    spark = changes.sparkSession
    fs, root = _fs(spark, path)
    fs.mkdirs(root)
    own = not _finished(spark, aside)
    changes = changes.withColumn(PART, F.expr(part)).persist()
    try:
        touched = [r[PART] for r in changes.select(PART).distinct().collect()]
        current = spark.read.schema(changes.schema).parquet(path).filter(F.col(PART).isin(touched))
        new = changes.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        merged = saved_once(current.join(new, same, "left_anti").unionByName(changes), aside)
        _replace_parts(merged.hint("rebalance", PART), path, PART)
    finally:
        changes.unpersist()
    if own:
        fs.delete(_fs(spark, aside)[1], True)


class CarriedTable:
    """A small table that each micro-batch hands to the next one.

    Every version is saved once, below ``path``.  The last two are kept, since a
    replayed micro-batch starts from the version before its own; versions left
    by earlier runs of the job stay there.
    """

    def __init__(self, path: str, first: DataFrame):
        self.path = path
        self.first = saved_once(first, f"{path}/first")
        self._own: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """The table as the previous micro-batch left it."""
        spark = self.first.sparkSession
        saved = _finished(spark, f"{self.path}/{batch_id - 1}")
        return spark.read.schema(self.first.schema).parquet(saved[0]) if saved else self.first

    def latest(self) -> int:
        """The last micro-batch that has saved a version, -1 if none has."""
        fs, root = _fs(self.first.sparkSession, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return max((int(n) for n in names if n.isdigit() and exists(self.first.sparkSession, f"{self.path}/{n}")), default=-1)

    def save(self, table: DataFrame, batch_id: int) -> None:
        """Hand ``table`` to the next micro-batch."""
        spark = self.first.sparkSession
        if not _finished(spark, f"{self.path}/{batch_id}"):
            self._own.append(batch_id)
        saved_once(table.select(self.first.columns), f"{self.path}/{batch_id}")
        for old in [b for b in self._own if b < batch_id - 1]:
            fs, folder = _fs(spark, f"{self.path}/{old}")
            fs.delete(folder, True)
            self._own.remove(old)
