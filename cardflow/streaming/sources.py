"""Streaming readers.

Topics are read with Spark's Kafka source when broker options are given.
Where no broker is reachable, a folder of Parquet files with the Kafka row
schema stands in for the topic: files are taken in modification order, and
each file's records arrive in one micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardflow.sources.lines import below, folder_path, read_by_ranges, read_in_place

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
#: Files are read however old they are; by default Spark passes over files that
#: land more than a week older than the newest it has seen.
ANY_AGE = {"maxFileAge": "36500d"}
#: A micro-batch takes about this many bytes of files unless a number of files is
#: given, so that a first start or a long stop doesn't put the whole backlog into one.
BATCH_BYTES = 4 << 30
#: The same for records of a Kafka topic.
BATCH_RECORDS = 20_000_000

#: Files of lines are read by ranges of this many bytes.
RANGE_BYTES = 128 << 20

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FEED_SCHEMA = "seq bigint, account_id bigint, ts_ms bigint, amount double"


def _file_stream(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.options(**ANY_AGE)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def _kafka_options(bootstrap_servers: str, topics: str, starting_offsets: str, options: Mapping[str, str] | None) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        **(options or {}),
    }


def read_kafka(
    spark: SparkSession,
    *,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream from a Kafka cluster (needs the Kafka connector on the classpath).

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or a per-partition
    JSON map as built by :func:`cardflow.streaming.ingest.starting_offsets_json`.
    Once a checkpoint exists, Spark resumes from it and ignores this option.
    A micro-batch takes :data:`BATCH_RECORDS` records unless another number is given.
    ``options`` are passed on to the connector, such as ``kafka.security.protocol``.
    """
    reader = spark.readStream.format("kafka").options(**_kafka_options(bootstrap_servers, topics, starting_offsets, options))
    return reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger or BATCH_RECORDS)).load()


def read_kafka_history(
    spark: SparkSession,
    *,
    bootstrap_servers: str,
    topics: str,
    ending_offsets: str,
    options: Mapping[str, str] | None = None,
    **_: int | None,
) -> DataFrame:
    """A topic's records up to ``ending_offsets`` (a per-partition JSON map) as a table."""
    reader = spark.read.format("kafka").options(**_kafka_options(bootstrap_servers, topics, "earliest", options))
    return reader.option("endingOffsets", ending_offsets).load()


def read_topic_files(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Kafka-shaped Parquet files as a topic stream."""
    return _file_stream(spark, max_files_per_trigger).schema(TOPIC_SCHEMA).parquet(folder)


def read_topic(
    spark: SparkSession,
    source: str,
    *,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic from Kafka when ``kafka`` options are given, else from a folder."""
    if kafka:
        return read_kafka(spark, **kafka)
    return read_topic_files(spark, source, max_files_per_trigger=max_files_per_trigger)


def read_feed_files(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed transactions landing as Parquet files, in file modification order."""
    return _file_stream(spark, max_files_per_trigger).schema(FEED_SCHEMA).parquet(folder)


def _has_long_files(spark: SparkSession, folder: str) -> bool:
    """Whether a file below ``folder`` has several ranges."""
    files = spark.read.option("recursiveFileLookup", "true").format("binaryFile").schema(FILE_SCHEMA).load(folder)
    return not files.filter(F.col("length") > RANGE_BYTES).select("length").isEmpty()


def read_line_files(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None, once: bool = False
) -> DataFrame:
    """JSON-lines files as a stream of ``path, line_no, line``, as :func:`~cardflow.sources.lines.scan_json_lines` reads them.

    The stream itself carries only the names of new files; tasks read them by
    ranges of bytes.  The file source records every processed path in its checkpoint,
    so a file listed again is not read twice.

    Dealing ranges to tasks takes most of the time of a micro-batch of short files.  A
    stream that stops after the files at hand (``once``) does without if none of them is long.
    """
    reader = _file_stream(spark, max_files_per_trigger).option("recursiveFileLookup", "true")
    files = reader.format("binaryFile").schema(FILE_SCHEMA).load(folder).select(F.col("path").alias("file"), "length")
    lines = read_in_place(files) if once and not _has_long_files(spark, folder) else read_by_ranges(files, RANGE_BYTES)
    return lines.select(below(folder_path(spark, folder), F.col("file")).alias("path"), "line_no", "line")
