"""Topic folders: keyed record logs stored as Parquet, read in batch or as a stream.

A topic record is ``(part_id, seq, ts, key, value)``: partition, offset within the
partition (arrival order), record time, key and value. A dump may hold the same
record twice; ``(part_id, seq)`` identifies it. Kafka itself is reachable through
``kafka_source_options``/``kafka_sink_options`` when its connector is on the
classpath; the Parquet folder carries the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.schemas import TOPIC

RECORD_ID = ["part_id", "seq"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder or dump with the fixed topic schema."""
    return spark.read.schema(TOPIC).parquet(path)


def read_topic_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A stream of topic records: a topic folder, where each new file is new records, or any stream with their columns.

    A message broker's stream gets these columns from ``from_kafka``.
    """
    if isinstance(source, DataFrame):
        return source.select(*TOPIC.fieldNames())
    reader = spark.readStream.schema(TOPIC)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record ``(part_id, seq)``.

    Copies of a record in a dump are exact, and every other column here is a
    function of the record, so whole-row ``distinct`` removes exactly the
    copies; it plans as a hash aggregate (keeping ``first`` of each string
    column would need a sort-based one). Rows already hash-partitioned on some
    of their columns (e.g. partition and offset bucket) need no new shuffle.
    """
    return df.distinct()


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a topic folder. Columns beyond the topic shape are kept."""
    df.write.mode(mode).parquet(path)


def kafka_source_options(servers: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Options for ``spark.read[Stream].format('kafka')`` with the same columns.

    Select ``partition AS part_id, offset AS seq, timestamp AS ts,
    CAST(key AS STRING), CAST(value AS STRING)`` after loading. Requires the
    Kafka connector on the classpath.
    """
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``write[Stream].format('kafka')`` of ``key``/``value`` columns."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the topic shape."""
    return df.select(
        F.col("partition").alias("part_id"), F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))
