"""Find exact copies in a folder of documents that grows, without comparing new files with all old ones again.

A stream reads every file once. Its state, kept on disk without expiry, has one entry for each digest: how many rows had
it, the identifier of the row that stays, and where that row lies. A later run on the same state only reads new files.
Equal digests are only a hit: the whole texts behind them are then compared, so texts that merely share a digest are
told apart. Everything runs in Spark's own operators.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.plans.common import materialize, new_run

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every part of the state reserves 4 MB of disk
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def rows(table: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, text with A-Z in lower case (null: empty), its digest and the row's place in the folder."""
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return table.select("doc_id", text.alias("text"), place.alias("place")).withColumn("digest", digest(F.col("text")))


def remember(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take the files of a folder that `state` has not seen into it; returns all its entries: digest, stays, size."""
    session = spark.newSession()  # the settings are for this stream only
    for key, value in {**STATE_SETTINGS, PARTITIONS: spark.conf.get(PARTITIONS)}.items():
        session.conf.set(key, value)
    # A stream takes a folder or a pattern. As a pattern that only fits itself, the path may also name a single file.
    path = path.rstrip("/")
    stream = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    counted = rows(stream, digest).groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("stays"), F.count("*").alias("size"))
    (counted.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
     .trigger(availableNow=True).start().awaitTermination())
    entries = spark.read.format("statestore").load(state)
    stays, size = (F.col("value").getField(f.name) for f in entries.schema["value"].dataType)
    return entries.select("key.digest", stays.alias("stays"), size.alias("size"))


def group_exact_duplicates(spark: SparkSession, path: str, state: str,
                           digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of equal texts of every row of a Parquet folder: doc_id, keep_id, group_size, kept, digest.

    Texts are equal if they have the same bytes once A-Z are in lower case; a null text is empty, and empty texts are
    equal. The row with the largest doc_id stays; a null id is less than any other, and of rows that repeat an id the one
    that lies last. Texts of any length are compared whole. Other columns are not read. `state` is a folder in shared
    storage, new or left by an earlier run over the same folder.
    """
    run = new_run(spark, "exact-duplicates")
    hits = materialize(remember(spark, path, state, digest).filter("size > 1"), f"{run}/hits")
    documents = rows(spark.read.parquet(path), digest)
    # Merged, not broadcast, so that a small folder shows how a large one will behave. Grouped by the text itself, which
    # compares all bytes and counts copies before they are sent on.
    same_place = F.col("place") == F.col("stays.place")
    texts = (documents.join(hits.select("digest", "stays").hint("merge"), "digest").groupBy("text")
             .agg(F.first("digest").alias("digest"), F.max(F.struct("doc_id", "place")).alias("own_stays"),
                  F.count("*").alias("own_size"), F.max(same_place).alias("retained")))
    # Texts with the digest of another text; there are none unless the digest is weak.
    others = materialize(texts.filter("not retained").drop("retained"), f"{run}/others")
    counted_twice = others.groupBy("digest").agg(F.sum("own_size").alias("others"))
    groups = hits.join(counted_twice, "digest", "left").select(
        "digest", "stays", (F.col("size") - F.coalesce("others", F.lit(0))).alias("size"))
    found = (documents.join(others.drop("digest"), "text", "left").drop("text").join(groups, "digest", "left")
             .withColumn("stays", F.coalesce("own_stays", "stays", F.struct("doc_id", "place"))))
    return found.select("doc_id", F.col("stays.doc_id").alias("keep_id"),
                        F.coalesce("own_size", "size", F.lit(1)).cast("long").alias("group_size"),
                        (F.col("place") == F.col("stays.place")).alias("kept"), "digest")
