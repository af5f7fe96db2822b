"""Allow-list jobs: load id files into the feed, re-key it, and materialize tables.

Tables are reduced with ``max(struct(...))`` aggregates (map-side combined) and
written as Parquet topic folders, which the validation jobs read back: the
written table is small, cuts lineage, and its measured size lets adaptive
execution broadcast it or fall back to a shuffled join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import tables as TB
from voltline.plans.common import allow_file_lines, materialize, new_run, readings, topic
from voltline.sources.topics import distinct_records, read_topic

DEFAULT_AS_OF = dt.datetime(2026, 4, 7, 6, 0, 0, tzinfo=dt.timezone.utc)


def read_id_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unkeyed allow-list topic as plain string records, one per record."""
    return distinct_records(topic(spark, tables_dir, "allow_id_feed"))


def load_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-list text lines written to the feed topic folder as null-key records."""
    feed = TB.lines_to_feed(allow_file_lines(spark, tables_dir))
    return materialize(feed, new_run(spark, "load_allow_list") + "/allowed-sensor-ids")


def rekey_and_materialize(feed: DataFrame, keyed_path: str) -> DataFrame:
    """Write the feed re-keyed by value to the keyed topic folder; return its table."""
    spark = feed.sparkSession
    rekeyed = TB.rekey_by_value(feed).filter(F.col("key").isNotNull())
    rekeyed.write.mode("errorifexists").parquet(keyed_path)
    return TB.distinct_ids(spark.read.parquet(keyed_path))


def build_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-key the unkeyed feed by value, write the keyed topic, and materialize the table."""
    run = new_run(spark, "build_allow_list")
    feed = topic(spark, tables_dir, "allow_id_feed").select("part_id", "seq", "ts", "key", "value")
    table = rekey_and_materialize(feed, f"{run}/allowed-sensor-ids-keyed")
    return materialize(table, f"{run}/allow-table")


def allow_table_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: id files -> feed topic folder -> keyed topic folder -> table of allowed ids."""
    run = new_run(spark, "allow_table_from_files")
    feed = materialize(TB.lines_to_feed(allow_file_lines(spark, tables_dir)), f"{run}/allowed-sensor-ids")
    table = rekey_and_materialize(feed, f"{run}/allowed-sensor-ids-keyed")
    return materialize(table, f"{run}/allow-table")


def allow_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow-list table of distinct feed ids, written once and read back."""
    feed = read_topic(spark, f"{tables_dir.rstrip('/')}/allow_id_feed.parquet")
    return materialize(TB.distinct_ids(feed), new_run(spark, "allow_table") + "/allow-table")


def repair_allow_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-list lines that shut a sensor out through an invisible character, with the id that was meant.

    Every file is written anew with those ids put right, under ``files/file_name=...`` of the run's folder. Its parts
    hold the lines in order.
    """
    run = new_run(spark, "repair_allow_files")
    lines = allow_file_lines(spark, tables_dir).dropDuplicates(["file_name", "line_no"])
    found = materialize(TB.misspelt_ids(lines, readings(spark, tables_dir)), f"{run}/misspelt")
    (TB.with_corrected_ids(lines, found).repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(f"{run}/files"))
    return found


def latest_allow_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed changelog as a table: latest record per key in arrival order; deletes remove."""
    return TB.latest_table(topic(spark, tables_dir, "allow_changelog"))


def allow_table_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table of the keyed topic fed by both the re-keyed feed and direct upserts and deletes."""
    return TB.table_from_all_writers(topic(spark, tables_dir, "allow_id_feed"),
                                     topic(spark, tables_dir, "allow_changelog"))


def allow_table_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The allow-list as it stood at ``moment``, from the changelog in record-time order."""
    return TB.table_as_of(topic(spark, tables_dir, "allow_changelog"), moment)


def allow_membership_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each sensor id was on the allow-list."""
    return TB.membership_intervals(topic(spark, tables_dir, "allow_changelog"))
