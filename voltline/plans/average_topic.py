"""Jobs on the averages topic: decode, reduce revisions to final values, log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.codec import decode_averages as decode
from voltline.functions.codec import average_log_line
from voltline.plans.common import materialize, new_run, topic, write_lines
from voltline.sources.topics import distinct_records

DECODED_COLUMNS = ["part_id", "seq", "ts", "key", "average", "window_start_ms", "window_end_ms"]


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(topic(spark, tables_dir, "average_topic"))


def decode_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed window averages, one row per good record; bad records quarantined."""
    decoded = _decoded(spark, tables_dir)
    run = new_run(spark, "decode_averages")
    (distinct_records(decoded.filter(~F.col("good")).select("part_id", "seq", "ts", "key", "value"))
     .write.mode("errorifexists").parquet(f"{run}/quarantine"))
    return distinct_records(decoded.filter("good").select(*DECODED_COLUMNS))


def final_average_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final revision per (key, window): greatest offset, then ts, then partition."""
    good = _decoded(spark, tables_dir).filter("good")
    last = F.max(F.struct("seq", "ts", "part_id", "window_end_ms", "average"))
    final = good.groupBy("key", "window_start_ms").agg(last.alias("_r"))
    return final.select("key", "window_start_ms", F.col("_r.window_end_ms").alias("window_end_ms"),
                        F.col("_r.average").alias("average"))


def log_average_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable log line per good record of the averages topic."""
    good = distinct_records(_decoded(spark, tables_dir).filter("good"))
    lines = good.select("part_id", "seq", average_log_line(
        F.col("key"), F.col("average"), F.col("window_start_ms"), F.col("window_end_ms")).alias("line"))
    run = new_run(spark, "log_average_topic")
    kept = materialize(lines, f"{run}/lines")
    write_lines(kept, f"{run}/log")
    return kept
