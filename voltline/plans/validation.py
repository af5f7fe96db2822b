"""Validation of readings against the allow-list: semi, left and as-of joins.

The allow-list table is written once (``allowlist.allow_table``) and joined on
the record key without a broadcast hint: adaptive execution measures the
written table and broadcasts it when it fits, and otherwise keeps a sort-merge
join whose skewed partitions (a sensor with a large share of readings) it
splits. Each reading matches at most one table row, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.codec import format_reading
from voltline.operators import tables as TB
from voltline.operators import windows as W
from voltline.operators.rules import branch_label
from voltline.plans.allowlist import allow_table
from voltline.plans.common import materialize, new_run, readings, topic, write_lines
from voltline.plans.readings import alert_records, publish_alerts
from voltline.schemas import READING_COLUMNS


def allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose record key is on the allow-list built from the feed."""
    listed = allow_table(spark, tables_dir).select("key")
    return readings(spark, tables_dir).join(listed, "key", "left_semi").select(*READING_COLUMNS)


def allowed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semi-join of readings with the allow-list table on the record key."""
    return allowed(spark, tables_dir)


def left_join_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed reading with the allow-list value for its key, or null when unlisted."""
    listed = allow_table(spark, tables_dir).select("key", F.col("value").alias("allowed_value"))
    keyed = readings(spark, tables_dir).filter(F.col("key").isNotNull())
    return keyed.join(listed, "key", "left").select(*READING_COLUMNS, "allowed_value")


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed readings labelled 'valid' (listed) or 'invalid', written to separate outputs."""
    labelled = left_join_allowed(spark, tables_dir).select(
        *READING_COLUMNS, branch_label(F.col("allowed_value").isNotNull()).alias("branch"))
    run = new_run(spark, "split_valid_invalid")
    labelled.write.mode("errorifexists").partitionBy("branch").parquet(f"{run}/branches")
    return spark.read.schema(labelled.schema).parquet(f"{run}/branches").select(*READING_COLUMNS, "branch")


def log_valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'This is a valid sensor. SensorData{...}' for readings from listed sensors."""
    lines = allowed(spark, tables_dir).select(
        "part_id", "seq", F.concat(F.lit("This is a valid sensor. "), format_reading(
            F.col("id"), F.col("temperature"), F.col("voltage"))).alias("line"))
    run = new_run(spark, "log_valid_readings")
    kept = materialize(lines, f"{run}/lines")
    write_lines(kept, f"{run}/log")
    return kept


def allowed_low_voltage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-voltage alerts for listed sensors only, written to an alert topic folder."""
    run = new_run(spark, "allowed_low_voltage_alerts")
    return publish_alerts(alert_records(allowed(spark, tables_dir)), run)


def asof_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.allowed_as_of_reading(readings(spark, tables_dir),
                                    topic(spark, tables_dir, "allow_changelog")).select(*READING_COLUMNS)


def allowed_readings_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sensor was on the changing allow-list at the reading's time."""
    return asof_allowed(spark, tables_dir)


def asof_low_voltage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-voltage alerts for readings allowed at their time under the changing allow-list."""
    run = new_run(spark, "asof_low_voltage_alerts")
    return publish_alerts(alert_records(asof_allowed(spark, tables_dir)), run)


def allowed_hopping_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor hopping temperature averages of listed sensors only, counting every reading."""
    assigned = W.assign_windows(allowed(spark, tables_dir))
    return W.window_average(assigned, "key").select("key", "window_start_ms", "window_end_ms", "average")
