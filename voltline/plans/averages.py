"""Windowed temperature and voltage averages over the readings topic.

The no-grace jobs compute each partition's stream time with the bucketed scan,
expand every reading into its windows, drop the windows already closed, and
aggregate per (key, window) with map-side partial aggregation, so a sensor that
holds a large share of the records is pre-aggregated in every task before the
final shuffle. The backfill jobs count every reading and skip the stream time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.codec import average_log_line, decode_average_records
from voltline.operators import windows as W
from voltline.operators.rules import fault_kind
from voltline.plans.common import materialize, new_run, readings, readings_with_copies, write_lines

AVERAGE_COLUMNS = ["key", "window_start_ms", "window_end_ms", "average"]


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir).filter(F.col("key").isNotNull())


def hopping_average(spark: SparkSession, tables_dir: str, size_s: int = W.WINDOW_SECONDS,
                    advance_s: int = W.ADVANCE_SECONDS) -> DataFrame:
    """Average temperature per sensor key over hopping windows, with no grace for late readings.

    Publishes every revision to the averages topic folder (as an update stream
    would), reads that topic back, logs each record, and returns the final
    average per (key, window).
    """
    run = new_run(spark, "hopping_average")
    revisions = W.average_revisions(readings_with_copies(spark, tables_dir), size_s, advance_s)
    topic = revisions.select(
        "part_id", "seq", "key",
        W.average_record(F.col("average"), F.col("window_start_ms"), F.col("window_end_ms")).alias("value"))
    written = materialize(topic, f"{run}/average-temps")
    # The log and the final values both read the topic back. It has several records a reading, so they are not kept decoded.
    decoded = decode_average_records(written)
    write_lines(decoded.select(average_log_line(
        F.col("key"), F.col("average"), F.col("window_start_ms"), F.col("window_end_ms")).alias("line")),
        f"{run}/log")
    # The last revision in arrival order is the final value of a window.
    last = F.max(F.struct("part_id", "seq", "average", "window_end_ms"))
    final = decoded.groupBy("key", "window_start_ms").agg(last.alias("_r")).select(
        "key", "window_start_ms", F.col("_r.window_end_ms").alias("window_end_ms"),
        F.col("_r.average").alias("average"))
    return materialize(final, f"{run}/final-averages")


def no_grace_average(spark: SparkSession, tables_dir: str, size_s: int = W.WINDOW_SECONDS,
                     advance_s: int = W.ADVANCE_SECONDS) -> DataFrame:
    """Final no-grace averages computed directly, without publishing revisions."""
    return W.no_grace_average(readings_with_copies(spark, tables_dir), size_s, advance_s).select(*AVERAGE_COLUMNS)


def average_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revised window average emitted after each counted reading, in arrival order."""
    return W.average_revisions(readings_with_copies(spark, tables_dir))


def late_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reading, window) pairs left out of the no-grace averages, with the stream time then."""
    return W.late_pairs(readings_with_copies(spark, tables_dir))


def hopping_window_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed reading with every 5-minute window (advancing by 1 minute) holding its ts."""
    return W.assign_windows(_keyed(spark, tables_dir)).select(
        "part_id", "seq", "key", "window_start_ms", "window_end_ms")


def hopping_average_no_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: hopping averages per key counting every stored reading, whatever its arrival."""
    return W.window_average(W.assign_windows(_keyed(spark, tables_dir)), "key").select(*AVERAGE_COLUMNS)


def window_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (sum, count) accumulator per key and hopping window."""
    return W.window_sum_count(W.assign_windows(_keyed(spark, tables_dir)))


def hopping_average_by_payload_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hopping averages grouped by the payload id, null-key readings included."""
    assigned = W.assign_windows(readings(spark, tables_dir))
    return W.window_average(assigned, "id").select("id", "window_start_ms", "window_end_ms", "average")


def tumbling_average(spark: SparkSession, tables_dir: str, size_s: int = W.WINDOW_SECONDS) -> DataFrame:
    """Averages per key over consecutive, non-overlapping windows."""
    assigned = W.assign_windows(_keyed(spark, tables_dir), size_s, size_s)
    return W.window_average(assigned, "key").select(*AVERAGE_COLUMNS)


def hourly_hopping_average(spark: SparkSession, tables_dir: str, size_s: int = 3600,
                           advance_s: int = 900) -> DataFrame:
    """Averages per key over one-hour windows advancing every 15 minutes (both parameters)."""
    assigned = W.assign_windows(_keyed(spark, tables_dir), size_s, advance_s)
    return W.window_average(assigned, "key").select(*AVERAGE_COLUMNS)


def hopping_voltage_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average battery voltage per key over the 5-minute hopping windows."""
    assigned = W.assign_windows(_keyed(spark, tables_dir))
    return W.window_average(assigned, "key", "voltage", "average_voltage").select(
        "key", "window_start_ms", "window_end_ms", "average_voltage")


def sensor_fault_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose temperature is a probe fault code, with the kind of fault."""
    rows = readings(spark, tables_dir).withColumn("fault", fault_kind(F.col("temperature")))
    return rows.filter(F.col("fault").isNotNull()).select(
        "part_id", "seq", "ts", "key", "id", "temperature", "fault")


def hopping_average_without_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill hopping averages per key leaving out readings that carry a probe fault code."""
    measured = _keyed(spark, tables_dir).filter(fault_kind(F.col("temperature")).isNull())
    return W.window_average(W.assign_windows(measured), "key").select(*AVERAGE_COLUMNS)


RESET_CLOCKS_END_MS = 365 * 24 * 3600 * 1000  # records of 1970 come from device clocks that were reset


def average_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a sensor that reports before and after has no average at all, so silence is not read as steadiness."""
    step = W.ADVANCE_SECONDS * 1000
    starts = no_grace_average(spark, tables_dir).filter(F.col("window_start_ms") >= RESET_CLOCKS_END_MS).select("key", "window_start_ms")
    following = F.lead("window_start_ms").over(Window.partitionBy("key").orderBy("window_start_ms"))
    return (starts.withColumn("gap_end_ms", following).withColumn("gap_start_ms", F.col("window_start_ms") + step)
            .filter("gap_end_ms > gap_start_ms")
            .select("key", "gap_start_ms", "gap_end_ms", F.expr(f"(gap_end_ms - gap_start_ms) div {step}").alias("missing_windows")))


def choose_grace_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many late (reading, window) pairs each grace period would save, in whole minutes, and how many it would still lose."""
    end_ms = F.col("window_start_ms") + W.WINDOW_SECONDS * 1000
    late_us = F.unix_micros("stream_time") - end_ms * 1000
    needed = (F.floor(late_us / F.lit(60_000_000)) + 1).cast("long")
    saved = late_window_drops(spark, tables_dir).groupBy(needed.alias("grace_minutes")).agg(F.count("*").alias("saved_pairs"))
    longer = Window.orderBy(F.desc("grace_minutes")).rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    return saved.withColumn("lost_pairs", F.coalesce(F.sum("saved_pairs").over(longer), F.lit(0)))


# Of an even number of readings the lower middle one counts, so the median is always a measured value.
TEMPERATURE_FIGURES = {
    "reading_count": F.count,
    "lowest": F.min,
    "median": lambda temperature: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {temperature})"),
    "highest": F.max,
}


def window_temperature_summary(spark: SparkSession, tables_dir: str,
                               figures: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Count, lowest, middle and highest temperature per sensor and window, without grace: the spikes that an average hides.

    ``figures`` takes other aggregates of the temperature in their place, by name.
    """
    figures = figures or TEMPERATURE_FIGURES
    counted = W.counted_and_late(readings_with_copies(spark, tables_dir)).filter("counted")
    return counted.groupBy("key", *W.WINDOW_KEY).agg(*(make("temperature").alias(name) for name, make in figures.items()))
