"""Event-time windows: hopping assignment, no-grace lateness, averages and revisions.

Windows are epoch-aligned ``[start, start + size)`` and start every ``advance``
seconds; none starts before the epoch. Assignment explodes each reading's
candidate window starts inside whole-stage code generation.

Lateness without grace follows the stream processor's rule: a partition's
stream time is the largest record time it has seen so far (in offset order,
the current record included), and a record only joins windows that end after
it. ``with_stream_time`` computes that per record without putting a whole
partition in one task (see ``operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.config import partition_count
from voltline.operators.scan import bucketed_running
from voltline.sources.topics import distinct_records

WINDOW_SECONDS = 300
ADVANCE_SECONDS = 60
# Offsets per scan bucket. Buckets only need to outnumber the tasks; the table
# of bucket totals has (records / OFFSETS_PER_BUCKET) rows.
OFFSETS_PER_BUCKET = 1 << 16

WINDOW_KEY = ["window_start_ms", "window_end_ms"]


def assign_windows(df: DataFrame, size_s: int = WINDOW_SECONDS, advance_s: int = ADVANCE_SECONDS,
                   time_col: str = "ts") -> DataFrame:
    """One row per (row, window containing its time), with epoch-ms window bounds.

    Windows are ``[k * advance, k * advance + size)``. Each row generates its
    ``ceil(size / advance)`` candidate starts (an ``explode``, which keeps the
    rows' partitioning, unlike ``Expand``) and keeps those that hold its time
    and start at or after the epoch.
    """
    size_us, advance_us = int(size_s) * 1_000_000, int(advance_s) * 1_000_000
    candidates = -(-size_us // advance_us)
    t = F.unix_micros(F.col(time_col))
    last_start = t - F.pmod(t, F.lit(advance_us))
    starts = F.sequence(last_start - F.lit((candidates - 1) * advance_us), last_start, F.lit(advance_us))
    return (df.withColumn("_start_us", F.explode(starts))
              .filter((F.col("_start_us") >= 0) & (F.col("_start_us") + F.lit(size_us) > t))
              .withColumn("window_start_ms", F.expr("_start_us div 1000"))
              .withColumn("window_end_ms", F.expr(f"(_start_us + {size_us}) div 1000"))
              .withColumn("window_end", F.timestamp_micros(F.col("_start_us") + F.lit(size_us)))
              .drop("_start_us"))


def with_stream_time(readings: DataFrame, offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Deduplicate records and add ``stream_time``: the partition's largest ts so far.

    Rows are hash-partitioned once on (partition, offset bucket); copies of a
    record are removed inside those partitions, and the running maximum runs
    per bucket with the earlier buckets' maxima carried in.
    """
    bucket = F.expr(f"seq div {int(offsets_per_bucket)}")
    df = bucketed_running(readings.withColumn("_obucket", bucket), by=["part_id"], buckets=["_obucket"],
                          order=["seq"], aggregates={"stream_time": ("max", F.col("ts"))},
                          prepare=distinct_records)
    return df.drop("_obucket")


def counted_and_late(readings: DataFrame, size_s: int = WINDOW_SECONDS, advance_s: int = ADVANCE_SECONDS,
                     offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Keyed readings assigned to windows, with ``counted`` false where the window had closed."""
    keyed = readings.filter(F.col("key").isNotNull()).select("part_id", "seq", "ts", "key", "temperature")
    timed = with_stream_time(keyed, offsets_per_bucket)
    return (assign_windows(timed, size_s, advance_s)
            .withColumn("counted", F.col("window_end") > F.col("stream_time")))


def window_average(assigned: DataFrame, group: str | list[str], value: str = "temperature",
                   name: str = "average") -> DataFrame:
    """Mean of ``value`` per group and window. NaN if any value is NaN."""
    group = [group] if isinstance(group, str) else list(group)
    return assigned.groupBy(*group, *WINDOW_KEY).agg(F.avg(value).alias(name))


def window_sum_count(assigned: DataFrame, group: str = "key", value: str = "temperature") -> DataFrame:
    """The (sum, count) accumulator per group and window."""
    return assigned.groupBy(group, *WINDOW_KEY).agg(
        F.sum(value).alias("temperature_sum"), F.count(F.lit(1)).alias("reading_count"))


def no_grace_average(readings: DataFrame, size_s: int = WINDOW_SECONDS, advance_s: int = ADVANCE_SECONDS,
                     offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Average temperature per key and window, leaving out readings late for a window."""
    rows = counted_and_late(readings, size_s, advance_s, offsets_per_bucket).filter("counted")
    return window_average(rows, "key")


def late_pairs(readings: DataFrame, size_s: int = WINDOW_SECONDS, advance_s: int = ADVANCE_SECONDS,
               offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """(reading, window) pairs left out because the window had closed on arrival."""
    rows = counted_and_late(readings, size_s, advance_s, offsets_per_bucket).filter(~F.col("counted"))
    return rows.select("part_id", "seq", "key", "ts", "window_start_ms", "stream_time")


def average_revisions(readings: DataFrame, size_s: int = WINDOW_SECONDS, advance_s: int = ADVANCE_SECONDS,
                      offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """The revised average of each (key, window) after every reading counted in it.

    Arrival order is (partition, offset).
    """
    keyed = readings.filter(F.col("key").isNotNull()).select("part_id", "seq", "ts", "key", "temperature")
    revised = running_averages(with_stream_time(keyed, offsets_per_bucket), partition_count(keyed), None, size_s, advance_s,
                               offsets_per_bucket)
    return revised.select("part_id", "seq", "key", "window_start_ms", "window_end_ms", "average")


def running_averages(timed: DataFrame, partitions: int, saved: DataFrame | None = None, size_s: int = WINDOW_SECONDS,
                     advance_s: int = ADVANCE_SECONDS, offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Readings with their stream time, once for each window that counts them, with the window's average up to then.

    ``saved`` holds the sum and count that windows start from: key, window_start_ms, sum, count.

    Readings are shuffled on (key, partition, offset bucket) before they are
    expanded into windows. What earlier buckets add to a key's windows is
    gathered into one map per bucket, which holds only the windows of that
    bucket, and joined to the readings by that same partitioning. So the
    expanded rows are summed where they are made, and are neither shuffled nor
    stored, and a busy sensor's window is not one task.
    """
    bucket = ["key", "part_id", "_obucket"]
    timed = (timed.withColumn("_obucket", F.expr(f"seq div {int(offsets_per_bucket)}"))
             .repartition(partitions, *bucket))

    def counted(rows: DataFrame) -> DataFrame:
        return assign_windows(rows, size_s, advance_s).filter(F.col("window_end") > F.col("stream_time"))

    before = Window.partitionBy("key", "window_start_ms").orderBy("part_id", "_obucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted(timed).groupBy(*bucket, "window_start_ms").agg(
        F.sum("temperature").alias("sum"), F.count(F.lit(1)).alias("count"))
    if saved is not None:  # comes before all buckets, as nulls are first in order
        totals = totals.unionByName(saved.select("key", "window_start_ms", "sum", "count"), allowMissingColumns=True)
    carried = (totals.select(*bucket, "window_start_ms", F.struct(F.sum("sum").over(before).alias("sum"),
                                                                   F.sum("count").over(before).alias("count")).alias("_total"))
               .filter("_total.count is not null and part_id is not null").groupBy(*bucket)
               .agg(F.map_from_entries(F.collect_list(F.struct("window_start_ms", "_total"))).alias("_carried")))
    so_far = Window.partitionBy(*bucket, "window_start_ms").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (counted(timed.join(carried, bucket, "left"))
            .withColumn("_total", F.col("_carried")[F.col("window_start_ms")]).drop("_carried"))
    total = F.sum("temperature").over(so_far) + F.coalesce("_total.sum", F.lit(0.0))
    count = F.count(F.lit(1)).over(so_far) + F.coalesce("_total.count", F.lit(0))
    return rows.select("part_id", "seq", "key", "window_start_ms", "window_end_ms", "stream_time", "temperature",
                       (total / count).alias("average"))


def average_record(average: Column, start_ms: Column, end_ms: Column) -> Column:
    """The averages topic payload ``{"average":..,"start":..,"end":..}``."""
    return F.to_json(F.struct(average.alias("average"), start_ms.alias("start"), end_ms.alias("end")))
