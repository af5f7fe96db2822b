"""Running aggregates over ordered rows that stay parallel when one group is huge.

A running max or sum "per partition in offset order" or "per key in time order"
is a window function whose partition would put a whole group in one task. A
topic partition or a popular sensor can hold a third of all rows, so instead
the order is cut into buckets (a coarse prefix of the order, e.g. offset div
2^16, or sampled ranges of the whole order) and the scan runs in two levels:

1. inside each (group, bucket): an ordinary running window, bounded by the bucket
   (offset buckets, or ranges of the order sampled by a range repartition);
2. across buckets: each bucket's total, then a running total over the small
   table of bucket totals per group, joined back as the carry-in of each bucket.

Sum, count and max (also of structs, which gives "last row by order") combine
this way. The input is hash-partitioned on (group, bucket) once and written to
the shared checkpoint folder, so the running window and the bucket totals read
the same materialized partitions: the source is scanned once and neither step
shuffles again. The bucket-totals table has one row per (group, bucket), so it grows
with the data divided by the bucket size; adaptive execution broadcasts it when
its measured size allows and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.config import checkpoint_root, partition_count

_COMBINE = {"sum": F.sum, "max": F.max}


def range_buckets(df: DataFrame, order: Sequence[str | Column], name: str = "_rb") -> DataFrame:
    """Add ``name``: the index of the range of ``order`` each row falls in.

    Spark samples ``order`` and cuts it into ranges of about one advisory
    partition size each (``config.partition_count``), so every bucket holds
    about the same number of rows
    however skewed the leading column is, and bucket indexes rise with the
    order. Use it with ``bucketed_running`` (which materializes the buckets)
    when the order has no natural bounded prefix, e.g. record time per key.
    """
    return df.repartitionByRange(partition_count(df), *order).withColumn(name, F.spark_partition_id())


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, keeping its hash partitioning.

    A plan checkpointed under adaptive execution loses its partitioning, which
    would cost one more shuffle right after; the checkpoint job itself runs
    without it (its input is an explicit repartition on bounded buckets, so
    there is no skew or coalescing for it to handle), then the setting returns.
    The rows are persisted while the checkpoint is written, so the plan runs
    once (a checkpoint alone computes it twice: once to count, once to write).
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint()
    finally:
        held.unpersist()
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def bucketed_running(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str | Column],
    aggregates: dict[str, tuple[str, Column]],
    include_current: bool = True,
    materialize: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add running aggregates per ``by`` over rows ordered by ``buckets`` then ``order``.

    ``buckets`` must be columns whose values rise with the order (a coarse
    prefix of it). ``aggregates`` maps an output name to ``('sum'|'max', column)``.
    With ``include_current=False`` the current row is left out (a "previous" scan).
    A sum over no rows is 0 and a max over no rows is null.

    With ``materialize`` the input is partitioned on (group, bucket),
    ``prepare`` is applied inside those partitions (e.g. removing copies), and
    the result is checkpointed before the scan. Without it the caller's plan is
    used as is (for inputs that are cheap to recompute).
    """
    by, buckets = list(by), list(buckets)
    if materialize:
        spark = df.sparkSession
        checkpoint_root(spark)
        # An explicit count keeps the hash partitioning through the checkpoint
        # (adaptive execution leaves such a repartition uncoalesced).
        df = df.repartition(partition_count(df), *by, *buckets)
        if prepare is not None:
            df = prepare(df)
        df = checkpoint_partitioned(df)
    elif prepare is not None:
        df = prepare(df)
    upper = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*by, *buckets).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    for name, (kind, col) in aggregates.items():
        df = df.withColumn(f"_in_{name}", _COMBINE[kind](col).over(inside))

    totals = df.groupBy(*by, *buckets).agg(
        *[_COMBINE[kind](col).alias(f"_tot_{name}") for name, (kind, col) in aggregates.items()])
    before = Window.partitionBy(*by).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *by, *buckets,
        *[_COMBINE[kind](f"_tot_{name}").over(before).alias(f"_carry_{name}")
          for name, (kind, _) in aggregates.items()])
    df = df.join(carry, [*by, *buckets], "left")

    for name, (kind, _) in aggregates.items():
        inner, carried = F.col(f"_in_{name}"), F.col(f"_carry_{name}")
        if kind == "sum":
            value = F.coalesce(carried, F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            value = F.greatest(carried, inner)
        df = df.withColumn(name, value).drop(f"_in_{name}", f"_carry_{name}")
    return df
