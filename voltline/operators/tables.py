"""Allow-list tables: changelogs materialized as "latest value per key" and history.

A keyed changelog holds upserts (non-null value) and deletes (null value).
Reductions to one row per key are aggregates of ``max(struct(order..., value))``,
which Spark combines map-side, so a key with many changes never gathers in one
task and copies of a record (same order fields) change nothing. History in
record-time order (periods of membership, lookups from readings) uses the
bucketed scan of ``operators.scan`` over sampled ranges of the order, so a key
with a large share of the records is cut into ranges of bounded size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.operators.scan import bucketed_running, range_buckets


def strip_one_cr(line: Column) -> Column:
    """A text line with one trailing carriage return removed (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def lines_to_feed(lines: DataFrame) -> DataFrame:
    """Allow-list text lines as unkeyed feed records: one per line, nothing else changed."""
    return lines.select("file_name", "line_no", F.lit(None).cast("string").alias("key"),
                        strip_one_cr(F.col("line")).alias("value"))


INVISIBLE = " \t\r\ufeff"  # space, tab, carriage return, byte-order mark


def misspelt_ids(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Allow-list lines whose id differs from a reporting sensor's only by invisible characters at its ends.

    Of several such sensors the one with the most readings is meant, then the first in byte order. Returns file_name,
    line_no, listed_id, sensor_id, and whether some line lists the sensor_id as it is. Readings are counted per sensor
    before they meet the lines, so the join sees one row per sensor.
    """
    seen = readings.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("n"))
    sensors = (seen.groupBy(F.btrim("key", F.lit(INVISIBLE)).alias("bare"))
               .agg(F.min(F.struct(-F.col("n"), "key"))["key"].alias("sensor_id")).filter("bare != ''"))
    listed = lines.select("file_name", "line_no", strip_one_cr(F.col("line")).alias("listed_id"))
    exact = listed.select(F.col("listed_id").alias("sensor_id"), F.lit(True).alias("listed")).distinct()
    return (listed.withColumn("bare", F.btrim("listed_id", F.lit(INVISIBLE))).join(sensors, "bare")
            .filter("sensor_id != listed_id").join(exact, "sensor_id", "left")
            .select("file_name", "line_no", "listed_id", "sensor_id", F.coalesce("listed", F.lit(False)).alias("listed")))


def with_corrected_ids(lines: DataFrame, misspelt: DataFrame) -> DataFrame:
    """All lines, with the sensor's id in place of each misspelt one.

    A line keeps its carriage return, and an id that ends in one gets another, as readers take one off.
    """
    new = F.concat("sensor_id", F.when(F.col("line").endswith("\r") | F.col("sensor_id").endswith("\r"), "\r").otherwise(""))
    return (lines.join(misspelt.select("file_name", "line_no", "sensor_id"), ["file_name", "line_no"], "left")
            .select("file_name", "line_no", F.coalesce(new, "line").alias("line")))


def rekey_by_value(feed: DataFrame) -> DataFrame:
    """Re-key feed records by their value. A null value gets a null key."""
    return feed.withColumn("key", F.col("value"))


def last_per_key(changes: DataFrame, order: list[Column | str]) -> DataFrame:
    """Latest record per non-null key by ``order``; a deciding delete removes the key."""
    last = F.max(F.struct(*[F.col(c) if isinstance(c, str) else c for c in order], F.col("value").alias("_v")))
    return (changes.filter(F.col("key").isNotNull())
                   .groupBy("key").agg(last.alias("_last"))
                   .filter(F.col("_last._v").isNotNull())
                   .select("key", F.col("_last._v").alias("value")))


def latest_table(changelog: DataFrame) -> DataFrame:
    """Table of a keyed changelog in arrival order: greatest offset, then ts, then partition."""
    return last_per_key(changelog, ["seq", "ts", "part_id"])


def table_as_of(changelog: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The table as it stood at ``moment``: changes with ts <= moment, last by (ts, part_id, seq)."""
    at = F.lit(moment).cast("timestamp") if isinstance(moment, str) else F.lit(moment)
    return last_per_key(changelog.filter(F.col("ts") <= at), ["ts", "part_id", "seq"])


def table_from_all_writers(feed: DataFrame, changelog: DataFrame) -> DataFrame:
    """Table of the keyed topic written by both the re-keyed feed and direct changes.

    Greatest ts decides; on equal ts a delete wins, then a direct change over a
    feed record, then the greater (part_id, seq).
    """
    rekeyed = (rekey_by_value(feed).filter(F.col("value").isNotNull())
               .select("key", "value", "ts", "part_id", "seq", F.lit(0).alias("_writer")))
    direct = changelog.select("key", "value", "ts", "part_id", "seq", F.lit(1).alias("_writer"))
    both = rekeyed.unionByName(direct)
    return last_per_key(both, ["ts", F.col("value").isNull().alias("_delete"), "_writer", "part_id", "seq"])


def distinct_ids(feed: DataFrame) -> DataFrame:
    """The allow-list table from an unkeyed feed: one row per distinct non-null value.

    A re-keyed feed never deletes (a null value gets a null key, which is
    skipped), so its table is exactly the set of distinct values.
    """
    return (feed.filter(F.col("value").isNotNull())
                .select(F.col("value").alias("key"), F.col("value")).distinct())


def _change_state(changelog: DataFrame) -> DataFrame:
    """Changes of non-null keys with ``live`` and the key's liveness before each change."""
    order = ["ts", "part_id", "seq"]
    changes = range_buckets(changelog.filter(F.col("key").isNotNull())
                            .select("key", "ts", "part_id", "seq", F.col("value").isNotNull().alias("live")),
                            ["key", *order])
    state = F.struct(*order, "live")
    scanned = bucketed_running(changes, by=["key"], buckets=["_rb"], order=order,
                               aggregates={"_prev": ("max", state)}, include_current=False)
    return scanned.withColumn("was_live", F.coalesce(F.col("_prev.live"), F.lit(False))).drop("_prev", "_rb")


def membership_intervals(changelog: DataFrame) -> DataFrame:
    """Maximal periods ``[valid_from, valid_to)`` during which each key was live.

    Changes apply in (ts, part_id, seq) order. A period starts at an upsert of
    an absent key and ends at the next delete (``valid_to`` null if none);
    zero-length periods are dropped. Starts and ends alternate per key, so the
    n-th start pairs with the n-th end: a running count and an equi-join, with
    no pairing of every start with every end.
    """
    order = ["ts", "part_id", "seq"]
    state = _change_state(changelog)
    flips = range_buckets(state.filter(F.col("live") != F.col("was_live"))
                          .select("key", "ts", "part_id", "seq", "live"), ["key", *order])
    numbered = bucketed_running(flips, by=["key"], buckets=["_rb"], order=order,
                                aggregates={"_n": ("sum", F.col("live").cast("long"))})
    starts = numbered.filter("live").select("key", "_n", F.col("ts").alias("valid_from"))
    ends = numbered.filter(~F.col("live")).select("key", "_n", F.col("ts").alias("valid_to"))
    periods = starts.join(ends, ["key", "_n"], "left")
    return (periods.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
                   .select("key", "valid_from", "valid_to"))


def allowed_as_of_reading(readings: DataFrame, changelog: DataFrame) -> DataFrame:
    """Readings whose key was live at the reading's ts under the changing table.

    The last change of the key with ts <= the reading's ts (by ts, part_id,
    seq) decides; a change at the same ts applies first. Changes and readings
    are scanned together in record-time order per key, cut into sampled
    ranges, so a busy key is split into bounded pieces and every reading is
    compared with one state, never with every change.
    """
    order = ["ts", "_side", "part_id", "seq"]
    changes = (changelog.filter(F.col("key").isNotNull())
               .select("key", "ts", "part_id", "seq", F.lit(0).alias("_side"),
                       F.col("value").isNotNull().alias("_live")))
    # A key with no change is never live: drop its readings before the ordered scan.
    rows = readings.filter(F.col("key").isNotNull()).join(changes.select("key").distinct(), "key", "left_semi")
    payload = [c for c in rows.columns if c not in ("key", "ts", "part_id", "seq")]
    keyed = rows.select("key", "ts", "part_id", "seq", F.lit(1).alias("_side"),
                        F.lit(None).cast("boolean").alias("_live"), *payload)
    both = range_buckets(keyed.unionByName(changes, allowMissingColumns=True), ["key", *order])
    change_state = F.when(F.col("_side") == 0, F.struct(*order, "_live"))
    scanned = bucketed_running(both, by=["key"], buckets=["_rb"], order=order,
                               aggregates={"_state": ("max", change_state)})
    return scanned.filter((F.col("_side") == 1) & F.coalesce(F.col("_state._live"), F.lit(False))).select(rows.columns)
