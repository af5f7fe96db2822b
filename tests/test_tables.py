"""Allow-list tables, history and as-of validation on small hand-made changelogs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from voltline.operators import tables as TB
from voltline.schemas import TOPIC

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
READING = "part_id int, seq long, ts timestamp, key string, id string, temperature double, voltage double"


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def seconds(value: dt.datetime) -> float:
    """Seconds since the epoch of a timestamp collected from a UTC session."""
    return (value.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()


def changes(spark, rows):
    """rows: (part_id, seq, seconds, key, value)."""
    return spark.createDataFrame([(p, s, at(t), k, v) for p, s, t, k, v in rows], TOPIC)


def readings(spark, rows):
    """rows: (part_id, seq, seconds, key)."""
    return spark.createDataFrame([(p, s, at(t), k, k, 20.0, 3.5) for p, s, t, k in rows], READING)


def test_allowed_as_of_reading_follows_the_changes(spark):
    log = changes(spark, [(0, 0, 100, "101", "101"), (0, 1, 300, "101", None), (0, 2, 500, "101", "101")])
    rows = readings(spark, [(1, i, t, "101") for i, t in enumerate([50, 100, 200, 300, 400, 600])])
    kept = sorted(int(seconds(r.ts)) for r in TB.allowed_as_of_reading(rows, log).collect())
    assert kept == [100, 200, 600]


def test_latest_table_goes_by_arrival_not_time(spark):
    log = changes(spark, [(0, 0, 500, "a", "a"), (0, 1, 100, "a", None), (0, 2, 50, "b", "b "),
                          (0, 3, 60, "c", None), (0, 3, 60, "c", None), (1, 3, 10, "d", "d"), (2, 3, 5, "d", None),
                          (0, 4, 70, None, "x")])
    table = {r.key: r.value for r in TB.latest_table(log).collect()}
    assert table == {"b": "b ", "d": "d"}


def test_as_of_a_moment(spark):
    log = changes(spark, [(0, 0, 100, "a", "a"), (0, 1, 300, "a", None), (0, 2, 200, "b", "b")])
    assert {r.key for r in TB.table_as_of(log, at(250)).collect()} == {"a", "b"}
    assert {r.key for r in TB.table_as_of(log, at(300)).collect()} == {"b"}


def test_both_writers_tie_rules(spark):
    feed = changes(spark, [(0, 0, 100, None, "a"), (0, 1, 100, None, "b"), (0, 2, 100, None, "c"),
                           (0, 3, 90, None, None)])
    log = changes(spark, [(5, 0, 100, "a", None), (5, 1, 100, "b", "b2"), (5, 2, 50, "c", None)])
    table = {r.key: r.value for r in TB.table_from_all_writers(feed, log).collect()}
    assert table == {"b": "b2", "c": "c"}


def test_feed_table_is_the_distinct_ids(spark):
    # Ids made up for the test: repeats, spaces, a leading zero, a byte-order mark.
    feed = changes(spark, [(0, i, i, None, v) for i, v in enumerate(
        ["101", "102", "101", " 101", "0101", "\ufeff101", "", None, "102"])])
    assert sorted(r.key for r in TB.distinct_ids(feed).collect()) == sorted(
        ["101", "102", " 101", "0101", "\ufeff101", ""])


def test_lines_lose_one_carriage_return(spark):
    lines = spark.createDataFrame([("f", 1, "101\r"), ("f", 2, "102\r\r"), ("f", 3, " 103"), ("f", 4, "")],
                                  "file_name string, line_no int, line string")
    assert [r.value for r in TB.lines_to_feed(lines).orderBy("line_no").collect()] == ["101", "102\r", " 103", ""]


def brute_intervals(rows):
    out = []
    for key in {r[3] for r in rows if r[3] is not None}:
        events = sorted({(t, p, s, v is not None) for p, s, t, k, v in rows if k == key})
        live, start = False, None
        for t, _, _, up in events:
            if up and not live:
                live, start = True, t
            elif not up and live:
                live = False
                if t > start:
                    out.append((key, start, t))
        if live:
            out.append((key, start, None))
    return sorted(out, key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))


def test_membership_intervals_match_brute_force(spark):
    # A changelog made up for the test, with equal times, copies and a busy key.
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(5)}"
        rows.append((rnd.randrange(2), i, float(rnd.randrange(0, 2000, 10)), key, key if rnd.random() < 0.6 else None))
    rows.append(rows[10])
    got = [(r.key, seconds(r.valid_from), None if r.valid_to is None else seconds(r.valid_to))
           for r in TB.membership_intervals(changes(spark, rows)).collect()]
    got = sorted(got, key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    assert got == brute_intervals(rows)


def test_as_of_matches_brute_force(spark):
    rnd = random.Random(11)
    log_rows = [(0, i, float(rnd.randrange(0, 1000, 20)), rnd.choice(["a", "b"]), None) for i in range(60)]
    log_rows = [(p, s, t, k, k if rnd.random() < 0.5 else None) for p, s, t, k, _ in log_rows]
    read_rows = [(1, i, float(rnd.randrange(0, 1000, 20)), rnd.choice(["a", "b", None])) for i in range(200)]

    def allowed(key, t):
        before = sorted((ct, p, s, v is not None) for p, s, ct, k, v in log_rows if k == key and ct <= t)
        return bool(before) and before[-1][3]

    expected = sorted(s for _, s, t, k in read_rows if k is not None and allowed(k, t))
    got = TB.allowed_as_of_reading(readings(spark, read_rows), changes(spark, log_rows))
    assert sorted(r.seq for r in got.collect()) == expected
    assert got.filter(F.col("key").isNull()).count() == 0


def test_misspelt_ids_are_found_once_and_put_right(spark):
    # Made-up ids; "a\r" is a sensor whose own key ends in a carriage return.
    lines = spark.createDataFrame([("f", 1, " 101\r"), ("f", 2, "101"), ("f", 3, "\ufeff102"), ("f", 4, "0101"), ("f", 5, " "), ("g", 1, "a")],
                                  "file_name string, line_no int, line string")
    readings = spark.createDataFrame([("101",), ("102",), ("102 ",), ("102 ",), (" ",), (None,), ("a\r",)], "key string")
    found = TB.misspelt_ids(lines, readings)
    assert {(r.file_name, r.line_no, r.sensor_id, r.listed) for r in found.collect()} == {
        ("f", 1, "101", True), ("f", 3, "102 ", False), ("g", 1, "a\r", False)}
    corrected = TB.with_corrected_ids(lines, found)
    assert corrected.filter("line_no = 1").orderBy("file_name").toPandas()["line"].tolist() == ["101\r", "a\r\r"]
    assert corrected.count() == 6 and TB.misspelt_ids(corrected, readings).count() == 0
