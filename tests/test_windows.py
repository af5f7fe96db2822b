"""Window assignment, no-grace lateness and revisions against hand-worked and brute-force results."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from voltline.operators import windows as W

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
READING = "part_id int, seq long, ts timestamp, key string, id string, temperature double, voltage double"


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (part_id, seq, seconds, key, temperature)."""
    return spark.createDataFrame([(p, s, at(t), k, k, temp, 3.5) for p, s, t, k, temp in rows], READING)


def test_window_edges(spark):
    df = readings(spark, [(0, 0, 600, "a", 1.0), (0, 1, 30, "b", 1.0)])
    got = sorted((r.key, r.window_start_ms // 1000, r.window_end_ms // 1000)
                 for r in W.assign_windows(df).collect())
    assert got == [("a", s, s + 300) for s in (360, 420, 480, 540, 600)] + [("b", 0, 300)]


def test_hourly_windows_take_parameters(spark):
    df = readings(spark, [(0, 0, 7200 + 10, "a", 1.0)])
    starts = sorted(r.window_start_ms // 1000 for r in W.assign_windows(df, 3600, 900).collect())
    assert starts == [7200 - 2700, 7200 - 1800, 7200 - 900, 7200]


def test_partial_lateness(spark):
    # One partition: a at 600 s, b at 780 s, then a late a at 610 s.
    df = readings(spark, [(0, 0, 600, "a", 10.0), (0, 1, 780, "b", 30.0), (0, 2, 610, "a", 20.0)])
    got = {(r.key, r.window_start_ms // 1000): r.average for r in W.no_grace_average(df).collect()}
    assert {s: got[("a", s)] for s in (360, 420, 480, 540, 600)} == {360: 10, 420: 10, 480: 10, 540: 15, 600: 15}
    assert {s: got[("b", s)] for s in (540, 600, 660, 720, 780)} == {s: 30 for s in (540, 600, 660, 720, 780)}
    dropped = sorted(r.window_start_ms // 1000 for r in W.late_pairs(df).collect())
    assert dropped == [360, 420, 480]


def test_other_partition_drops_nothing(spark):
    df = readings(spark, [(0, 0, 600, "a", 10.0), (1, 0, 780, "b", 30.0), (0, 1, 610, "a", 20.0)])
    assert W.late_pairs(df).count() == 0


def test_copies_count_once(spark):
    rows = [(0, 0, 600, "a", 10.0), (0, 0, 600, "a", 10.0), (0, 1, 601, "a", 20.0)]
    got = {r.window_start_ms // 1000: r.average for r in W.no_grace_average(readings(spark, rows)).collect()}
    assert got[600] == 15.0


def brute_force(rows):
    """Per record in (part_id, seq) order: stream time, counted windows and running averages."""
    rows = sorted(set(rows))
    stream = {}
    timed = []
    for p, s, t, k, temp in sorted(rows, key=lambda r: (r[0], r[1])):
        stream[p] = max(stream.get(p, t), t)
        timed.append((p, s, t, k, temp, stream[p]))
    sums = defaultdict(lambda: [0.0, 0])
    revisions, drops = {}, set()
    for p, s, t, k, temp, st in timed:
        last = int(t // 60) * 60
        for start in range(last - 240, last + 1, 60):
            if start < 0:
                continue
            if start + 300 > st:
                acc = sums[(k, start)]
                acc[0] += temp
                acc[1] += 1
                revisions[(p, s, start)] = acc[0] / acc[1]
            else:
                drops.add((p, s, start))
    finals = {key: acc[0] / acc[1] for key, acc in sums.items()}
    return revisions, drops, finals


def random_rows(seed, n=400):
    # Readings made up for the test: three partitions, a busy key, jittered and late times.
    rnd = random.Random(seed)
    rows, next_seq = [], defaultdict(int)
    for _ in range(n):
        p = rnd.randrange(3)
        k = "hot" if rnd.random() < 0.4 else f"s{rnd.randrange(6)}"
        base = 300 + next_seq[p] * 7
        t = base - (rnd.choice([0, 0, 0, 30, 200, 700]) if rnd.random() < 0.3 else 0) + rnd.random()
        rows.append((p, next_seq[p], round(max(t, 0.0), 3), k, float(rnd.randrange(-50, 90))))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a copy of the record
        next_seq[p] += 1 + (rnd.random() < 0.1)
    return rows


def test_no_grace_matches_brute_force_across_buckets(spark):
    for seed in (1, 2):
        rows = random_rows(seed)
        revisions, drops, finals = brute_force(rows)
        df = readings(spark, rows)
        got_final = {(r.key, r.window_start_ms // 1000): r.average
                     for r in W.no_grace_average(df, offsets_per_bucket=8).collect()}
        assert got_final.keys() == finals.keys()
        assert all(abs(got_final[k] - v) < 1e-9 for k, v in finals.items())
        got_rev = {(r.part_id, r.seq, r.window_start_ms // 1000): r.average
                   for r in W.average_revisions(df, offsets_per_bucket=8).collect()}
        assert got_rev.keys() == revisions.keys()
        assert all(abs(got_rev[k] - v) < 1e-9 for k, v in revisions.items())
        got_drops = {(r.part_id, r.seq, r.window_start_ms // 1000)
                     for r in W.late_pairs(df, offsets_per_bucket=8).collect()}
        assert got_drops == drops


def test_averages_go_on_from_saved_sums(spark):
    rows = sorted(set(random_rows(4)))
    timed = W.with_stream_time(readings(spark, rows).select("part_id", "seq", "ts", "key", "temperature"), 8)
    whole = W.running_averages(timed, 8, offsets_per_bucket=8)
    # Partition 0 comes before the others in the order of arrival, so its sums are what the rest starts from.
    saved = (whole.filter("part_id = 0").groupBy("key", "window_start_ms")
             .agg(F.sum("temperature").alias("sum"), F.count("*").alias("count")))
    rest = W.running_averages(timed.filter("part_id > 0"), 8, saved, offsets_per_bucket=8)
    record = ["part_id", "seq", "window_start_ms", F.round("average", 9)]
    expected = whole.filter("part_id > 0").select(*record)
    assert rest.count() == expected.count() > 0
    assert rest.select(*record).exceptAll(expected).isEmpty()


def test_counted_and_dropped_make_up_the_assignments(spark):
    df = readings(spark, random_rows(3))
    pairs = W.counted_and_late(df, offsets_per_bucket=16)
    assigned = W.assign_windows(df.dropDuplicates(["part_id", "seq"]))
    assert pairs.count() == assigned.count()
    assert pairs.filter(~F.col("counted")).count() == W.late_pairs(df, offsets_per_bucket=16).count()


def test_sum_count_accumulator(spark):
    df = readings(spark, [(0, 0, 600, "a", 10.0), (0, 1, 601, "a", float("nan"))]).dropDuplicates(["part_id", "seq"])
    acc = {r.window_start_ms // 1000: (r.temperature_sum, r.reading_count)
           for r in W.window_sum_count(W.assign_windows(df)).collect()}
    total, count = acc[600]
    assert count == 2 and total != total  # NaN makes the sum NaN
