"""Sources and publishing: Kafka column mapping, form submissions, repeated id files."""

from __future__ import annotations

import datetime as dt

from voltline.functions.codec import decode_readings, good_readings
from voltline.operators import tables as TB
from voltline.sources.topics import from_kafka

T0 = dt.datetime(2026, 4, 7, tzinfo=dt.timezone.utc)


def test_kafka_columns_map_onto_the_topic_shape(spark):
    kafka = spark.createDataFrame(
        [(b"1111", b'{"id":"1111","temperature":20.1,"voltage":2.6}', "t", 3, 42, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = from_kafka(kafka).first()
    assert (row.part_id, row.seq, row.key) == (3, 42, "1111")
    assert good_readings(decode_readings(from_kafka(kafka))).first().voltage == 2.6


def test_loading_the_same_files_twice_changes_nothing(spark):
    lines = spark.createDataFrame([("a.txt", 1, "101"), ("a.txt", 2, "102\r"), ("a.txt", 3, "101")],
                                  "file_name string, line_no int, line string")
    once = TB.distinct_ids(TB.lines_to_feed(lines))
    twice = TB.distinct_ids(TB.lines_to_feed(lines).unionByName(TB.lines_to_feed(lines)))
    assert sorted(r.key for r in once.collect()) == sorted(r.key for r in twice.collect()) == ["101", "102"]
    readings = spark.createDataFrame([("101", 1), ("101", 2), ("103", 3)], "key string, seq long")
    assert readings.join(twice, "key", "left_semi").count() == 2
