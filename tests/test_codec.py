"""Payload decoding, encoding and text rendering on small hand-made records."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltline.functions import codec as C
from voltline.schemas import TOPIC

T0 = dt.datetime(2026, 4, 7, tzinfo=dt.timezone.utc)


def topic_rows(spark, values, keys=None):
    keys = keys or ["k"] * len(values)
    rows = [(0, i, T0, k, v) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, TOPIC)


def decode(spark, values):
    out = C.decode_readings(topic_rows(spark, values)).orderBy("seq").collect()
    return [(r.reason, r.id, r.temperature, r.voltage) for r in out]


def test_good_payloads_and_defaults(spark):
    # Payloads made up for the test, one per decoding rule.
    rows = decode(spark, [
        '{"id":"a","temperature":1,"voltage":3.0}',
        '{"id":"#a","temperature":1,"voltage":2.99}',
        '{"id":"a#","temperature":1,"voltage":4,"extra":1}',
        '{"id":"a"}',
        '{"id":"a","voltage":null}',
        '{"id":"a","voltage":"2.6"}',
        '{"id":"","voltage":4}',
        '{ "voltage": 2.5, "id": "\\u0031x", "temperature": 30e0 }',
        '{"id":123,"temperature":"-127.0","voltage":"Infinity"}',
    ])
    assert rows[0] == (None, "a", 1.0, 3.0)
    assert rows[1] == (None, "#a", 1.0, 2.99)
    assert rows[2] == (None, "a#", 1.0, 4.0)
    assert rows[3] == (None, "a", 0.0, 0.0)
    assert rows[4] == (None, "a", 0.0, 0.0)
    assert rows[5] == (None, "a", 0.0, 2.6)
    assert rows[6] == (None, "", 0.0, 4.0)
    assert rows[7] == (None, "1x", 30.0, 2.5)
    assert rows[8] == (None, "123", -127.0, math.inf)


def test_nan_voltage_is_good_but_never_low(spark):
    reason, _, _, voltage = decode(spark, ['{"id":"a","voltage":"NaN"}'])[0]
    assert reason is None and math.isnan(voltage)
    df = C.decode_readings(topic_rows(spark, ['{"id":"a","voltage":"NaN"}']))
    assert df.filter(F.col("voltage") < 3.0).count() == 0


def test_bad_records_and_their_reasons(spark):
    rows = decode(spark, [
        None, "{bad", "[1,2]", '"abc"', "null",
        '{"voltage":1}', '{"id":null,"voltage":1}', '{"id":{"x":1}}',
        '{"id":"a","voltage":"x"}', '{"id":"a","voltage":"3,41"}', '{"id":"a","voltage":""}',
        '{"id":"a","temperature":"2.6V"}', '{"id":"a","temperature":true}', '{"id":"a","temperature":"--"}',
    ])
    reasons = [r[0] for r in rows]
    assert reasons == ["null_value", "malformed_json", "malformed_json", "malformed_json", "malformed_json",
                       "missing_id", "missing_id", "missing_id",
                       "bad_number", "bad_number", "bad_number", "bad_number", "bad_number", "bad_number"]


def test_reading_text_like_the_sensor_class(spark):
    df = spark.createDataFrame([("1111", 20.1, 2.6), ("x", 1e7, float("nan")), ("y", -127.0, 3.0),
                                ("z", 0.0001, 85.0)], "id string, t double, v double")
    lines = [r[0] for r in df.select(C.format_reading(F.col("id"), F.col("t"), F.col("v"))).collect()]
    assert lines == ["SensorData{id='1111', temperature=20.1, voltage=2.6}",
                     "SensorData{id='x', temperature=1.0E7, voltage=NaN}",
                     "SensorData{id='y', temperature=-127.0, voltage=3.0}",
                     "SensorData{id='z', temperature=1.0E-4, voltage=85.0}"]


def test_average_text_rounds_half_up_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0.125, 600_000, 900_000), (2.675, 36_000_000, 36_300_000),
                                    (20.1, -1000, 299_000)], "a double, s long, e long")
        text = [r[0] for r in df.select(C.format_average(F.col("a"), F.col("s"), F.col("e"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == ["0.13 for 00:10:00-00:15:00", "2.68 for 10:00:00-10:05:00", "20.10 for 23:59:59-00:04:59"]


def test_encoded_readings_decode_back_exactly(spark):
    # Ids made up for the test: quotes, backslash, control and non-ASCII characters.
    rows = [("1111", 20.1, 2.6), ('q"uo\\te', 1e7, float("nan")), ("é\n\t", -0.0, 3.0), (" 7 ", 1e-5, -127.0)]
    df = spark.createDataFrame(rows, "id string, temperature double, voltage double")
    encoded = df.select(F.col("id").alias("key"),
                        C.encode_reading(F.col("id"), F.col("temperature"), F.col("voltage")).alias("value"))
    first = encoded.first().value
    assert first == '{"id":"1111","temperature":20.1,"voltage":2.6}'
    topic = encoded.select(F.lit(0).alias("part_id"), F.monotonically_increasing_id().alias("seq"),
                           F.lit(T0).alias("ts"), "key", "value")
    back = C.good_readings(C.decode_readings(topic)).select("id", "temperature", "voltage").collect()
    assert len(back) == len(rows)
    for (i, t, v), r in zip(sorted(rows, key=lambda x: x[0]), sorted(back, key=lambda x: x.id)):
        assert r.id == i and r.temperature == t
        assert (math.isnan(v) and math.isnan(r.voltage)) or r.voltage == v


def test_null_id_encodes_as_json_null(spark):
    df = spark.createDataFrame([(None, 1.5, 2.0)], "id string, temperature double, voltage double")
    value = df.select(C.encode_reading(F.col("id"), F.col("temperature"), F.col("voltage"))).first()[0]
    assert value == '{"id":null,"temperature":1.5,"voltage":2.0}'


def test_average_records(spark):
    values = ['{"average":18.5,"start":1775541840000,"end":1775542140000}',
              '{"start":60000,"end":360000,"average":2}',
              '{"average":"18.5","start":0,"end":300000}',
              '{"average":1.0,"start":"0","end":300000}',
              '{"average":1.0,"start":0}', '{"average":21.1,"start":177554', None]
    out = C.decode_averages(topic_rows(spark, values)).orderBy("seq").collect()
    assert [r.good for r in out] == [True, True, False, False, False, False, False]
    assert (out[0].average, out[0].window_start_ms, out[0].window_end_ms) == (18.5, 1775541840000, 1775542140000)
    assert (out[1].average, out[1].window_start_ms) == (2.0, 60000)
    written = ['"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"', '"nan"', "-0.5e1"]
    found = C.decode_averages(topic_rows(spark, [f'{{"average":{a},"start":0,"end":300000}}' for a in written])).orderBy("seq").collect()
    assert math.isnan(found[0].average)
    assert [r.average for r in found[1:]] == [math.inf, -math.inf, None, None, -5.0]
    starts = ["1775520600000", "1775520600000.0", "1.7755206E12", "1775520600000.5", '"1775520600000"', "1e300"]
    found = C.decode_averages(topic_rows(spark, [f'{{"average":1,"start":{t},"end":1}}' for t in starts])).orderBy("seq").collect()
    assert [r.window_start_ms if r.good else None for r in found] == [1775520600000] * 3 + [None] * 3


def test_broken_json_in_braces_is_malformed(spark):
    values = ['{"id":x}', '{"id":"a","temperature":3.4.5}', '{"voltage":1}', '{}', '{"id":"}"}', '{"id":"a"}}']
    found = C.decode_readings(topic_rows(spark, values)).orderBy("seq").collect()
    assert [r.reason for r in found] == [C.MALFORMED_JSON, C.MALFORMED_JSON, C.MISSING_ID, C.MISSING_ID, None, C.MALFORMED_JSON]


def test_text_around_or_after_the_object_is_malformed(spark):
    # Made-up payloads, deliberately malformed.
    cases = {'{"id":"1","voltage":2.5} trailing': "malformed_json", '{"id":"1"} {"id":"2"}': "malformed_json",
             '{"id":"1"},{"id":"2"}': "malformed_json", "{'id':'1'}": "malformed_json", '{"id":"1","voltage":NaN}': "malformed_json",
             "": "malformed_json", '{"id":"1","voltage":"3.4\\n"}': "bad_number", '{"id":"1","voltage":"NaN"}': None}
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(cases)], "part_id int, seq long, value string")
    assert {r.value: r.reason for r in C.decode_readings(rows).collect()} == cases
    average = '{"average":1.5,"start":0,"end":300000}'
    rows = spark.createDataFrame([(average,), (average + " x",), (average + "," + average,)], "value string")
    assert [r.good for r in C.decode_averages(rows).collect()] == [True, False, False]


def test_each_number_is_converted_once(spark):
    rows = C.good_readings(C.decode_readings(topic_rows(spark, ['{"id":"a","temperature":"1.5","voltage":3}'])))
    warm = rows.filter((F.col("temperature") > 1) & (F.col("temperature") < 2))
    plan = warm._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("NaN|Infinity") == 2
    assert [(r.temperature, r.voltage) for r in warm.collect()] == [(1.5, 3.0)]
