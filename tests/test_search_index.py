"""Overlapping polls of a search index, with empty buckets and missing levels."""

import datetime as dt
import json

from ecoledger import jobs

HOUR = 1704067200000  # 2024-01-01 00:00 UTC in milliseconds


def buckets(level, found):
    return {level: {"buckets": found}}


def hour(number, count, value):
    figures = {name: {"value": value} for name in ("min_value", "max_value", "mean_value")} if count else {}
    return {"key": str(HOUR + number * 3600000), "doc_count": count, **figures}


def answer(devices):
    inner = [{"key": name, **(buckets("channel", [{"key": "flow", **buckets("hour", hours)}]) if hours is not None else {})}
             for name, hours in devices.items()]
    return json.dumps(buckets("building", [{"key": "B0"}, {"key": "B1", **buckets("device_id", inner)}]))


def test_every_hour_is_kept_once_with_its_latest_figures(spark, tmp_path):
    polls = [(dt.datetime(2024, 1, 2), answer({"m1": [hour(0, 4, 1.0), hour(1, 0, None), hour(24, 1, 9.0)], "m2": None})),
             (dt.datetime(2024, 1, 3), answer({"m1": [hour(24, 6, 2.0)], "m3": [hour(25, 1, 5.0)]})),
             (dt.datetime(2024, 1, 4), "not an answer")]
    expected = {("m1", 0): (4, 1.0), ("m1", 24): (6, 2.0), ("m3", 25): (1, 5.0)}

    def take(chosen, out):
        rows = jobs.poll_sensor_index(spark, spark.createDataFrame(chosen, "until timestamp, payload string"), out).collect()
        return {(r.device_id, int((r.hour_start - dt.datetime(2024, 1, 1)).total_seconds() / 3600)): (r.readings, r.mean_value)
                for r in rows}
    assert take(polls, str(tmp_path / "at-once")) == expected
    out = str(tmp_path / "in-turn")
    for upto in (0, 1, 2, 2, 3):
        found = take(polls[:upto], out)
    assert found == expected
    assert take(polls[:1], out) == expected


def test_answers_are_read_once_and_the_time_moves_on_past_unreadable_ones(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)
    out = str(tmp_path / "index")

    def take(*polls):
        counted = spark.sparkContext.parallelize(polls, 2).map(lambda poll: read.add(1) or poll)
        rows = jobs.poll_sensor_index(spark, spark.createDataFrame(counted, "until timestamp, payload string"), out).collect()
        return sorted((r.device_id, r.mean_value) for r in rows)

    first = answer({"m1": [hour(0, 4, 1.0)]})
    assert take((dt.datetime(2024, 1, 2), first), (None, answer({"m2": [hour(0, 1, 3.0)]}))) == [("m1", 1.0), ("m2", 3.0)]
    assert read.value == 2
    assert take((dt.datetime(2024, 1, 4), "not an answer"), (dt.datetime(2024, 1, 3), None)) == [("m1", 1.0), ("m2", 3.0)]
    assert read.value == 4
    # Earlier than the unreadable answer, so it counts as taken.
    assert take((dt.datetime(2024, 1, 3), answer({"m1": [hour(0, 4, 8.0)]}))) == [("m1", 1.0), ("m2", 3.0)]


def test_answers_without_a_time_alone_store_nothing(spark, tmp_path):
    polls = spark.createDataFrame([(None, answer({"m1": [hour(0, 4, 1.0)]}))], "until timestamp, payload string")
    assert jobs.poll_sensor_index(spark, polls, str(tmp_path / "index")).collect() == []
