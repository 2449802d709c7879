"""Bounded micro-batches, compaction, replays of the quarantine and the newest readings."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from assayer.operators import ordered
from assayer.plans import row_topic, streams
from assayer.sources.topic import TOPIC_RECORD_SCHEMA, read_topic
from assayer.streaming.latest import COLUMNS, read_latest, start_latest
from tests.conftest import assert_same, duck, spark_rows

READING = ["id", "timestamp", "value", "type"]
START = datetime(2024, 3, 4)


def payload(**fields):
    return json.dumps({"id": 1, "timestamp": "2024-03-04 00:00:00", "value": 0.5, "type": "car"} | fields).encode()


def topic(spark, path, values, keys=(b"a",)):
    """An archive of made-up messages in two partitions."""
    rows = [(keys[i % len(keys)], value, "t", i % 2, i // 2, START + timedelta(seconds=i), 0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(path)
    return path


def readings(spark, s):
    return Counter(spark_rows(streams.cleansed_table(spark, s)))


def test_newest_readings_do_not_depend_on_batches(spark, medium, tmp_path):
    source = f"{medium}/reading_records.parquet"
    for name, more, every in (("one", {}, 100), ("many", {"max_records": 1500, "portions": str(tmp_path / "portions")}, 3)):
        path, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        assert read_latest(spark, path).count() == 0
        for _ in range(2):  # the second run finds nothing new
            stream = read_topic(spark, None, "", archive=source, **more)
            start_latest(stream, path, checkpoint, available_now=True, fold_every=every).awaitTermination()
        table = read_latest(spark, path, every)
        assert table.columns == list(COLUMNS)
        assert_same(table, duck(medium), streams.LATEST_READINGS_SQL)


def gaps_by_hand(rows):
    """Gaps of (group, order, number) rows, one row after the other."""
    last, waiting, out = {}, Counter(), set()
    for group, order, number in sorted(rows, key=lambda row: row[:2]):
        if number is None:
            waiting[group] += 1
            continue
        if group in last and number > last[group] + 1:
            out.add((group, order, last[group] + 1, number - 1, waiting[group]))
        last[group], waiting[group] = number, 0
    return out


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_number_gaps_across_buckets(spark, size):
    numbers = [None, 5, 6, None, None, 9, 9, 3, None, 4, 20, None, None, None, None, None, None, 22, 21, 30, None]
    rows = [("a", i, n) for i, n in enumerate(numbers)] + [("b", 7 * i, n) for i, n in enumerate(reversed(numbers))]
    table = spark.createDataFrame(rows + [("c", 1, None)], "g string, o long, n long")
    assert set(spark_rows(ordered.number_gaps(table, ["g"], "o", "n", size))) == gaps_by_hand(rows)


def test_lost_readings(spark, tmp_path):
    ids = [1, 2, 5, " 6 ", "x", 9, 9_999_999_999, None]
    # A retry of the second message, then a restart with a gap.
    values = [payload(id=i) for i in ids] + [payload(id=2), payload(id=0), b"{", payload(id="+4")]
    rows = [(b"a", value, "t", 0, i, START, 0) for i, value in enumerate(values)] + [(None, payload(id=50), "t", 0, 99, START, 0)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "reading_records.parquet"))
    for size in (1, 100_000):
        got = {row[3:] for row in spark_rows(row_topic.lost_readings(spark, str(tmp_path), size))}
        assert got == {(2, 3, 4, 2, 0, 2), (5, 7, 8, 2, 1, 1), (6, 10, 9_999_999_998, 9_999_999_989, 0, 9_999_999_989), (11, 1, 3, 3, 1, 2)}
