"""Messages that are not one JSON object, numbers in odd forms, and repeated topic writes."""

from __future__ import annotations

import pytest

from assayer.functions.messages import to_number
from assayer.operators.envelopes import parse_envelopes
from assayer.operators.readings import cleansed_readings, parse_row_messages, parse_rows_typed
from assayer.sources.topic import read_topic_batch, write_topic

GOOD = '{"id":1,"timestamp":"2024-03-04 00:00:00","value":0.5,"type":"car"}'
ENVELOPE = '{"id":[1],"timestamp":[1709510430.5],"value":[0.5],"type":["car"]}'


def _records(spark, texts):
    rows = [(None, text.encode(), "t", 0, i, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


@pytest.mark.parametrize(("good", "parse"), [(GOOD, parse_row_messages), (ENVELOPE, parse_envelopes)])
def test_only_one_strict_object_is_a_message(spark, good, parse):
    # Deliberately corrupted copies of a good message.
    bad = [good + " trailing", good + '{"id":2}', good + "]", good + "}", good + ",", good.replace('"', "'"),
           good.replace("0.5", "NaN"), "[" + good + "]", "null", "5", "", good + ',"x":1', f"{good},{good}",
           f'{good},"message":{good}', good + ',"complete":true} junk', good + ',{"_mark":"1"}]} junk', good + '],"messages":[' + good]
    parsed = parse(_records(spark, [good, f" {good} ", *bad])).orderBy("offset").collect()
    assert [row.malformed for row in parsed] == [False, False] + [True] * len(bad)


def test_typed_parse_reads_quoted_nan_only(spark):
    texts = [GOOD, GOOD.replace("0.5", '"NaN"'), GOOD.replace("0.5", '"-Infinity"'), GOOD.replace("0.5", "NaN"),
             GOOD.replace('"car"', '"NaN"'), GOOD.replace('"car"}', '"car","x":NaN}'), GOOD.replace("0.5", '"0.5"')]
    rows = parse_rows_typed(_records(spark, texts)).orderBy("offset").collect()
    assert [row.corrupt for row in rows] == [False, False, False, True, False, True, True]
    assert rows[1].value != rows[1].value and rows[2].value == float("-inf") and rows[4].value == 0.5


def test_numbers_in_other_forms_are_null(spark):
    texts = ["0.5", " -1e3 ", ".5", "5.", "NaN", "0.5d", "1f", "0x1p3", "1709510430d", "x", ""]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    got = [row[0] for row in rows.orderBy("i").select(to_number(rows.text)).collect()]
    assert got[:4] == [0.5, -1000.0, 0.5, 5.0]
    assert got[4] != got[4]
    assert got[5:] == [None] * 6


def test_odd_values_and_year_zero(spark):
    texts = [GOOD.replace("0.5", '"0.5d"'), GOOD.replace("2024", "0000"), GOOD.replace("2024", "0001")]
    got = {row.offset: row.value for row in cleansed_readings(_records(spark, texts)).collect()}
    assert got == {0: None, 2: 0.5}


def test_second_write_continues_the_offsets(spark, tmp_path):
    messages = spark.createDataFrame([(b"a", b"1"), (b"b", b"2")], "key binary, value binary")
    archive = str(tmp_path / "topic")
    for _ in range(2):
        assert write_topic(messages, None, archive=archive).count() == 2
    stored = read_topic_batch(spark, None, "", archive=archive)
    assert stored.count() == stored.select("partition", "offset").distinct().count() == 4
