"""Topic options, the folder-backed topic and catalog-safe appends."""

import os
import tempfile

import pytest

from assayer.sources.tables import append_table, read_table
from assayer.sources.topic import (TOPIC_RECORD_SCHEMA, kafka_sink_options, kafka_source_options,
                                   read_topic, read_topic_batch, write_topic)


def test_kafka_source_options_start_at_earliest():
    opts = kafka_source_options("kafka:9092", "data-stream", minPartitions=6)
    assert opts == {"kafka.bootstrap.servers": "kafka:9092", "subscribe": "data-stream",
                    "startingOffsets": "earliest", "minPartitions": "6"}


def test_kafka_options_require_servers_and_topic():
    with pytest.raises(ValueError):
        kafka_source_options("", "t")
    with pytest.raises(ValueError):
        kafka_source_options("kafka:9092", "")
    with pytest.raises(ValueError):
        kafka_sink_options("", "t")


def test_kafka_sink_options_linger():
    assert kafka_sink_options("b:1", "t") == {"kafka.bootstrap.servers": "b:1", "topic": "t",
                                              "kafka.linger.ms": "100"}


def test_folder_topic_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="topic-"), "archive")
    msgs = spark.createDataFrame([(None, b"a"), (b"k", b"b"), (b"k", b"c")], "key binary, value binary")
    sent = write_topic(msgs, None, "t", archive=folder, partitions=3)
    assert sent.columns == ["key", "value", "topic"]
    back = read_topic_batch(spark, None, "t", archive=folder)
    assert back.schema == TOPIC_RECORD_SCHEMA
    rows = back.collect()
    assert sorted(bytes(r.value) for r in rows) == [b"a", b"b", b"c"]
    keyed = {r.partition for r in rows if r.key is not None}
    assert len(keyed) == 1
    per_part = {}
    for r in rows:
        per_part.setdefault(r.partition, []).append(r.offset)
    assert all(len(set(v)) == len(v) for v in per_part.values())


def test_stream_of_one_file(spark, small):
    stream = read_topic(spark, None, "readings.rows",
                        archive=os.path.join(small, "reading_records.parquet"))
    assert stream.isStreaming and stream.schema == TOPIC_RECORD_SCHEMA


def test_append_after_catalog_loss_keeps_rows(spark, odd):
    rows = read_table(spark, odd, "landed_readings")
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    append_table(rows.limit(10), "kept_rows", path)
    spark.sql("DROP TABLE kept_rows")
    append_table(rows.limit(3), "kept_rows", path)
    assert spark.table("kept_rows").count() == 13
    spark.sql("DROP TABLE kept_rows")


def test_flatten_struct_parses_once(spark):
    from pyspark.sql import functions as F
    from assayer.functions.messages import flatten_struct, parse_json
    df = spark.createDataFrame([('{"id":"1","type":"car"}',)], "p string")
    parsed = df.select(parse_json(F.col("p"), "id string, type string", raw=True).alias("m"))
    flat = flatten_struct(parsed, "m").filter("id = '1' AND type = 'car'")
    assert flat.count() == 1
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
