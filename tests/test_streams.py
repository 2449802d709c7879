"""Streaming jobs end in the same state as the batch jobs over the same records."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from assayer.operators.envelopes import envelope_validation
from assayer.plans import  row_topic, streams
from assayer.sources.tables import read_table
from tests.conftest import spark_rows

COLS = ["id", "timestamp", "value", "type"]


def same(a, b, cols=COLS):
    return Counter(spark_rows(a, cols)) == Counter(spark_rows(b, cols))


def test_row_stream_equals_batch(spark, medium):
    assert same(streams.cleanse_reading_stream(spark, medium), row_topic.cleansed_rows(spark, medium))


def test_envelope_stream_equals_batch(spark, medium):
    batch = envelope_validation(read_table(spark, medium, "envelope_records")).valid
    assert same(streams.cleanse_envelope_stream(spark, medium), batch)


def test_backfill_twice_equals_batch(spark, odd):
    assert same(streams.backfill_cleansed_table(spark, odd), row_topic.cleansed_rows(spark, odd))


def test_replay_does_not_duplicate(spark, medium):
    assert same(streams.replay_after_failed_write(spark, medium), row_topic.cleansed_rows(spark, medium))


def test_topic_records_read_once(spark, small):
    got = streams.read_topic_records(spark, small)
    want = read_table(spark, small, "reading_records")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert same(got, want, cols)


def test_violation_totals_equal_counts(spark, odd):
    assert same(streams.stream_violation_totals(spark, odd), row_topic.rule_failure_counts(spark, odd),
                ["code", "count"])


def test_batch_log_and_checks(spark, small):
    log = streams.stream_batch_log(spark, small).collect()
    assert len(log) == 1 and log[0].batch_id == 0 and log[0].valid_rows > 0
    res = streams.stream_batch_checks(spark, small)
    n_specs = read_table(spark, small, "check_specs").count()
    assert res.count() == n_specs
    assert {r.status for r in res.collect()} <= {"success", "failure"}


def test_stream_results_match_sql(spark, odd):
    from tests.conftest import assert_same, duck
    con = duck(odd)
    assert_same(streams.cleanse_reading_stream(spark, odd), con, streams.CLEANSED_READINGS_SQL)
    assert_same(streams.cleanse_envelope_stream(spark, odd), con, streams.CLEANSED_ENVELOPE_READINGS_SQL)
    assert_same(streams.running_quality_metrics(spark, odd), con, streams.RUNNING_QUALITY_METRICS_SQL)
    assert_same(streams.read_topic_records(spark, odd), con, streams.TOPIC_RECORDS_SQL)


def test_merge_batch_log_matches_sql(spark, odd):
    from assayer.plans import run_log
    from tests.conftest import assert_same, duck
    assert_same(run_log.merge_batch_log(spark, odd), duck(odd), run_log.MERGE_BATCH_LOG_SQL)


def _record_files(spark, folder, batches):
    # Made-up row messages, one file per micro-batch, written a second apart
    # so the stream takes them in order.
    import time
    for i, payloads in enumerate(batches):
        time.sleep(1.1)
        rows = [(bytearray(p.encode()), 0, i * 100 + j) for j, p in enumerate(payloads)]
        spark.createDataFrame(rows, "value binary, partition int, offset bigint").select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
            "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")) \
            .coalesce(1).write.mode("append").parquet(folder)


def test_watermark_drops_late_readings(spark):
    from assayer.operators.readings import row_validation
    from assayer.sources.topic import read_topic
    from assayer.streaming.state import windowed_counts
    root = tempfile.mkdtemp(prefix="late-")
    msg = '{{"id":{i},"timestamp":"{t}","value":0.5,"type":"car"}}'
    _record_files(spark, os.path.join(root, "topic"), [
        [msg.format(i=1, t="2024-03-04 10:00:10"), msg.format(i=2, t="2024-03-04 10:00:20")],
        [msg.format(i=3, t="2024-03-04 10:30:00"), msg.format(i=4, t="2024-03-04 09:00:00")],
        [msg.format(i=5, t="2024-03-04 08:00:00"), msg.format(i=6, t="2024-03-04 11:00:00")],
    ])
    stream = read_topic(spark, None, "t", archive=os.path.join(root, "topic"), max_files_per_trigger=1)
    counts = windowed_counts(row_validation(stream).valid.select("id", "timestamp", "value", "type"))
    q = (counts.writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(str(r.window_start), r.readings) for r in spark.read.parquet(os.path.join(root, "out")).collect()}
    # The 08:00 reading arrives after a batch that moved the watermark to
    # 09:50:20 and is dropped.  The 09:00 reading came one batch earlier,
    # when no watermark was in force yet for late rows, so it counts in a
    # window emitted at once.  11:00 stays open behind the final watermark.
    assert got == {("2024-03-04 10:00:00", 2), ("2024-03-04 10:30:00", 1), ("2024-03-04 09:00:00", 1)}


def test_check_status_by_batch_rolls_up_each_batch(spark, small):
    rows = streams.check_status_by_batch(spark, small).collect()
    suites = [r for r in rows if r.check_name is None]
    assert len(suites) == len({(r.stream_id, r.batch_id) for r in rows}) == 1
    checks = [r for r in rows if r.check_name is not None]
    assert suites[0].constraints == sum(r.constraints for r in checks)
    assert suites[0].failed == sum(r.failed for r in checks)
    assert {r.status for r in rows} <= {"success", "warning", "error"}


def test_violation_totals_across_batches(spark, small):
    from assayer.operators.readings import reading_outcomes
    from assayer.plans.row_topic import CODE_NAMES, code_count_aggs
    from assayer.sources.topic import read_topic
    from assayer.streaming.state import start_running_totals
    root = tempfile.mkdtemp(prefix="totals-")
    read_table(spark, small, "reading_records").repartitionByRange(3, "partition", "offset") \
        .write.parquet(os.path.join(root, "topic"))
    stream = read_topic(spark, None, "t", archive=os.path.join(root, "topic"), max_files_per_trigger=1)
    q = start_running_totals(reading_outcomes(stream), list(CODE_NAMES), code_count_aggs(), os.path.join(root, "out"),
                             os.path.join(root, "ck"), available_now=True)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    got = spark.read.parquet(os.path.join(root, "out"))
    assert same(got, row_topic.rule_failure_counts(spark, small), ["code", "count"])
