"""Streaming jobs over the topics, each run to the end of its input.

Each job streams a topic (a folder or file of topic records standing in for
the broker), runs until everything available is read, and returns what
its output tables hold afterwards.  Job state, checkpoints and tables go to
a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.messages import READING_FIELDS
from assayer.operators import checks
from assayer.operators.landed import READING_COLUMNS
from assayer.operators.readings import reading_outcomes, row_validation
from assayer.functions.synthetic import DEFAULT_BATCH_SIZE
from assayer.plans.producer import GENERATED_READINGS_SQL, batch_schedule, produce_envelopes, spread_schedule
from assayer.plans.row_topic import CODE_NAMES, code_count_aggs
from assayer.session import scratch_path
from assayer.sources.tables import current_table, read_table
from assayer.sources.topic import FILE_RECORDS, read_topic, stream_path, write_topic
from assayer.streaming import replay
from assayer.streaming.compaction import compact
from assayer.streaming.latest import read_latest, start_latest
from assayer.streaming.pipeline import backfill, run_until, start_cleanse
from assayer.streaming.settings import CleanseSettings
from assayer.streaming.state import (read_running_metrics, start_running_metrics,
                                     start_running_totals, windowed_counts)

def _cleansed_sql() -> str:
    from assayer.plans.row_topic import CLEANSED_SQL
    return f"SELECT id, timestamp, value, type FROM ({CLEANSED_SQL})"


def _envelope_cleansed_sql() -> str:
    from assayer.plans.envelope_topic import ENVELOPE_POSITIONS_SQL
    return f"""
SELECT TRY_CAST(regexp_replace(id_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS id, ts AS timestamp,
       TRY_CAST(value_text AS DOUBLE) AS value, type_text AS type
FROM ({ENVELOPE_POSITIONS_SQL}) WHERE len(violations) = 0
"""


def _latest_sql() -> str:
    from assayer.plans.row_topic import CLEANSED_SQL
    return f"""
SELECT * EXCLUDE nth FROM (
  SELECT r.key, c.timestamp AS event_time, r.timestamp AS broker_time, c.id, c.value, c.type,
    row_number() OVER (PARTITION BY r.key ORDER BY c.timestamp DESC, r.timestamp DESC, r.topic DESC,
                       r.partition DESC, r."offset" DESC) AS nth
  FROM ({CLEANSED_SQL}) c JOIN reading_records r USING (partition, "offset") WHERE r.key IS NOT NULL)
WHERE nth = 1
"""


def _running_metrics_sql() -> str:
    from assayer.plans.landed import LANDED, metrics_sql
    return f"SELECT constraint_id, n, value FROM ({metrics_sql(LANDED)})"


# What the streaming jobs end with, in SQL over the stored topics.
CLEANSED_READINGS_SQL = _cleansed_sql()
CLEANSED_ENVELOPE_READINGS_SQL = _envelope_cleansed_sql()
LATEST_READINGS_SQL = _latest_sql()
PRODUCED_BATCHES_SQL = f"""
SELECT id // {DEFAULT_BATCH_SIZE} AS batch_id, min(timestamp) AS batch_time, count(*) AS readings,
  count(DISTINCT id) AS distinct_ids, min(id) AS first_id, max(id) AS last_id, avg(value) AS mean_value
FROM ({GENERATED_READINGS_SQL}) WHERE id <= 2147483647 GROUP BY 1
"""
TOPIC_RECORDS_SQL = "SELECT * FROM reading_records"
RUNNING_QUALITY_METRICS_SQL = _running_metrics_sql()

ROW_TOPIC_NAME = "readings.rows"
ENVELOPE_TOPIC_NAME = "readings.batches"


def cleanse_settings(spark: SparkSession, archive: str, name: str, layout: str = "row",
                     topic: str = ROW_TOPIC_NAME, constraints=(),
                     **more) -> CleanseSettings:
    """Settings for a cleanse job over a topic archive, writing under a fresh folder."""
    root = scratch_path(spark, name)
    suffix = root.rsplit("-", 1)[-1]
    return CleanseSettings(
        servers=None, topic=topic, output_path=f"{root}/tables",
        checkpoint_path=f"{root}/checkpoint", table=f"{name}_{suffix}", archive=archive,
        layout=layout, constraints=tuple(constraints), **more)


def _archive(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def _run(spark: SparkSession, s: CleanseSettings, **hooks) -> None:
    start_cleanse(spark, s, available_now=True, **hooks).awaitTermination()


def _in_batches(spark: SparkSession, folder: str, name: str, batches: int, **more) -> CleanseSettings:
    """Settings for a cleanse job that takes the row topic in so many micro-batches."""
    path = _archive(folder, "reading_records")
    size = -(-spark.read.parquet(path).count() // batches) or 1
    return cleanse_settings(spark, path, name, max_records=size, **more)


def cleansed_table(spark: SparkSession, s: CleanseSettings) -> DataFrame:
    return current_table(spark, s.tables["cleansed"]).select(*READING_FIELDS)


def cleanse_reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The main job on the row topic; returns the cleansed table at the end."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "cleansed_rows")
    _run(spark, s)
    return cleansed_table(spark, s)


def cleanse_envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The main job on the envelope topic; returns the cleansed table at the end."""
    s = cleanse_settings(spark, _archive(folder, "envelope_records"), "cleansed_envelopes",
                         layout="envelope", topic=ENVELOPE_TOPIC_NAME)
    _run(spark, s)
    return cleansed_table(spark, s)


def backfill_cleansed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleansed table from the whole row topic in one batch run (run twice)."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "backfill")
    backfill(spark, s)
    backfill(spark, s)
    return cleansed_table(spark, s)


class InjectedFailure(RuntimeError):
    """Raised once to simulate a job failing at a given point of a micro-batch."""


def _run_until_failure(spark: SparkSession, s: CleanseSettings, hook: str, batch: int = 0) -> None:
    """Run the job, and let it fail once at a hook of the given micro-batch."""
    failed = []

    def fail(batch_id: int) -> None:
        if batch_id == batch:
            failed.append(batch_id)
            raise InjectedFailure(f"failure injected into batch {batch_id}")

    try:
        _run(spark, s, **{hook: fail})
    except StreamingQueryException:
        # The stream stops with the injected failure; anything else is real.
        if not failed:
            raise


def replay_after_failed_write(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the first micro-batch after its cleansed rows are written, restart, run to the end."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "replayed")
    _run_until_failure(spark, s, "after_write")
    _run(spark, s)
    return cleansed_table(spark, s)


def resume_cleanse_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the stream after a micro-batch, lose the catalog, and resume from the checkpoint."""
    s = _in_batches(spark, folder, "resumed", 4)
    # With a long trigger interval the stop falls between two micro-batches.
    run_until(start_cleanse(spark, replace(s, trigger_s=600)), batches=1)
    for name in s.tables.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    _run(spark, s)
    return cleansed_table(spark, s)


def catch_up_backlog(spark: SparkSession, folder: str, max_records: int = 10_000) -> DataFrame:
    """Work off the row topic in micro-batches of bounded size; returns the ledger of offsets taken."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "backlog", max_records=max_records, ledger=True)
    _run(spark, s)
    return spark.table(s.tables["ledger"]).select(
        "batch_id", "topic", "partition", "first_offset", "last_offset", "records", "malformed", "valid", "invalid")


def compact_cleansed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the files of finished batches while the job is down, then let it repeat its last batch."""
    s = _in_batches(spark, folder, "compacted", 4)
    s = replace(s, parse_partitions=max(4, s.max_records // FILE_RECORDS))
    _run_until_failure(spark, s, "after_log", batch=2)
    compact(spark, s)
    _run(spark, s)
    compact(spark, s)
    return cleansed_table(spark, s)


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the row topic, then recover from its quarantine what wider rules accept."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "replayed_quarantine")
    _run(spark, s)
    return replay.replay_quarantine(spark, s)


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each producer's newest reading, from a table that the row stream keeps up to date."""
    root = scratch_path(spark, "latest_readings")
    stream = read_topic(spark, None, ROW_TOPIC_NAME, archive=_archive(folder, "reading_records"))
    start_latest(stream, f"{root}/latest", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_latest(spark, f"{root}/latest")


def produce_then_cleanse(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Publish the producer's envelopes, cleanse them as a stream, and describe what has arrived of each."""
    topic = scratch_path(spark, "envelope-topic")
    schedule = spread_schedule(batch_schedule(read_table(spark, folder, "envelope_records")), batch_size)
    envelopes = produce_envelopes(schedule, batch_size)
    write_topic(envelopes.select("key", F.col("payload").alias("value")), None, archive=topic)
    s = cleanse_settings(spark, topic, "produced", layout="envelope", max_files_per_trigger=16)
    _run(spark, s)
    return (cleansed_table(spark, s).groupBy(F.floor(F.col("id") / batch_size).alias("batch_id")).agg(
        F.min("timestamp").alias("batch_time"), F.count(F.lit(1)).alias("readings"), F.count_distinct("id").alias("distinct_ids"),
        F.min("id").cast("bigint").alias("first_id"), F.max("id").cast("bigint").alias("last_id"), F.avg("value").alias("mean_value")))


def stream_batch_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleanse job's per-micro-batch constraint results."""
    suite = checks.constraints_from_specs(read_table(spark, folder, "check_specs"))
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "batch_checks",
                         constraints=suite)
    _run(spark, s)
    return spark.table(s.tables["checks"])


def check_status_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the cleanse job: each check's status and the suite's."""
    results = stream_batch_checks(spark, folder)
    return checks.summarize(results, by=("stream_id", "batch_id"))


def stream_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cleanse job's batch log: one line per finished micro-batch."""
    s = cleanse_settings(spark, _archive(folder, "reading_records"), "batch_log")
    _run(spark, s)
    return spark.table(s.tables["log"]).select(
        "stream_id", "batch_id", "run_start_ms", "end_ms", "validate_ms", "valid_rows", "invalid_rows")


def _sink_to_parquet(stream: DataFrame, name: str, spark: SparkSession, mode: str = "append") -> DataFrame:
    root = scratch_path(spark, name)
    q = (stream.writeStream.format("parquet").outputMode(mode)
         .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/out")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/out")


def read_topic_records(spark: SparkSession, folder: str, servers: str | None = None,
                       topic: str = ROW_TOPIC_NAME) -> DataFrame:
    """Every record of the topic, from the earliest offset, exactly once and unchanged."""
    stream = read_topic(spark, servers, topic, archive=_archive(folder, "reading_records"),
                        starting_offsets="earliest")
    return _sink_to_parquet(stream, "topic_records", spark)


def windowed_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed readings per type in one-minute event-time windows, behind a ten-minute watermark."""
    stream = read_topic(spark, None, ROW_TOPIC_NAME, archive=_archive(folder, "reading_records"))
    valid = row_validation(stream).valid.select(*READING_FIELDS)
    return _sink_to_parquet(windowed_counts(valid), "windowed_counts", spark)


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The row stream without producer retries: one record per key and payload within the watermark."""
    stream = read_topic(spark, None, ROW_TOPIC_NAME, archive=_archive(folder, "reading_records"))
    once = stream.withWatermark("timestamp", "10 minutes").dropDuplicatesWithinWatermark(["key", "value"])
    return _sink_to_parquet(once, "deduped_records", spark)


def stream_violation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of valid, invalid and malformed records and each rule code."""
    stream = read_topic(spark, None, ROW_TOPIC_NAME, archive=_archive(folder, "reading_records"))
    outcomes = reading_outcomes(stream)
    root = scratch_path(spark, "violation_totals")
    q = start_running_totals(outcomes, list(CODE_NAMES), code_count_aggs(), f"{root}/totals",
                             f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/totals")


def running_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored constraints' metrics kept up to date over the landed table read as a stream."""
    suite = checks.constraints_from_specs(read_table(spark, folder, "check_specs"))
    path = _archive(folder, "landed_readings")
    schema: StructType = spark.read.parquet(path).select(*READING_COLUMNS).schema
    stream = spark.readStream.schema(schema).parquet(stream_path(spark, path))
    root = scratch_path(spark, "running_metrics")
    for q in start_running_metrics(stream, suite, f"{root}/totals", f"{root}/singles",
                                   f"{root}/checkpoint", available_now=True):
        q.awaitTermination()
    return read_running_metrics(spark, suite, f"{root}/totals", f"{root}/singles")
