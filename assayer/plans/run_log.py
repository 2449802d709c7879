"""Jobs over the batch log of the cleanse job (table ``batch_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import batch_log as bl
from assayer.session import scratch_path
from assayer.sources.tables import read_table
from assayer.streaming.log_table import merge_log

# Effective log in SQL: the latest line per (stream_id, batch_id); ties on
# end_ms and run_start_ms merge, taking the maximum of the other columns.
EFFECTIVE_LOG_SQL = """
WITH ranked AS (
  SELECT *, max(end_ms) OVER (PARTITION BY stream_id, batch_id) AS best_end FROM batch_log
), latest AS (
  SELECT *, max(run_start_ms) OVER (PARTITION BY stream_id, batch_id) AS best_run
  FROM ranked WHERE end_ms = best_end
)
SELECT stream_id, batch_id, run_start_ms, end_ms, max(validate_ms) AS validate_ms,
       max(valid_rows) AS valid_rows, max(invalid_rows) AS invalid_rows
FROM latest WHERE run_start_ms = best_run
GROUP BY stream_id, batch_id, run_start_ms, end_ms
"""

VALIDATION_TIME_SQL = f"""
WITH eff AS ({EFFECTIVE_LOG_SQL})
SELECT stream_id, batch_id, run_start_ms, validate_ms / 1000.0 AS validate_s,
       sum(coalesce(validate_ms, 0)) OVER (PARTITION BY stream_id, run_start_ms ORDER BY batch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1000.0 AS total_s
FROM eff
"""

CADENCE_SQL = f"""
WITH eff AS ({EFFECTIVE_LOG_SQL})
SELECT *, (end_ms - coalesce(lag(end_ms) OVER (PARTITION BY stream_id, run_start_ms ORDER BY batch_id),
                             run_start_ms)) / 1000.0 AS since_prev_s,
       (end_ms - run_start_ms) / 1000.0 AS since_start_s
FROM eff
"""

BATCH_CADENCE_SQL = f"""
SELECT stream_id, batch_id, since_prev_s, since_start_s FROM ({CADENCE_SQL})
"""

SLOW_BATCHES_SQL = f"""
SELECT stream_id, batch_id, since_prev_s, validate_ms / 1000.0 AS validate_s,
       CASE WHEN validate_ms > 1000 THEN 'slow_validation' ELSE 'late_batch' END AS reason
FROM ({CADENCE_SQL})
WHERE since_prev_s > 2 OR validate_ms > 1000
"""

BATCH_THROUGHPUT_SQL = f"""
SELECT stream_id, batch_id, valid_rows + invalid_rows AS rows,
       CASE WHEN valid_rows + invalid_rows > 0 THEN invalid_rows / (valid_rows + invalid_rows) END AS invalid_ratio,
       CASE WHEN since_prev_s > 0 THEN (valid_rows + invalid_rows) / since_prev_s END AS rows_per_s
FROM ({CADENCE_SQL})
"""

REPLAYED_BATCHES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM batch_log)
SELECT stream_id, batch_id, count(*) AS attempts, count(DISTINCT run_start_ms) AS runs,
       min(end_ms) AS first_end_ms, max(end_ms) AS last_end_ms,
       (max(end_ms) - min(end_ms)) / 1000.0 AS lost_s
FROM lines GROUP BY stream_id, batch_id HAVING count(*) > 1
"""

STREAM_RUN_SUMMARY_SQL = f"""
WITH eff AS ({EFFECTIVE_LOG_SQL})
SELECT stream_id, count(*) AS batches, count(DISTINCT run_start_ms) AS runs,
       min(run_start_ms) AS started_ms, max(end_ms) AS last_end_ms,
       sum(validate_ms) / 1000.0 AS validate_s,
       CAST(sum(CASE WHEN valid_rows IS NOT NULL AND invalid_rows IS NOT NULL THEN valid_rows END) AS BIGINT) AS valid_rows,
       CAST(sum(CASE WHEN valid_rows IS NOT NULL AND invalid_rows IS NOT NULL THEN invalid_rows END) AS BIGINT) AS invalid_rows,
       count(*) FILTER (WHERE valid_rows IS NULL OR invalid_rows IS NULL) AS uncounted,
       max(batch_id) AS max_batch_id
FROM eff GROUP BY stream_id
"""

MERGE_BATCH_LOG_SQL = EFFECTIVE_LOG_SQL


def validation_time(spark: SparkSession, folder: str) -> DataFrame:
    """Validation seconds per micro-batch and their running total within each run."""
    return bl.validation_time(read_table(spark, folder, "batch_log"))


def batch_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the previous micro-batch ended and since the run started."""
    return bl.batch_cadence(read_table(spark, folder, "batch_log"))


def slow_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches that fell behind the one-second trigger."""
    return bl.slow_batches(read_table(spark, folder, "batch_log"), trigger_s=1.0)


def batch_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows handled per second for each micro-batch."""
    return bl.batch_throughput(read_table(spark, folder, "batch_log"))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches logged more than once because a failed batch was replayed."""
    return bl.replayed_batches(read_table(spark, folder, "batch_log"))


def stream_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: batches, restarts, time span, validation time and rows written."""
    return bl.stream_run_summary(read_table(spark, folder, "batch_log"))


def batch_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 of validation time and cadence per stream."""
    return bl.latency_percentiles(read_table(spark, folder, "batch_log"))


def merge_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every batch-log line into a log table keyed by (stream_id, batch_id).

    The lines are merged twice into a fresh table to show that a merge run
    is idempotent; the table afterwards holds each key's effective line.
    """
    lines = read_table(spark, folder, "batch_log")
    path = scratch_path(spark, "batch-log-table")
    table = "merged_batch_log_" + path.rsplit("-", 1)[-1]
    merge_log(lines, table, path)
    merge_log(lines, table, path)
    return spark.table(table).select(*bl.LOG_COLUMNS)
