"""The batch log: one line per finished micro-batch, and reports over it.

Columns: ``stream_id, batch_id, run_start_ms, end_ms, validate_ms,
valid_rows, invalid_rows``.  After a failure the job restarts with a later
``run_start_ms`` and logs the replayed batch again with a later ``end_ms``;
lines may also be shipped twice.  :func:`effective_log` keeps one line per
(stream, batch).  A *run* is one ``(stream_id, run_start_ms)``: the job's
timers restart with each run.

The log grows by one line per micro-batch, and a run may last for years.  Running
values within a run are therefore computed in spans of its batch ids, so that no
task sorts a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.operators.spans import with_earlier_spans

LOG_COLUMNS = ("stream_id", "batch_id", "run_start_ms", "end_ms", "validate_ms",
               "valid_rows", "invalid_rows")
LOG_SCHEMA = ("stream_id string, batch_id bigint, run_start_ms bigint, end_ms bigint, "
              "validate_ms bigint, valid_rows bigint, invalid_rows bigint")

KEY = ("stream_id", "batch_id")
RUN = ("stream_id", "run_start_ms")
SPAN = 100_000  # batch ids of a run that one task sorts


def effective_log(log: DataFrame) -> DataFrame:
    """One line per (stream_id, batch_id): the latest attempt.

    The line with the greatest ``end_ms`` wins; lines tied on ``end_ms`` and
    ``run_start_ms`` are one line taking the maximum of each other column,
    so identical repeats count once.
    """
    w = Window.partitionBy(*KEY)
    latest = (log.withColumn("_best", F.max(F.struct("end_ms", "run_start_ms")).over(w))
              .filter((F.col("end_ms") == F.col("_best.end_ms"))
                      & F.col("run_start_ms").eqNullSafe(F.col("_best.run_start_ms"))))
    return (latest.groupBy(*KEY, "run_start_ms", "end_ms")
            .agg(F.max("validate_ms").alias("validate_ms"),
                 F.max("valid_rows").alias("valid_rows"),
                 F.max("invalid_rows").alias("invalid_rows"))
            .select(*LOG_COLUMNS))


def _in_spans(eff: DataFrame, span: int) -> DataFrame:
    return eff.withColumn("_span", F.floor(F.col("batch_id") / span))


def _span_window():
    return Window.partitionBy(*RUN, "_span").orderBy("batch_id")


def validation_time(log: DataFrame, span: int = SPAN) -> DataFrame:
    """Validation seconds per batch and their running total within the run."""
    took = F.coalesce("validate_ms", F.lit(0))
    lines = with_earlier_spans(_in_spans(effective_log(log), span), RUN, "_span", _before=(F.sum, took))
    running = _span_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.select(
        "stream_id", "batch_id", "run_start_ms",
        (F.col("validate_ms") / F.lit(1000.0)).alias("validate_s"),
        ((F.sum(took).over(running) + F.coalesce("_before", F.lit(0))) / F.lit(1000.0)).alias("total_s"))


def with_cadence(eff: DataFrame, span: int = SPAN) -> DataFrame:
    """Add ``since_prev_s`` and ``since_start_s`` to effective log lines.

    The previous batch is the next lower batch id of the same run; the first
    batch of a run counts from the run's start.  Idle time counts.
    """
    last = F.struct("batch_id", "end_ms")
    lines = with_earlier_spans(_in_spans(eff, span), RUN, "_span", _last=(F.max, last))
    prev_end = F.coalesce(F.lag("end_ms").over(_span_window()), F.col("_last.end_ms"))
    return lines.withColumns({
        "since_prev_s": (F.col("end_ms") - F.coalesce(prev_end, F.col("run_start_ms"))) / F.lit(1000.0),
        "since_start_s": (F.col("end_ms") - F.col("run_start_ms")) / F.lit(1000.0),
    }).drop("_span", "_last")


def batch_cadence(log: DataFrame, span: int = SPAN) -> DataFrame:
    return with_cadence(effective_log(log), span).select(
        "stream_id", "batch_id", "since_prev_s", "since_start_s")


def slow_batches(log: DataFrame, trigger_s: float = 1.0) -> DataFrame:
    """Batches slower than the trigger: by cadence (over twice the trigger) or by validation."""
    c = with_cadence(effective_log(log))
    slow_validation = F.col("validate_ms") > F.lit(1000.0 * trigger_s)
    late = F.col("since_prev_s") > F.lit(2.0 * trigger_s)
    return (c.filter(F.coalesce(slow_validation, F.lit(False)) | F.coalesce(late, F.lit(False)))
            .select("stream_id", "batch_id", "since_prev_s",
                    (F.col("validate_ms") / F.lit(1000.0)).alias("validate_s"),
                    F.when(F.coalesce(slow_validation, F.lit(False)), F.lit("slow_validation"))
                    .otherwise(F.lit("late_batch")).alias("reason")))


def batch_throughput(log: DataFrame) -> DataFrame:
    """Rows, invalid share and rows per second of each batch."""
    c = with_cadence(effective_log(log))
    rows = F.col("valid_rows") + F.col("invalid_rows")
    return c.select(
        "stream_id", "batch_id", rows.alias("rows"),
        F.when(rows > 0, F.col("invalid_rows") / rows).alias("invalid_ratio"),
        F.when(F.col("since_prev_s") > 0, rows / F.col("since_prev_s")).alias("rows_per_s"))


def replayed_batches(log: DataFrame) -> DataFrame:
    """(stream, batch) keys logged by more than one distinct line."""
    line = F.struct(*LOG_COLUMNS)
    g = log.groupBy(*KEY).agg(
        F.count_distinct(line).alias("attempts"),
        F.count_distinct("run_start_ms").alias("runs"),
        F.min("end_ms").alias("first_end_ms"),
        F.max("end_ms").alias("last_end_ms"))
    return (g.filter(F.col("attempts") > 1)
            .withColumn("lost_s", (F.col("last_end_ms") - F.col("first_end_ms")) / F.lit(1000.0))
            .select("stream_id", "batch_id", "attempts", "runs", "first_end_ms",
                    "last_end_ms", "lost_s"))


def stream_run_summary(log: DataFrame) -> DataFrame:
    """Per stream: batches, runs, time span, validation time and rows written."""
    eff = effective_log(log)
    counted = F.col("valid_rows").isNotNull() & F.col("invalid_rows").isNotNull()
    return eff.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("run_start_ms").alias("runs"),
        F.min("run_start_ms").alias("started_ms"),
        F.max("end_ms").alias("last_end_ms"),
        (F.sum("validate_ms") / F.lit(1000.0)).alias("validate_s"),
        F.sum(F.when(counted, F.col("valid_rows"))).alias("valid_rows"),
        F.sum(F.when(counted, F.col("invalid_rows"))).alias("invalid_rows"),
        F.count_if(~counted).alias("uncounted"),
        F.max("batch_id").alias("max_batch_id"))


LATENCY_QUANTILES = (0.5, 0.95, 0.99)


def latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stream: approximate p50, p95 and p99 of validation time and cadence, in seconds.

    Quantiles come from bounded-memory sketches (rank error 1/accuracy), so
    a stream of any length is summarised without holding its lines.
    """
    c = with_cadence(effective_log(log))
    ps = list(LATENCY_QUANTILES)
    g = c.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile_approx(F.col("validate_ms") / F.lit(1000.0), ps, accuracy).alias("_v"),
        F.percentile_approx("since_prev_s", ps, accuracy).alias("_c"))
    out = [F.col("stream_id"), F.col("batches")]
    for i, p in enumerate(ps):
        tag = f"p{int(round(p * 100))}"
        out += [F.col("_v")[i].alias(f"validate_{tag}_s"), F.col("_c")[i].alias(f"cadence_{tag}_s")]
    return g.select(*out)
