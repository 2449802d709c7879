"""Stateful streaming jobs: running constraint metrics and running rule totals.

Both keep their state in the streaming query's checkpoint, so a restart
from the same checkpoint resumes the totals instead of starting over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.operators.checks import Constraint
from assayer.operators.landed import READING_COLUMNS
from assayer.sources.tables import path_exists


def _counted(constraints: Sequence[Constraint]) -> list[Constraint]:
    return [c for c in constraints if c.metric != "uniqueness"]


def _unique(constraints: Sequence[Constraint]) -> list[Constraint]:
    return [c for c in constraints if c.metric == "uniqueness"]


def singleton_change(count, first, total, current):
    """Change in the number of tuples seen exactly once, for a tuple updated in this batch.

    ``count`` is how often the tuple was seen so far, ``first`` and
    ``current`` the earliest and the current micro-batch time (as tags), and
    ``total`` the sum of the tags of all its rows.  A new tuple (first seen
    now) adds one singleton if it was seen once.  An older tuple was a
    singleton before this batch exactly when its one earlier row plus this
    batch's rows account for the whole sum; it is no longer one now.  Any
    two or more earlier rows have tags below ``current`` and give a smaller
    sum, so the test is exact.
    """
    new = first == current
    was_single = total == first + (count - 1) * current
    return (F.when(new, F.when(count == 1, 1).otherwise(0))
            .otherwise(F.when(was_single, -1).otherwise(0)))


def start_running_metrics(stream: DataFrame, constraints: Sequence[Constraint],
                          totals_path: str, singles_path: str, checkpoint_path: str,
                          available_now: bool = False,
                          trigger_s: float = 1.0) -> list[StreamingQuery]:
    """Keep every constraint's metric up to date over all rows seen so far.

    Two queries share the source.  One keeps row counts and the count of
    rows meeting each counted constraint in a streaming aggregation (partial
    sums are combined map-side) and rewrites the small totals table each
    batch.  The other keeps, per uniqueness constraint and tuple, how often
    the tuple was seen (see :func:`singleton_change`), and writes each
    batch's change in the number of singleton tuples under its batch id, so
    a replayed batch replaces its own line.  :func:`read_running_metrics`
    combines them.
    """
    rows = stream.select(*READING_COLUMNS)
    counted = _counted(constraints)
    totals = rows.agg(F.count(F.lit(1)).alias("n"),
                      *[c.numerator().alias(f"m{c.constraint_id}") for c in counted])

    def write_totals(df: DataFrame, batch_id: int) -> None:
        pairs = [F.struct(F.lit(c.constraint_id).cast("bigint").alias("constraint_id"),
                          F.col(f"m{c.constraint_id}").cast("bigint").alias("hits"))
                 for c in counted]
        if not pairs:
            pairs = [F.struct(F.lit(None).cast("bigint").alias("constraint_id"),
                              F.lit(None).cast("bigint").alias("hits"))]
        out = df.select(F.col("n").cast("bigint").alias("n"), F.inline(F.array(*pairs)))
        out.write.mode("overwrite").parquet(totals_path)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else \
            w.trigger(processingTime=f"{trigger_s} seconds")

    q1 = trig(totals.writeStream.outputMode("complete").foreachBatch(write_totals)
              .option("checkpointLocation", f"{checkpoint_path}/totals")).start()
    queries = [q1]
    unique = _unique(constraints)
    if unique:
        # The micro-batch time, the same for every row of a batch and rising
        # from batch to batch, tags each row with the batch it came in.
        tag = F.unix_micros(F.current_timestamp()).cast("decimal(38,0)")
        parts = []
        for c in unique:
            complete = F.lit(True)
            for col in c.columns:
                complete = complete & F.col(col).isNotNull()
            parts.append(rows.filter(complete).select(
                F.lit(c.constraint_id).cast("bigint").alias("constraint_id"),
                *[(F.col(col) if col in c.columns else F.lit(None).cast(rows.schema[col].dataType))
                  .alias(f"k_{col}") for col in READING_COLUMNS], tag.alias("_tag")))
        keyed = parts[0]
        for p in parts[1:]:
            keyed = keyed.unionByName(p)
        # Per tuple: how often it was seen, and the first, last and summed
        # batch tags; the state store keeps these across batches and the
        # partial sums combine map-side, so a frequent tuple costs no more.
        seen = keyed.groupBy("constraint_id", *[f"k_{c}" for c in READING_COLUMNS]).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_tag").alias("_first"),
            F.max("_tag").alias("_last"), F.sum("_tag").alias("_sum"))

        def write_deltas(df: DataFrame, batch_id: int) -> None:
            change = singleton_change(F.col("_n"), F.col("_first"), F.col("_sum"), F.col("_last"))
            (df.groupBy("constraint_id").agg(F.sum(change).cast("bigint").alias("delta"))
             .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{singles_path}/batch_id={batch_id}"))

        q2 = trig(seen.writeStream.outputMode("update").foreachBatch(write_deltas)
                  .option("checkpointLocation", f"{checkpoint_path}/singles")).start()
        queries.append(q2)
    return queries


def read_running_metrics(spark, constraints: Sequence[Constraint], totals_path: str,
                         singles_path: str) -> DataFrame:
    """Current metric of every constraint from the running totals."""
    totals = spark.read.parquet(totals_path)
    # The row count is one number, read once.
    n = totals.agg(F.max("n")).first()[0] or 0
    rows = []
    hits = totals.filter(F.col("constraint_id").isNotNull()).select("constraint_id", "hits")
    if _unique(constraints):
        if path_exists(spark, singles_path):
            singles = spark.read.parquet(singles_path).groupBy("constraint_id").agg(
                F.sum("delta").alias("hits"))
        else:  # no micro-batch has ended yet
            singles = spark.createDataFrame([], "constraint_id bigint, hits bigint")
        hits = hits.unionByName(singles.select("constraint_id", F.col("hits").cast("bigint")))
    for c in constraints:
        rows.append((c.constraint_id, c.metric))
    conf = spark.createDataFrame(rows, "constraint_id bigint, metric string")
    joined = F.broadcast(conf).join(hits, "constraint_id", "left") \
        .withColumn("n", F.lit(n).cast("bigint"))
    value = (F.when(F.col("metric") == "size", F.col("n").cast("double"))
             .otherwise(F.try_divide(F.coalesce(F.col("hits"), F.lit(0)).cast("double"),
                                     F.when(F.col("n") > 0, F.col("n").cast("double")))))
    return joined.select("constraint_id", "n", value.alias("value"))


def start_running_totals(outcomes: DataFrame, names: Sequence[str], aggs: Sequence,
                         table_path: str, checkpoint_path: str, available_now: bool = False,
                         trigger_s: float = 1.0) -> StreamingQuery:
    """Keep named counts over everything seen so far; rewrite the table each batch.

    ``aggs`` are aggregate columns aliased by ``names``.  The totals live in
    the streaming aggregation's state; each batch the complete result is
    unpivoted to ``(code, count)`` and replaces the table.
    """
    totals = outcomes.agg(*aggs)

    def write(df: DataFrame, batch_id: int) -> None:
        df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("code"), F.col(f"`{n}`").cast("bigint").alias("count"))
            for n in names]))).write.mode("overwrite").parquet(table_path)

    w = totals.writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_s} seconds")
    return w.start()


def windowed_counts(readings: DataFrame, window: str = "1 minute", watermark: str = "10 minutes",
                    by: Sequence[str] = ("type",)) -> DataFrame:
    """Readings per event-time window and group, for append output.

    A window is emitted once the watermark (the latest event time seen, less
    ``watermark``) passes its end, and its state is then dropped.  Spark
    judges a reading late against the watermark in force for the previous
    micro-batch: a reading behind that is dropped; one that is only behind
    the newest watermark still counts, in a window emitted at once.
    """
    counts = (readings.withWatermark("timestamp", watermark)
              .groupBy(F.window("timestamp", window), *by).agg(F.count(F.lit(1)).alias("readings")))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), *by, "readings")
