"""Per-producer ordered computations that stay parallel under a hot producer.

A plain window partitioned by producer sends all of one producer's rows to
one task; a producer holding a third of the data would then hold up the
whole job.  Each operator here first splits a group into *buckets* (offset
ranges or event-time slices), computes within each bucket in parallel, and
then stitches neighbouring buckets together through a per-bucket summary,
which is small: one row per bucket.  The results equal those of an
unbucketed window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_OFFSET_BUCKET = 1_000_000
DEFAULT_TIME_BUCKET_S = 60


def _micros(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def counter_resets(df: DataFrame, group: Sequence[str], order: str, value: str,
                   bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Per group, in ``order``: rows, resets (value below the previous value), min, max, last.

    Buckets are ranges of ``bucket_size`` consecutive ``order`` values.
    """
    g = list(group)
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_size)))
    local = Window.partitionBy(*g, "_b").orderBy(order)
    b = b.withColumn("_drop", (F.col(value) < F.lag(value).over(local)).cast("int"))
    per_bucket = b.groupBy(*g, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_drop"), F.lit(0)).alias("_resets"),
        F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"))
    across = Window.partitionBy(*g).orderBy("_b")
    per_bucket = per_bucket.withColumn(
        "_edge", F.coalesce((F.col("_first") < F.lag("_last").over(across)).cast("int"), F.lit(0)))
    return per_bucket.groupBy(*g).agg(
        F.sum("_n").cast("bigint").alias("readings"),
        (F.sum("_resets") + F.sum("_edge")).cast("bigint").alias("resets"),
        F.min("_min").alias("min_value"), F.max("_max").alias("max_value"),
        F.max_by("_last", "_b").alias("last_value"))


def number_gaps(df: DataFrame, group: Sequence[str], order: str, number: str,
                bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Numbers missing between a group's consecutive numbered rows, in ``order``.

    Returns the group, ``order`` (of the row after the gap), ``first_missing``,
    ``last_missing`` and ``unnumbered``, the rows without a number within the gap.
    An equal or smaller number starts anew and leaves no gap.  Each bucket finds its
    own gaps; those across edges follow from its first and last numbered row and
    its count of unnumbered ones, so no bucket's rows travel twice.
    """
    g = list(group)
    local = Window.partitionBy(*g, "_b").orderBy(order)
    numbered = F.col(number).isNotNull()
    rows = df.select(*g, order, number, F.floor(F.col(order) / bucket_size).alias("_b"))
    rows = rows.withColumn("_un", F.count_if(~numbered).over(local.rowsBetween(Window.unboundedPreceding, 0)))
    here = F.when(numbered, F.struct(F.col(number).alias("n"), F.col("_un").alias("un"), F.col(order).alias("at")))
    rows = rows.withColumn("_here", here).withColumn(
        "_last", F.last("_here", ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    # A row per gap within a bucket, next to a summary row per bucket.
    gap = numbered & (F.col(number) > F.col("_last.n") + 1)
    buckets = rows.groupBy(*g, "_b").agg(
        F.count_if(~numbered).alias("_all"), F.min_by("_here", F.col("_here.at")).alias("_here"),
        F.max_by("_here", F.col("_here.at")).alias("_end"),
        F.collect_list(F.when(gap, F.struct(F.col("_last"), F.col("_here")))).alias("_gaps"))
    across = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_all").over(across), F.lit(0))
    buckets = buckets.withColumn("_before", before)

    def shifted(row: str) -> Column:
        return F.when(F.col(row).isNotNull(), F.struct(
            F.col(f"{row}.n").alias("n"), (F.col(f"{row}.un") + F.col("_before")).alias("un"), F.col(f"{row}.at").alias("at")))

    edge = F.struct(F.last(shifted("_end"), ignorenulls=True).over(across).alias("_last"), shifted("_here").alias("_here"))
    gaps = buckets.withColumn("_edge", edge).select(*g, F.explode(F.concat(F.array("_edge"), "_gaps")).alias("_gap"))
    return gaps.where("_gap._here.n > _gap._last.n + 1").select(
        *g, F.col("_gap._here.at").alias(order), (F.col("_gap._last.n") + 1).alias("first_missing"),
        (F.col("_gap._here.n") - 1).alias("last_missing"), (F.col("_gap._here.un") - F.col("_gap._last.un")).alias("unnumbered"))


def behind_prior_max(df: DataFrame, group: Sequence[str], order: str, ts: str,
                     bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Rows whose ``ts`` is earlier than the greatest ``ts`` at smaller ``order`` in the group.

    Adds ``prior_max``.  The first row of a group never qualifies; equal
    times do not.
    """
    g = list(group)
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_size)))
    local = (Window.partitionBy(*g, "_b").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_local_max", F.max(ts).over(local))
    per_bucket = b.groupBy(*g, "_b").agg(F.max(ts).alias("_bmax"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*g, "_b", F.max("_bmax").over(before).alias("_prev_max"))
    keys = [*g, "_b"]
    joined = b.join(per_bucket, keys, "left")
    prior = F.greatest(F.col("_local_max"), F.col("_prev_max"))
    return (joined.withColumn("prior_max", prior)
            .filter(F.col(ts) < F.col("prior_max"))
            .drop("_b", "_local_max", "_prev_max"))


def gap_sessions(df: DataFrame, group: Sequence[str], ts: str, gap_s: float,
                 bucket_s: int = DEFAULT_TIME_BUCKET_S) -> DataFrame:
    """Split each group's rows, by ``ts``, into sessions broken by gaps over ``gap_s``.

    A gap of exactly ``gap_s`` continues the session.  Returns one row per
    session: group columns, ``first_event``, ``last_event`` and ``readings``.
    Buckets are ``bucket_s``-second slices of event time; sessions crossing a
    slice boundary are joined through the per-slice summary.
    """
    g = list(group)
    gap_us = int(round(gap_s * 1_000_000))
    b = df.select(*g, F.col(ts).alias("_ts")).withColumn(
        "_b", F.floor(_micros("_ts") / F.lit(bucket_s * 1_000_000)))
    local = Window.partitionBy(*g, "_b").orderBy("_ts")
    step = _micros("_ts") - _micros(F.lag("_ts").over(local))
    b = b.withColumn("_new", F.when(step.isNull() | (step > F.lit(gap_us)), 1).otherwise(0))
    b = b.withColumn("_j", F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    local_sessions = b.groupBy(*g, "_b", "_j").agg(
        F.min("_ts").alias("first_event"), F.max("_ts").alias("last_event"),
        F.count(F.lit(1)).alias("readings"))
    per_bucket = local_sessions.groupBy(*g, "_b").agg(
        F.min("first_event").alias("_first"), F.max("last_event").alias("_last"),
        F.max("_j").alias("_k"))
    across = Window.partitionBy(*g).orderBy("_b")
    joins_prev = F.coalesce(
        (_micros("_first") - _micros(F.lag("_last").over(across))) <= F.lit(gap_us), F.lit(False))
    per_bucket = per_bucket.withColumn("_c", joins_prev.cast("long"))
    started_before = F.coalesce(
        F.sum(F.col("_k") - F.col("_c")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    per_bucket = per_bucket.select(*g, "_b", (started_before - F.col("_c")).alias("_base"))
    numbered = local_sessions.join(per_bucket, [*g, "_b"]).withColumn(
        "_sid", F.col("_base") + F.col("_j") - F.lit(1))
    return numbered.groupBy(*g, "_sid").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.sum("readings").cast("bigint").alias("readings")).drop("_sid")


def _join_same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys where null equals null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    return out if how == "left_semi" else out.drop(*[f"_r_{k}" for k in keys])


def lower_quantile_micros(df: DataFrame, group: Sequence[str], micros: str,
                          p: float = 0.5, coarse: int = 1_000_000,
                          hist: DataFrame | None = None) -> DataFrame:
    """Exact p-quantile per group: the smallest value v with count(<= v) >= p * n.

    Two passes of histogram refinement: counts per coarse bin locate the bin
    holding the target rank, then exact counts inside that bin alone locate
    the value.  No group's values are ever gathered in one place; a null
    group value is a group of its own.  A caller
    that already has the coarse counts (``group``, ``_bin``, ``_c``) passes
    them as ``hist`` to save a pass.
    """
    g = list(group)
    binned = df.select(*g, F.col(micros).alias("_v")).filter(F.col("_v").isNotNull()) \
        .withColumn("_bin", F.floor(F.col("_v") / F.lit(coarse)))
    if hist is None:
        hist = binned.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_bin")
    hist = (hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))
            .withColumn("_rank", F.ceil(F.col("_n") * F.lit(p)).cast("long")))
    hist = hist.withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    target = hist.filter((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank"))) \
        .select(*g, "_bin", (F.col("_cum") - F.col("_c")).alias("_before"), "_rank")
    inside = _join_same(binned, target, [*g, "_bin"], "left_semi").groupBy(*g, "_bin", "_v").agg(
        F.count(F.lit(1)).alias("_c"))
    inside = _join_same(inside, target, [*g, "_bin"], "inner")
    wi = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_c").over(wi))
    return inside.filter((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank"))) \
        .select(*g, F.col("_v").alias("quantile_micros"))
