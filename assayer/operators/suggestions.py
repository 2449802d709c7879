"""Constraints learned from the rows that a table holds.

The columns are profiled in one aggregation of sketches that combine map-side:
counts, distinct values, quantiles and frequent labels.  The profile drafts the
constraints; how well the table meets each, and how much that varies between
parts of the table, sets its lower bound.  What comes to the driver is one row of
sketch results, whose size follows the number of columns.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.operators.checks import Constraint, measure

SUGGESTION_SCHEMA = (
    "constraint_id bigint, check_name string, level string, metric string, columns array<string>, "
    "range_min double, range_max double, allowed array<string>, lower double, upper double, value double")

MOST_LABELS = 50  # a column with more frequent labels than these is free text
LEAST_SHARE = 0.01  # of the filled rows, for a label to be one of the allowed
LEAST_MET = 0.9  # share of rows that a key or a set of labels must cover to be worth checking
TAIL = 0.001  # share of the numbers on either side that may be outliers

_KEY_TYPES = (T.IntegralType, T.StringType, T.TimestampType, T.DateType)


def suggest_constraints(df: DataFrame, parts: int = 16) -> DataFrame:
    """Constraints in the form that ``checks.constraints_from_specs`` reads, with the value observed.

    Suggested are completeness of each column, a range for numbers, a set of
    allowed labels for text that mostly has few, and uniqueness of the smallest key.
    The numbers of a key grow with the table and get no range.  A bound lies three
    deviations between ``parts`` of the rows below the observed value, and leaves
    room for the three misses that as many rows might still hide.  A constraint that
    every row meets has level error, any other warning; one whose bound would be 0
    is left out, so a table without rows, or with very few, gets none.
    """
    drafts = _drafts(df)
    spark = df.sparkSession
    specs = spark.createDataFrame(
        [(c.constraint_id, c.metric, list(c.columns), c.range_min, c.range_max, c.allowed and list(c.allowed))
         for c in drafts], "id bigint, metric string, columns array<string>, range_min double, range_max double, "
        "allowed array<string>")
    if not drafts:
        return spark.createDataFrame([], SUGGESTION_SCHEMA)
    # Rows with one key stay together, so that repeats show in their part.
    hashed = [f"`{field.name}`" for field in df.schema if not isinstance(field.dataType, (T.MapType, T.VariantType))]
    key = [f"`{name}`" for draft in drafts if draft.metric == "uniqueness" for name in draft.columns]
    code = F.xxhash64(*hashed)
    if key:
        code = F.when(reduce(Column.__and__, [F.col(name).isNotNull() for name in key]), F.xxhash64(*key)).otherwise(code)
    part = F.pmod(code, F.lit(parts))
    measured = measure(df.withColumn("_part", part), drafts, ["_part"]).groupBy("constraint_id").agg(
        F.sum("n").alias("n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("spread"))
    margin = F.greatest(3 * F.col("spread"), 3 / F.col("n"))
    always = F.col("value") == 1
    return (measured.join(F.broadcast(specs), F.col("constraint_id") == F.col("id"))
            .withColumn("lower", F.floor((F.col("value") - margin) * 1000) / 1000).where("lower > 0")
            .select("constraint_id", F.when(always, "always met").otherwise("mostly met").alias("check_name"),
                    F.when(always, "error").otherwise("warning").alias("level"), "metric", "columns",
                    "range_min", "range_max", "allowed", "lower", F.lit(None).cast("double").alias("upper"), "value"))


def _drafts(df: DataFrame) -> list[Constraint]:
    profile = _profile(df)
    key = _smallest_key(df, profile)
    found: list[dict] = [{"metric": "uniqueness", "columns": key}] if key else []
    for i, field in enumerate(df.schema):
        filled = profile[f"filled_{i}"]
        if not filled:
            continue
        found.append({"metric": "completeness", "columns": (field.name,)})
        if isinstance(field.dataType, T.NumericType) and field.name not in key and profile[f"ends_{i}"]:
            low, high = round_range(*profile[f"ends_{i}"])
            found.append({"metric": "compliance_range", "columns": (field.name,), "range_min": low, "range_max": high})
        if isinstance(field.dataType, T.StringType):
            frequent = [top for top in profile[f"labels_{i}"] if top["item"] is not None and top["count"] >= LEAST_SHARE * filled]
            if len(frequent) < MOST_LABELS and sum(top["count"] for top in frequent) >= LEAST_MET * filled:
                found.append({"metric": "compliance_set", "columns": (field.name,),
                              "allowed": tuple(sorted(top["item"] for top in frequent))})
    return [Constraint(i, "", "", **draft) for i, draft in enumerate(found, 1)]


def _profile(df: DataFrame) -> Row:
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema):
        column = F.col(f"`{field.name}`")
        aggregates.append(F.count(column).alias(f"filled_{i}"))
        if isinstance(field.dataType, T.NumericType):
            number = column.cast("double")
            finite = F.when(F.abs(number) < math.inf, number)
            aggregates.append(F.percentile_approx(finite, [TAIL, 1 - TAIL]).alias(f"ends_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggregates.append(F.expr(f"approx_top_k(`{field.name}`, {MOST_LABELS})").alias(f"labels_{i}"))
        if isinstance(field.dataType, _KEY_TYPES):
            aggregates.append(F.approx_count_distinct(column, 0.02).alias(f"distinct_{i}"))
    return df.agg(*aggregates).first()


def _smallest_key(df: DataFrame, profile: Row) -> tuple[str, ...]:
    """The column, else the pair of columns, whose values mostly tell the rows apart; else nothing."""
    names, wanted = df.columns, LEAST_MET * profile["rows"]
    distinct = {i: profile[f"distinct_{i}"] for i, field in enumerate(df.schema) if isinstance(field.dataType, _KEY_TYPES)}
    if not profile["rows"] or not distinct:
        return ()
    best = max(distinct, key=distinct.get)
    if distinct[best] >= wanted:
        return (names[best],)
    pairs = [pair for pair in combinations(distinct, 2) if distinct[pair[0]] * distinct[pair[1]] >= wanted]
    if not pairs:
        return ()
    complete = {pair: F.when(F.col(f"`{names[pair[0]]}`").isNotNull() & F.col(f"`{names[pair[1]]}`").isNotNull(),
                             F.xxhash64(*[f"`{names[i]}`" for i in pair])) for pair in pairs}
    counts = df.agg(*[F.approx_count_distinct(value, 0.02) for value in complete.values()]).first()
    most, pair = max(zip(counts, pairs, strict=True), key=lambda found: found[0])
    return tuple(names[i] for i in pair) if most >= wanted else ()


def round_range(low: float, high: float) -> tuple[float, float]:
    """The range [min, max) around both numbers whose ends are round at the scale of their distance."""
    scale = math.floor(math.log10(high - low or abs(high) or 1))
    step = 10.0 ** scale
    return (round(math.floor(low / step) * step, max(0, -scale)),
            round((math.floor(high / step) + 1) * step, max(0, -scale)))
