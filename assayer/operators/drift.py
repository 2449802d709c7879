"""How far readings stray from the distribution that their producer promises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.operators.spans import with_earlier_spans

VALUE_SPANS = 1000  # spans of [0, 1) that a group's values are sorted in


def uniform_distance(df: DataFrame, by: str, column: str, spans: int = VALUE_SPANS) -> DataFrame:
    """Per group, n and the Kolmogorov-Smirnov distance of a column from the uniform distribution on [0, 1).

    NaN and infinity count as above every number.  Equal values are counted
    before anything is sorted, and a group's values are sorted in spans, so that a
    group may hold any share of the rows.  A group without values has no distance.
    """
    counts = df.groupBy(by, F.col(column).alias("x")).agg(F.count(column).alias("k"))
    totals = counts.groupBy(F.col(by).alias("_group")).agg(F.sum("k").alias("n"))
    promised = F.least(F.greatest("x", F.lit(0.0)), F.lit(1.0))
    held = counts.where("x IS NOT NULL").withColumn("promised", promised) \
        .withColumn("span", F.floor(F.col("promised") * spans))
    ordered = Window.partitionBy(by, "span").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = F.coalesce("earlier", F.lit(0)) + F.sum("k").over(ordered)
    steps = with_earlier_spans(held, [by], "span", earlier=(F.sum, F.col("k"))).withColumn("up_to", up_to)
    # The observed share jumps at each value, so the distance is greatest on either side of a jump.
    widest = F.greatest(F.abs(F.col("up_to") / F.col("n") - F.col("promised")),
                        F.abs((F.col("up_to") - F.col("k")) / F.col("n") - F.col("promised")))
    return (totals.join(steps, F.col(by).eqNullSafe(F.col("_group")), "left")
            .groupBy(F.col("_group").alias(by)).agg(F.max("n").alias("n"), F.max(widest).alias("distance")))


def label_distance(df: DataFrame, by: str, column: str, labels: Sequence[str]) -> DataFrame:
    """Per group, n and the largest difference of a label's share from the one promised.

    The given labels are promised equal shares, every other one none.  Labels are
    compared exactly; one that is absent has a share of 0.
    """
    counts = df.groupBy(by, F.col(column).alias("label")).agg(F.count(column).alias("k"))
    known, other = F.col("label").isin(*labels), ~F.col("label").isin(*labels)
    groups = counts.groupBy(by).agg(
        F.sum("k").alias("n"), F.count_if(known).alias("present"), F.max(F.when(known, F.col("k"))).alias("most"),
        F.min(F.when(known, F.col("k"))).alias("least"), F.max(F.when(other, F.col("k"))).alias("stray"))
    share = 1.0 / len(labels)

    def off(count):
        return F.abs(F.coalesce(count, F.lit(0)) / F.col("n") - share)

    least = F.when(F.col("present") == len(labels), F.col("least"))
    distance = F.greatest(off(F.col("most")), off(least), F.coalesce("stray", F.lit(0)) / F.col("n"))
    return groups.select(by, "n", F.when(F.col("n") > 0, distance).alias("distance"))
