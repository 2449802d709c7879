"""Global row numbers without a single-task window.

``row_number()`` over an un-partitioned window moves every row to one task.
:func:`with_global_rank` sorts with a range-partitioned shuffle instead,
counts the rows of each sorted partition (one number per partition), and
adds each row's position within its partition to the count of the
partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import checkpoint_root


def with_global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (keys must be unique)."""
    spark = df.sparkSession
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    # Bits 33 and up of the id hold the partition; the rest is the row's place in it.
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # The counts and the ranks must come from one materialisation of the sort,
    # so it is written to the checkpoint folder; a lost executor then re-reads
    # it instead of sorting again into different partitions.
    checkpoint_root(spark)
    cached = ordered.persist()
    ordered = cached.checkpoint(eager=True)  # computed once, written once
    cached.unpersist()
    counts = sorted((r["_pid"], r["n"]) for r in
                    ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = [], 0
    for pid, n in counts:
        starts.append((pid, total))
        total += n
    # One row per partition of the sorted data: a size bounded by the partition count.
    base = spark.createDataFrame(starts or [(0, 0)], "_pid int, _base long")
    return ordered.join(F.broadcast(base), "_pid").withColumn(
        name, (F.col("_base") + F.col("_local")).cast("long")).drop("_pid", "_mid", "_local", "_base")
