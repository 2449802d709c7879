"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.session import scratch_path

AT_ONCE = 1_000_000  # links that a task joins in memory
_LINKS = "a long, b long"


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node it is connected with.

    Union-find in two layers: a task joins the links that it reads, and between
    tasks every turn hangs each node's neighbours on the smallest of them, by turns
    the larger neighbours and the smaller ones, until every node hangs on a
    smallest one.  Turns grow with the logarithm of the longest path.  Links live
    in the shared scratch folder; one number comes back to tell that they settled.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")
    links = links.where("a <> b").select("a", "b")
    for turn in count():
        links.mapInArrow(join_links, _LINKS).write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"), F.max("b").alias("other"))
        below = links.select(F.col("b").alias("node")).distinct()
        if roots.where("component <> other").isEmpty() and roots.join(below, "node", "left_semi").isEmpty():
            return roots.select("node", "component").unionByName(below.withColumn("component", F.col("node")))
        hung = _hang_smaller(links) if turn % 2 else _hang_larger(links)
        hung.write.parquet(f"{folder}/{turn}-hung")
        links = spark.read.parquet(f"{folder}/{turn}-hung")


def join_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the links with the smallest that it is connected with by these links."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    def joined() -> pa.RecordBatch:
        pairs = [(node, top(node)) for node in above]
        pairs = [(node, root) for node, root in pairs if node != root]
        above.clear()
        return pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()),
                                "b": pa.array([b for _, b in pairs], pa.int64())})

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) > AT_ONCE:
            yield joined()
    yield joined()


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))
