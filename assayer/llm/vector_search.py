"""Exact top-k inner-product search, a level of impact at a time.

The index holds vectors in slices, and their components (postings) in segments
by size: the first has the components of greatest impact.  A search adds up one
segment after the other for many queries at once.  After each, the length of
what is left of a vector bounds how far its score can still move.  The search of
a slice stops once few vectors can still be among the best, and those are scored
from all their components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.blocks import block_of, pack, packed_rows, unpack

SCALE = 256
LEVELS = 4
SLICE = 4096
QUERIES_AT_ONCE = 1000

_SLICES = "ids binary, size int, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, its ``k`` best other vectors by inner product.

    Both tables have vec_id and embedding.  A component x counts as the whole
    number floor(256 x).  Returns query_id, rank from 1, vec_id and score; of
    equal scores the smaller vec_id comes first, and a query's own id is left
    out.  Vectors that are null, or hold a null or a component that is not
    finite, take no part; of vectors of unlike length the shorter one counts as
    zero beyond its end.  Queries are packed in blocks, each of which visits
    every slice of the index.
    """
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    packed = (queries.where("vec_id IS NOT NULL").select(block_of(F.col("vec_id"), blocks).alias("block"), "vec_id", "embedding")
              .groupBy("block").applyInArrow(_pack_group, _SLICES)
              .select(F.col("ids").alias("query_ids"), F.col("size").alias("query_size"), F.col("vectors").alias("queries")))
    index = vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(_index, _SLICES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _search(row, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (index.crossJoin(packed).mapInArrow(search, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _whole_vectors(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled components of the vectors that take part, as a matrix."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    owner = np.repeat(np.arange(len(ids)), lengths)
    bad = vectors.is_null().to_numpy(zero_copy_only=False)
    bad[owner[~np.isfinite(values)]] = True
    matrix = np.zeros((len(ids), lengths.max(initial=0)))
    matrix[owner, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return ids.to_numpy()[~bad], matrix[~bad]


def _packed(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    return packed_rows([(pack(ids), vectors.shape[1], pack(vectors))] if len(ids) else [], _SLICES)


def _pack_group(group: pa.Table) -> pa.Table:
    return _packed(*_whole_vectors(group["vec_id"].combine_chunks(), group["embedding"].combine_chunks()))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            part = batch.slice(i, SLICE)
            yield from _packed(*_whole_vectors(part["vec_id"], part["embedding"])).to_batches()


def _segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The components by descending impact, and the length of what then is left."""
    size = np.abs(vectors)
    edges = np.quantile(size, np.arange(LEVELS - 1, 0, -1) / LEVELS) if vectors.size else np.zeros(LEVELS - 1)
    above = np.inf
    for edge in [*edges, -1.0]:
        rest = np.where(size <= edge, vectors, 0.0)
        yield np.where((size > edge) & (size <= above), vectors, 0.0), np.sqrt((rest ** 2).sum(axis=1))
        above = edge


def _search(row: dict, k: int) -> pa.RecordBatch:
    ids, asked = unpack(row["ids"], "<i8"), unpack(row["query_ids"], "<i8")
    width = max(row["size"], row["query_size"])
    vectors, queries = (np.pad(unpack(row[name], "<f8").reshape(len(own), -1), ((0, 0), (0, width - row[size])))
                        for name, own, size in (("vectors", ids, "size"), ("queries", asked, "query_size")))
    own = asked[:, None] == ids
    reach = np.sqrt((queries ** 2).sum(axis=1))[:, None] * (1 + 1e-9)
    scores = np.zeros((len(asked), len(ids)))
    for segment, left in _segments(vectors):
        scores += queries @ segment.T
        slack = reach * left
        sure = np.where(own, -np.inf, scores - slack)
        least = np.partition(sure, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
        possible = (scores + slack >= least) & ~own
        if possible.sum() <= 4 * k * len(asked):
            break
    query, match = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0), *(
        np.einsum("ij,ij->i", queries[query[i:i + 100_000]], vectors[match[i:i + 100_000]])
        for i in range(0, len(query), 100_000))])
    order = np.lexsort((ids[match], -exact, query))
    query, match, exact = query[order], match[order], exact[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return pa.record_batch({"query_id": asked[query[best]], "vec_id": ids[match[best]],
                            "score": exact[best].astype(np.int64)})
