"""Mine hard negatives: vectors of another label that come close to a true match.

The index holds vectors in slices, and of each vector's segments the mean and the
deviation.  Over a segment, an inner product is the product of the means, give or
take the product of the deviations.  Summed over long segments these bounds rule
many vectors out for every anchor of a block; the others are bounded again by
shorter segments, and what is left at the end is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.blocks import block_of, pack, packed_rows, unpack
from assayer.session import scratch_path

SCALE = 256
SEGMENTS = (64, 16, 4)  # components in a segment, by turns
SLICE = 4096  # vectors that are searched together
ANCHORS = 512  # anchors, or pairs of anchor and positive, that search together

_SLICES = "ids binary, labels binary, vectors binary, summaries array<binary>"
_ASKED = "anchors binary, positives binary, limits binary, own_labels binary, queries binary, outlines array<binary>"
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with each seventh vector's label moved on by one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn(
        "label", F.expr("IF(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score well below it.

    Both tables have vec_id, embedding and label.  A component x counts as the whole
    number floor(256 x), and a score is an inner product; it must stay below 2^53.
    An anchor's positives are its best other vectors of the same label.  A negative
    has another label and from ``least`` to ``most`` percent of the positive's score.
    Equal scores go by vec_id.  Returns anchor_id, positive_id, rank (from 1, among
    the negatives returned), negative_id, positive_score and negative_score.

    Rows without an id, a label or a vector, or with a component that is null or not
    finite, take no part; a short vector counts as zero beyond its end.  Anchors
    without a positive, and positives without a negative, have no row.  Of anchors
    that share an id the greatest in label and vector is used.  Other rows that share
    one each fill a place among the best, but make one positive, of their best score.

    Anchors and their positives are packed in blocks, each of which visits every slice.
    """
    spark = vectors.sparkSession
    vectors = _whole(vectors)
    anchors = _whole(anchors).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(width, anchors.agg(F.max(F.size("embedding"))).first()[0] or 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                yield from _slice(batch.slice(i, SLICE), width).to_batches()

    path = scratch_path(spark, "segment-index")
    vectors.select("vec_id", "label", "embedding").mapInArrow(index, _SLICES).write.parquet(path)
    slices = spark.read.parquet(path)
    any_score = anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(-1).cast("long").alias("positive_id"), "label", "embedding",
                               F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    matches = _search(slices, any_score, width, positives, same_label=True)
    matches = matches.groupBy("anchor_id", F.col("vec_id").alias("positive_id")).agg(F.max("score").alias("positive_score"))
    matches.write.parquet(f"{path}-positives")
    matches = spark.read.parquet(f"{path}-positives")
    # Below zero, no score lies between the two shares of the positive's.
    between = (matches.where("positive_score >= 0").join(anchors, matches["anchor_id"] == anchors["vec_id"])
               .select("anchor_id", "positive_id", "label", "embedding",
                       F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
                       F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")))
    found = _search(slices, between, width, negatives, same_label=False)
    return found.join(matches, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _whole(vectors: DataFrame) -> DataFrame:
    def fine(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.forall("embedding", fine)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The scaled vectors, with zeros up to the given width."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width))
    owner = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix[owner, place] = np.floor(SCALE * vectors.flatten().to_numpy())
    return matrix


def segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each length of segment, the means and then the deviations of all segments.

    Means are scaled so that their products are those of whole segments.  Deviations
    are a little too large, which makes up for rounding.
    """
    summaries, slack = [], 1e-6 * np.linalg.norm(vectors, axis=1)[:, None]
    for length in SEGMENTS:
        cut = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).reshape(len(vectors), -1, length)
        means = cut.mean(axis=2)
        deviations = np.linalg.norm(cut - means[:, :, None], axis=2) + slack
        summaries.append(np.concatenate([means * np.sqrt(length), deviations], axis=1))
    return summaries


def _slice(rows: pa.RecordBatch | pa.Table, width: int) -> pa.Table:
    vectors = _matrix(rows["embedding"], width)
    packed = pack(rows["vec_id"].to_numpy()), pack(rows["label"].to_numpy()), pack(vectors)
    return packed_rows([(*packed, list(map(pack, segment_summaries(vectors))))] if len(rows) else [], _SLICES)


def _search(slices: DataFrame, asked: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """For each row asked, the k best vectors whose score lies from low to high, and their rank."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        vectors = _matrix(rows["embedding"].combine_chunks(), width)
        limits = np.stack([rows["low"].to_numpy(), rows["high"].to_numpy()])
        return packed_rows([(pack(rows["anchor_id"].to_numpy()), pack(rows["positive_id"].to_numpy()), pack(limits),
                             pack(rows["label"].to_numpy()), pack(vectors), list(map(pack, segment_summaries(vectors))))], _ASKED)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _best(row, width, k, same_label)

    blocks = max(1, -(-asked.count() // ANCHORS))
    packed = (asked.withColumn("block", block_of(F.struct("anchor_id", "positive_id"), blocks))
              .groupBy("block").applyInArrow(pack_block, _ASKED))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (slices.crossJoin(packed).mapInArrow(search, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _best(row: dict, width: int, k: int, same_label: bool) -> pa.RecordBatch:
    ids, labels, vectors = unpack(row["ids"], "<i8"), unpack(row["labels"], "<i8"), unpack(row["vectors"], "<f8")
    anchors, own_labels, queries = (unpack(row["anchors"], "<i8"), unpack(row["own_labels"], "<i8"),
                                    unpack(row["queries"], "<f8").reshape(-1, width))
    low, high = unpack(row["limits"], "<f8").reshape(2, -1, 1)
    able = ((own_labels[:, None] == labels) == same_label) & (anchors[:, None] != ids)
    left = np.arange(len(ids))
    for outline, summary in zip(row["outlines"], row["summaries"], strict=True):
        outline, summary = (unpack(outline, "<f8").reshape(len(anchors), -1), unpack(summary, "<f8").reshape(len(ids), -1))
        half = outline.shape[1] // 2
        middle = outline[:, :half] @ summary[left, :half].T
        reach = outline[:, half:] @ summary[left, half:].T
        sure = np.where(able & (middle - reach >= low) & (middle + reach <= high), middle - reach, -np.inf)
        enough = np.partition(sure, -k, axis=1)[:, -k, None] if k < len(left) else -np.inf
        able &= (middle + reach >= np.maximum(low, enough)) & (middle - reach <= high)
        some = able.any(axis=0)
        able, left = able[:, some], left[some]
    scores = queries @ vectors.reshape(len(ids), width)[left].T
    asked, match = np.nonzero(able & (scores >= low) & (scores <= high))
    order = np.lexsort((ids[left[match]], -scores[asked, match], asked))
    asked, match = asked[order], match[order]
    first = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
    asked, match = asked[first], match[first]
    return pa.record_batch({"anchor_id": anchors[asked], "positive_id": unpack(row["positives"], "<i8")[asked],
                            "vec_id": ids[left[match]], "score": scores[asked, match].astype(np.int64)})
