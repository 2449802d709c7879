"""Choose documents that read like good text, by importance resampling.

Two generative models count hashed n-grams: one of the target, documents that
were labelled good, and one of the raw text, all documents.  A document's weight
is the ratio of its probabilities under the two.  Gumbel noise added to the log
weights turns the highest keys into a sample without replacement, in which a
document's chance follows its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import mixed, prefix_hash, span_hash, text_arrays, text_slices
from assayer.operators.ranking import with_global_rank
from assayer.session import scratch_path

BUCKETS = 1 << 14
SLICE = 1 << 18  # bytes of text whose grams are counted at once; arrays for more would stay in a worker's memory
MOST_TARGETS = 20_000  # labelled documents that the target's model counts, at most
RECALL = 0.999  # share of the documents labelled good whose weight must suffice
STANDARD_GRAMS = 1000  # length to which weights are scaled, so that long and short texts compare
SEED = 11

# Kinds of byte: 0 white space, 1 letters, digits and everything outside ASCII, 2 other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its weight and whether the sample of good text has it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, sign and pair of neighbours, and the number before each text.

    A pair of equal neighbours counts as one and the same gram, whatever the word.
    """
    data, offsets = text_arrays(texts)
    kind = _KIND[data]
    new = np.append(True, kind[1:] != kind[:-1])[:len(kind)]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    inside = kind[starts] > 0
    starts, ends = starts[inside], ends[inside]
    before = np.searchsorted(starts, offsets)
    words = span_hash(prefix_hash(data), starts, ends)
    pairs = np.where(words[:-1] == words[1:], np.uint64(1), mixed(words[:-1] + mixed(words[1:])))
    last = np.zeros(len(words), bool)
    last[before[1:][np.diff(before) > 0] - 1] = True
    both = np.stack([words, np.append(pairs, np.uint64(0))[:len(words)]], axis=1)
    both[last, 1] = words[last]
    return (both % np.uint64(BUCKETS)).astype(np.int64).ravel(), 2 * before


def resample(documents: DataFrame, labels: DataFrame, recall: float = RECALL) -> DataFrame:
    """Every document with its log weight, and kept: whether the sample has it.

    ``labels`` has doc_id and quality (1 is good).  The sample is as large as the
    number of documents that weigh at least as much as all but ``1 - recall`` of
    the half of those labelled good that did not shape the weights.  A text without words weighs 0; without any good label
    every document stays.  Rows without an id are left out, and each row of a
    repeated id counts.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    # One half of the good documents makes the target's model, the other sets the bar.
    half = F.xxhash64("doc_id", F.lit(SEED))
    chosen = good.where(half >= 0).orderBy(half, "doc_id").limit(MOST_TARGETS).collect()
    ratio = _log_ratio(texts, np.array([row.doc_id for row in chosen], np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            buckets, before = grams(batch["text"])
            sums = np.append(0.0, np.cumsum(ratio[buckets]))
            weight = STANDARD_GRAMS * np.diff(sums[before]) / np.maximum(np.diff(before), 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "weight": weight})

    path = scratch_path(spark, "weights")
    texts.mapInArrow(weigh, "doc_id long, weight double").write.parquet(path)
    weights = spark.read.parquet(path)
    least = weights.join(good.where(half < 0), "doc_id").agg(F.percentile_approx("weight", 1 - recall, 100_000)).first()[0]
    size = weights.where(F.col("weight") >= (float("-inf") if least is None else least)).count()
    ranked = with_global_rank(weights.withColumn("key", F.col("weight") + _gumbel()), [F.desc("key"), "doc_id"])
    return ranked.select("doc_id", "weight", (F.col("rank") < size).alias("kept"))


def _gumbel() -> Column:
    """Noise that a document gets again when its row is computed again."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED + 1)), 12)
    return -F.log(-F.log((bits + 0.5) / F.lit(float(1 << 52))))


def _log_ratio(texts: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Log probability of each bucket in the target, less that in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in text_slices(batches, SLICE):
            buckets, before = grams(batch["text"])
            chosen = np.repeat(np.isin(batch["doc_id"].to_numpy(), targets), np.diff(before))
            sums += [np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[chosen], minlength=BUCKETS)]
        yield pa.record_batch({"bucket": np.arange(BUCKETS, dtype=np.int32), "every": sums[0], "target": sums[1]})

    counts = np.ones((2, BUCKETS))
    for row in (texts.mapInArrow(count, "bucket int, every long, target long").groupBy("bucket")
                .agg(F.sum("every").alias("every"), F.sum("target").alias("target")).collect()):
        counts[:, row.bucket] += row.every, row.target
    if not len(targets):
        return np.zeros(BUCKETS)
    every, target = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - every
