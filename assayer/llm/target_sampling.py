"""Draw documents that read like a target text, by importance resampling of word runs.

A text's separators shrink to single spaces, so that an overlapped search meets
every word and yields the runs of one to three words that begin there.  Runs are
counted in buckets by checksum, once over all documents and once over the target.
A bucket's gain is the log of its share in the target over its share in the
documents; a document weighs the sum of its gains.  Gumbel noise added to the
weights makes the highest scores a sample without replacement, in which a
document's chance follows its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import text_slices
from assayer.operators.ranking import with_global_rank
from assayer.session import scratch_path

BUCKETS = 10_000

SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# From the start of each word: up to three words, up to two of them, and the word.
RUNS = regex.compile(rb"(?<![^ ])(([^ ]+)(?: [^ ]+)?)(?: [^ ]+)?(?![^ ])")

_RUNS = "doc_id long, n_words long, runs binary"
_COUNTS = "bucket int, n long"
_WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the rank of the twentieth that reads most like the benchmark."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    drawn = draw_like(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
              seed: int = 42) -> DataFrame:
    """Every document with its weight, score and, where it is drawn, its rank from 1.

    ``documents`` has doc_id and text, ``target`` has text.  Words are letters,
    digits and everything outside ASCII, in lower case as far as A to Z go.  Of the
    documents of at least ``least_words`` words, ``percent`` of a hundred are drawn,
    rounded down; equal scores go by doc_id.  Returns doc_id, n_words, n_features
    (its runs, repeats counted), weight (in thousandths), score and rank.

    A null or wordless text has no runs and weighs 0.  Each row of a repeated id
    counts, and all have the same noise; so do rows without an id, which come last
    among equals.  With an empty target, weights only say how common a text's runs are.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "target-sample")
    # The runs are stored, since every document is weighed by what all of them hold.
    (documents.select("doc_id", "text").mapInArrow(_runs, _RUNS)
     .write.option("compression", "zstd").parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(_runs, _RUNS)
    gain = gains(bucket_counts(wanted), bucket_counts(runs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(row.as_buffer(), "<u2") for row in batch["runs"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": batch["n_words"],
                "n_features": np.array([len(x) for x in own], np.int64),
                "weight": np.array([gain[x].sum() for x in own], np.int64)})

    runs.mapInArrow(weigh, _WEIGHTS).withColumn("score", F.col("weight") + noise(seed)).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    able = F.col("n_words") >= least_words
    drawn = weights.where(able).count() * percent // 100
    ranked = with_global_rank(weights, [F.desc(able), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def word_runs(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = SEPARATORS.sub(b" ", (text or "").encode().lower()).strip()
    # At a text's end the longer runs are cut short to ones that are there already.
    found = chain.from_iterable({*run.group(0, 1, 2)} for run in RUNS.finditer(words, overlapped=True))
    sums = np.fromiter(map(crc32, found), np.uint32)
    return words.count(b" ") + 1 if words else 0, (sums % BUCKETS).astype("<u2")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs each bucket has over all rows; one number per bucket comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch["runs"]:
                sums += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=BUCKETS)
        held = np.flatnonzero(sums)
        yield pa.record_batch({"bucket": held.astype(np.int32), "n": sums[held]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in runs.select("runs").mapInArrow(count, _COUNTS).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over that in all, rounded down."""
    wanted, held = float(target.sum()) + BUCKETS, float(every.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted)))
                     for t, s in zip(target.tolist(), every.tolist(), strict=True)], np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, the same whenever a document's row is computed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [word_runs(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": np.array([n for n, _ in found], np.int64),
                               "runs": pa.array([runs.tobytes() for _, runs in found], pa.binary())})
