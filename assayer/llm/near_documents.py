"""Near-duplicate documents by MinHash with tensored keys.

A plain banding of 100 tables with four MinHash values each would compute 400
values.  Here two collections of ten pairs are computed, 40 values, and every
pair of the one combined with every pair of the other names a table's key.  Two
documents that share three quarters of their shingles have an equal key with a
probability above 0.999, closer ones with more.  A document travels once for each
pair of the first collection; those of the second are combined with it on arrival.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import SPACE_BREAKS, mixed, prefix_hash, sequence_hash, span_hash, text_arrays, word_spans
from assayer.llm.similar_sets import similar_groups

SHINGLE_WORDS = 5
COLLECTION = 10  # pairs of MinHash values in each of the two collections

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shingles, the first document of its group, and whether it stays."""
    return near_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def near_documents(documents: DataFrame) -> DataFrame:
    """Every document with the smallest doc_id of its group of near copies.

    Returns doc_id, n_shingles, component_id and kept, true for the one document
    of each group that stays.  Shingles are five consecutive words in lower case
    (A to Z); a shorter text is one shingle.  A null text, or one without words,
    has none and is like no other.  Rows without an id are left out; rows that
    share an id and text are one document.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("item"), "text")
    return similar_groups(texts, word_shingles, 4 * COLLECTION, pair_keys, tensored=COLLECTION).select(
        F.col("item").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.col("leader").alias("component_id"), (F.col("item") == F.col("leader")).alias("kept"))


def word_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle, and the number of shingles before each text."""
    data, offsets = text_arrays(texts)
    data = _LOWER[data]
    starts, ends, before = word_spans(data, offsets, SPACE_BREAKS)
    words = sequence_hash(data, starts, ends)
    sizes = np.diff(before)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    sums = np.append(0, np.cumsum(counts))
    first = np.arange(sums[-1]) + np.repeat(before[:-1] - sums[:-1], counts)
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(before[1:], counts))
    prefix = prefix_hash(words)
    return mixed(span_hash(prefix, first, last) + (last - first).astype(np.uint64)), sums


def pair_keys(values: np.ndarray) -> np.ndarray:
    """A key for each pair of the first collection."""
    pairs = mixed(values).reshape(-1, 2, COLLECTION, 2)[:, 0]
    return mixed(pairs[..., 0] + mixed(pairs[..., 1] + np.arange(COLLECTION, dtype=np.uint64)))
