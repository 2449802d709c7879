"""Find benchmark phrases in documents through a positional inverted index.

The index holds, for each slice of the documents, the places of every word.  It
is spread over the cluster by documents, so a phrase is looked up everywhere and
no word's list has to meet in one task.  A lookup starts from the places of the
phrase's rarest word and keeps those at which the next rarest words also stand
at their distance, until the phrase is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import (
    pack, packed_rows, sequence_hash, text_arrays, text_slices, unpack, word_spans)
from assayer.session import scratch_path

PHRASE_WORDS = 10

# Bytes of words: digits, small letters and everything outside ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_INDEX = "docs binary, sizes binary, terms binary, counts binary, places binary"
_PHRASES = "items binary, phrases binary"
_MATCHES = "doc_id long, item_id long, first int, last int"


def leak_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in benchmark phrases, and the items found."""
    index = stored_index(spark.read.parquet(f"{folder}/documents.parquet"))
    return leaks(index, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def stored_index(documents: DataFrame) -> DataFrame:
    """The positional index of the documents, written to the shared scratch folder."""
    path = scratch_path(documents.sparkSession, "positional-index")
    positional_index(documents).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def positional_index(documents: DataFrame) -> DataFrame:
    """One row for each slice of the documents: its words' fingerprints and places.

    Words are runs of letters, digits and characters outside ASCII, in lower
    case.  A null text has none; rows without an id are left out.
    """
    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_index, _INDEX)


def leaks(index: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """Every indexed document with its benchmark items.

    Returns doc_id, n_words, n_hit (words inside a phrase of any item) and items
    (the distinct item_id found, empty if none).  Rows that share a doc_id or an
    item_id count as one.
    """
    found = (phrase_matches(index, items, words).groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items"),
        F.collect_set(F.struct("first", "last")).alias("runs"))
        .select("doc_id", "items", F.size(F.array_distinct(F.flatten(F.transform(
            "runs", lambda run: F.sequence(run["first"], run["last"]))))).cast("long").alias("n_hit")))
    sizes = index.mapInArrow(_sizes, "doc_id long, n_words long").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def phrase_matches(index: DataFrame, items: DataFrame, words: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Where phrases of the items occur: doc_id, item_id, first and last word.

    Each run of ``words`` consecutive words of an item is a phrase; a shorter
    item is one phrase, and one without words or id has none.  With a ``slack``,
    words may stand that many places away from where the phrase has them.
    Overlapping matches of one item are joined.  Items are packed in blocks,
    one for each batch that Spark reads, and each block is looked up in each
    slice of the index.
    """
    packed = (items.select("item_id", "text").where("item_id IS NOT NULL")
              .mapInArrow(lambda batches: _phrases(batches, words), _PHRASES))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return _look_up(batches, slack)

    return index.crossJoin(packed).mapInArrow(look_up, _MATCHES)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of each word, and the number of words before each text."""
    data, offsets = text_arrays(texts)
    data = _LOWER[data]
    starts, ends, before = word_spans(data, offsets, _IN_WORD)
    return sequence_hash(data, starts, ends), before


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, before = _words(batch["text"])
        order = np.argsort(words, kind="stable")
        terms, counts = np.unique(words[order], return_counts=True)
        arrays = (batch["doc_id"].to_numpy(), np.diff(before), terms, counts.astype("<i4"), order.astype("<i4"))
        yield from packed_rows([tuple(map(pack, arrays))], _INDEX).to_batches()


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, sizes in zip(batch["docs"], batch["sizes"], strict=True):
            yield pa.record_batch({"doc_id": unpack(docs.as_py(), "<i8"), "n_words": unpack(sizes.as_py(), "<i8")})


def _phrases(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Phrases as rows of word fingerprints; the last column is the phrase's length."""
    for batch in text_slices(batches):
        words, before = _words(batch["text"])
        lengths = np.minimum(np.diff(before), most)
        phrases = np.where(lengths > 0, np.diff(before) - lengths + 1, 0)
        owner = np.repeat(np.arange(len(batch)), phrases)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
        within = np.arange(most) < lengths[owner][:, None]
        at = np.where(within, (before[owner] + place)[:, None] + np.arange(most), 0)
        rows = np.column_stack([np.where(within, words[at], 0) if len(at) else np.zeros((0, most), np.uint64),
                                lengths[owner].astype(np.uint64)])
        items = batch["item_id"].to_numpy()[owner].astype("<i8")
        yield from packed_rows([(pack(items), pack(rows))], _PHRASES).to_batches()


def _look_up(batches: Iterator[pa.RecordBatch], slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            items = unpack(row["items"], "<i8")
            if len(items):
                phrases = unpack(row["phrases"], "<u8").reshape(len(items), -1)
                yield _matches(row, items, phrases[:, :-1], phrases[:, -1].astype(np.int64), slack)


def _matches(index: dict, items: np.ndarray, phrases: np.ndarray, lengths: np.ndarray, slack: int) -> pa.RecordBatch:
    docs, sizes = unpack(index["docs"], "<i8"), unpack(index["sizes"], "<i8")
    terms, counts = unpack(index["terms"], "<u8"), unpack(index["counts"], "<i4").astype(np.int64)
    places = unpack(index["places"], "<i4").astype(np.int64)
    postings = np.repeat(np.arange(len(terms)), counts) << 32 | places  # sorted by term, then place
    owner = np.repeat(np.arange(len(docs)), sizes)
    before = np.cumsum(sizes) - sizes

    term = np.minimum(np.searchsorted(terms, phrases), max(0, len(terms) - 1))
    used = np.arange(phrases.shape[1]) < lengths[:, None]
    present = np.flatnonzero((~used | (terms[term] == phrases)).all(axis=1)) if len(terms) else np.zeros(0, int)
    term, used, lengths, items = term[present], used[present], lengths[present], items[present]
    rarity = np.argsort(np.where(used, counts[term] if len(terms) else 0, np.iinfo(np.int64).max), axis=1)

    rows = np.arange(len(items))
    rarest = term[rows, rarity[:, 0]] if len(items) else rows
    lists = counts[rarest] if len(items) else rows
    phrase = np.repeat(rows, lists)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(lists) - lists, lists)
    start = places[(np.cumsum(counts) - counts)[rarest[phrase]] + nth] - rarity[phrase, 0] if len(phrase) else phrase
    for k in range(1, phrases.shape[1]):
        offset = rarity[phrase, k]
        low = np.maximum(start + offset - slack, 0)
        key = term[phrase, offset] << 32
        found = np.searchsorted(postings, key | low)
        near = postings[np.minimum(found, len(postings) - 1)] <= (key | np.maximum(start + offset + slack, 0))
        keep = ~used[phrase, offset] | ((found < len(postings)) & near & (start + offset + slack >= 0))
        phrase, start = phrase[keep], start[keep]
    end = start + lengths[phrase] - 1
    keep = (start >= 0) & (end < len(owner))
    phrase, start, end = phrase[keep], start[keep], end[keep]
    keep = owner[start] == owner[end]
    phrase, start, end = phrase[keep], start[keep], end[keep]

    order = np.lexsort((start, items[phrase]))
    item, start, end = items[phrase[order]], start[order], end[order]
    doc = owner[start]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item))[:len(first)] - 1
    return pa.record_batch({
        "doc_id": docs[doc[first]], "item_id": item[first],
        "first": (start[first] - before[doc[first]]).astype("<i4"), "last": (end[last] - before[doc[first]]).astype("<i4")})
