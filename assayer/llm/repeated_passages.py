"""Remove word passages that an earlier document already holds.

A window is ``width`` consecutive words.  Its minimiser is the smallest hash
among its short word groups, so that neighbouring windows mostly share one and
travel together, as one stretch of text, to the bucket that the minimiser
names.  Equal windows have equal minimisers and meet there, where a sort tells
which of them an earlier document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import (
    PARTS, block_count, bucket_count, by_receiver, covered, has_earlier_copy, in_blocks,
    in_parts, mixed, one_per_id, pack, packed_rows, part_of, runs_of, seen_earlier, senders,
    sequence_hash, sliding_min, stretches, take_spans, text_arrays, unpacked, word_spans)

WINDOW_WORDS = 13
GROUP_WORDS = 3  # words hashed together when a minimiser is chosen

# Stretches: doc_id, first word, words and bytes of each.  Runs: doc_id, first word, end.
_STRETCHES = "bucket int, block int, stretches array<binary>, text array<binary>"
_RUNS = "block int, runs binary"
_KEPT = "doc_id long, text string, n_words long, n_removed long"


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed and the digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of windows that a smaller doc_id also has.

    Returns doc_id, text (the words left, joined by one space), n_words and
    n_removed.  Windows are judged on the texts as given.  A null or empty text
    has no words; rows without an id are left out, and of rows that share an id
    the one with the greatest text counts.
    """
    buckets = bucket_count(documents.sparkSession)
    texts = in_blocks(documents, block_count(documents.sparkSession))

    def send(group: pa.Table) -> pa.Table:
        return _send(group, width, buckets)

    def repeats(group: pa.Table) -> pa.Table:
        found = [_repeats(part_of(group, i, "stretches", "text"), width) for i in range(PARTS)]
        runs, sender = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
        return packed_rows([(block, pack(runs[:, at])) for block, at in by_receiver(sender)], _RUNS)

    found = (texts.groupBy("block").applyInArrow(send, _STRETCHES)
             .groupBy("bucket").applyInArrow(repeats, _RUNS))
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut, _KEPT)


def _send(group: pa.Table, width: int, buckets: int) -> pa.Table:
    """A block's windows as stretches that share a minimiser, packed for each bucket.

    Where a smaller document of the block has the same stretch, all its windows
    are repeats, and only its place travels, without text.  So a passage with
    any number of copies sends its bucket one text from each block.
    """
    block, group = group["block"][0].as_py(), one_per_id(group)
    ids = group["doc_id"].to_numpy()
    data, offsets = text_arrays(group["text"])
    starts, ends, before = word_spans(data, offsets)
    words = sequence_hash(data, starts, ends)
    if len(words) < width:
        return packed_rows([], _STRETCHES)
    span = min(GROUP_WORDS, width)
    groups = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        groups = mixed(groups + words[i:len(groups) + i])
    least = sliding_min(groups, width - span + 1)
    owner = np.repeat(np.arange(len(ids)), np.diff(before))
    whole = np.flatnonzero(owner[:len(least)] == owner[width - 1:])
    first, last = stretches(whole, least, owner)
    last = last + width - 1
    docs, lengths = ids[owner[first]], last + 1 - first
    known = has_earlier_copy(sequence_hash(words, first, last + 1), lengths,
                              words[first], words[last], docs)
    sizes = np.where(known, 0, ends[last] - starts[first])
    sent = np.stack([docs, first - before[owner[first]], lengths, sizes])
    parts = in_parts(least[first], buckets, lambda at: pack(sent[:, at]),
                     lambda at: pack(take_spans(data, starts[first[at]], sizes[at])))
    return packed_rows([(bucket, block, *blobs) for bucket, *blobs in parts], _STRETCHES)


def _repeats(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of words whose windows an earlier document has, and their senders."""
    docs, firsts, lengths, sizes = unpacked(group["stretches"], "<i8", 4)
    data = unpacked(group["text"], "u1")
    starts, ends, before = word_spans(data, np.append(0, np.cumsum(sizes)))
    words = sequence_hash(data, starts, ends)
    windows = np.where(sizes > 0, lengths - width + 1, 0)
    owner = np.repeat(np.arange(len(docs)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    again = seen_earlier(words, list(range(width)), before[owner] + place, docs[owner])
    owner, place = owner[again], place[again]
    first, last = runs_of(owner, place)
    known = np.flatnonzero(sizes == 0)
    source = np.append(owner[first], known)
    runs = np.stack([docs[source], firsts[source] + np.append(place[first], 0 * known),
                     firsts[source] + np.append(place[last] + width, lengths[known])])
    return runs, senders(group, "stretches", 4)[source]


def _cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    """The block's documents without the words in any of the runs."""
    texts = one_per_id(texts)
    ids = texts["doc_id"].to_numpy()
    data, offsets = text_arrays(texts["text"])
    starts, ends, before = word_spans(data, offsets)
    docs, first, end = unpacked(found["runs"], "<i8", 3)
    shift = before[np.searchsorted(ids, docs)]
    removed = covered(len(starts), shift + first, shift + end)
    starts, ends = starts[~removed], ends[~removed]
    spaced = take_spans(np.append(data, np.uint8(32)), starts, ends - starts + 1)
    closing = np.cumsum(ends - starts + 1)
    spaced[closing - 1] = 32
    kept = before - np.append(0, np.cumsum(removed))[before]
    closing = np.append(0, closing)[kept]
    spaced = spaced.tobytes()
    rest = [spaced[a:max(a, b - 1)].decode() for a, b in zip(closing[:-1], closing[1:], strict=True)]
    return pa.table({"doc_id": ids, "text": pa.array(rest, pa.string()),
                     "n_words": np.diff(before), "n_removed": np.diff(before) - np.diff(kept)})
