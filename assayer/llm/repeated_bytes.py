"""Remove byte strings that the corpus already holds earlier, by a sorted sample of suffixes.

A suffix array would sort every suffix of the corpus, but strings of ``width``
bytes need their order only to that depth.  So the suffixes are sampled by a
difference cover: whatever the places of two equal strings, some suffix inside
both is sampled at the same distance from their starts.

1. The sampled suffixes get names, from their first bytes, and are sorted.
   Neighbours with the same name show where anything may repeat.
2. The remaining suffixes matter only next to such a name.  Those are merged
   into one order by their first ``width`` bytes, in buckets, and each is
   compared with its neighbour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import (
    PARTS, block_count, bucket_count, by_receiver, byte_groups, covered, group_steps,
    has_earlier_copy, in_blocks, in_parts, mixed, one_per_id, pack, packed_rows, part_of,
    runs_of, seen_earlier, senders, sequence_hash, sliding_min, stretches, take_spans,
    text_arrays, unpack, unpacked, window_hash)

WIDTH = 100

# Every whole number is a difference of two of these, modulo 57.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
MODULUS = 57

_NAMES = "bucket int, block int, names binary"
_REPEATED = "block int, names binary"
_STRETCHES = "bucket int, block int, stretches array<binary>, text array<binary>"
_RUNS = "block int, runs binary"
_KEPT = "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"


def byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes, those removed and the digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_bytes(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the bytes of ``width``-byte strings that also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one; strings may overlap and are judged on the texts as given.  Returns
    doc_id, text (the UTF-8 bytes left, which may cut characters), n_bytes,
    n_removed and n_spans, the number of gaps.  A null text is empty; rows
    without an id are left out, and of rows that share an id the one with the
    greatest text counts.  ``width`` must be at least 72.
    """
    if width < MODULUS + 15:
        raise ValueError(f"width must be at least {MODULUS + 15}")
    buckets = bucket_count(documents.sparkSession)
    texts = in_blocks(documents, block_count(documents.sparkSession))

    def name(group: pa.Table) -> pa.Table:
        return _name(group, width, buckets)

    def send(group: pa.Table, names: pa.Table) -> pa.Table:
        return _send(group, names, width, buckets)

    def repeats(group: pa.Table) -> pa.Table:
        found = [_repeats(part_of(group, i, "stretches", "text"), width) for i in range(PARTS)]
        runs, sender = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
        return packed_rows([(block, pack(runs[:, at])) for block, at in by_receiver(sender)], _RUNS)

    names = (texts.groupBy("block").applyInArrow(name, _NAMES)
             .groupBy("bucket").applyInArrow(_repeated_names, _REPEATED))
    found = (texts.groupBy("block").cogroup(names.groupBy("block")).applyInArrow(send, _STRETCHES)
             .groupBy("bucket").applyInArrow(repeats, _RUNS))
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut, _KEPT)


def _sampled_names(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled places of a block's bytes, and a hash of the bytes that follow each."""
    depth = width - MODULUS + 1
    places = (np.arange(0, len(data), MODULUS)[:, None] + np.array(COVER)).ravel()
    places = places[places + depth <= len(data)]
    return places, mixed(window_hash(byte_groups(data), group_steps(depth), places))


def _name(group: pa.Table, width: int, buckets: int) -> pa.Table:
    """The names of a block's sample, sorted; at most two of each need to travel."""
    block = group["block"][0].as_py()
    data, _ = text_arrays(one_per_id(group)["text"])
    names = np.sort(_sampled_names(data, width)[1])
    names = names[np.append(np.ones(min(2, len(names)), bool), names[2:] != names[:-2])]
    return packed_rows([(bucket, block, pack(_short(names[at], buckets)))
                        for bucket, at in by_receiver(names % np.uint64(buckets))], _NAMES)


def _short(names: np.ndarray, buckets: int) -> np.ndarray:
    """Names as 32 bits, enough within a bucket: a clash only adds suffixes to compare."""
    return (names // np.uint64(buckets)).astype("<u4")


def _repeated_names(group: pa.Table) -> pa.Table:
    """For each sender, its names that occur more than once; the bucket is added in front.

    All senders' names are sorted once, so the work does not grow with their number.
    """
    names = [unpack(blob.as_py(), "<u4") for blob in group["names"]]
    every = np.concatenate(names)
    order = np.argsort(every, kind="stable")
    same = np.flatnonzero(every[order[1:]] == every[order[:-1]])
    twice = np.zeros(len(every), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    bucket = np.uint64(group["bucket"][0].as_py()) << np.uint64(32)
    parts = np.split(twice, np.cumsum([len(own) for own in names])[:-1])
    return packed_rows([(block.as_py(), pack(bucket | np.unique(own[again]).astype("<u8")))
                        for block, own, again in zip(group["block"], names, parts, strict=True)], _REPEATED)


def _send(group: pa.Table, names: pa.Table, width: int, buckets: int) -> pa.Table:
    """The suffixes around repeated names, as stretches of text for each bucket.

    Neighbouring suffixes whose first bytes share a minimiser travel together.
    Of equal stretches in a block only the first travels with its text.
    """
    if not len(group) or not len(names):
        return packed_rows([], _STRETCHES)
    block, group = group["block"][0].as_py(), one_per_id(group)
    ids = group["doc_id"].to_numpy()
    data, offsets = text_arrays(group["text"])
    places, own = _sampled_names(data, width)
    code = (own % np.uint64(buckets)) << np.uint64(32) | _short(own, buckets)
    places = places[np.isin(code, unpacked(names["names"], "<u8"))]
    if len(data) < width:
        return packed_rows([], _STRETCHES)
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
    windows = len(data) - width + 1
    near = covered(windows, np.clip(places - MODULUS + 1, 0, windows), np.clip(places + 1, 0, windows))
    near &= owner[:windows] == owner[width - 1:]
    groups = byte_groups(data)
    least = sliding_min(mixed(groups[:-8] + mixed(groups[8:])), width - 15)
    first, last = stretches(np.flatnonzero(near), least, owner)
    sizes = last - first + width
    known = has_earlier_copy(sequence_hash(data, first, first + sizes), sizes,
                             groups[first], groups[first + sizes - 8], first)
    sent = np.stack([ids[owner[first]], first - offsets[owner[first]], sizes, np.where(known, 0, sizes)])
    parts = in_parts(least[first], buckets, lambda at: pack(sent[:, at]),
                     lambda at: pack(take_spans(data, first[at], sent[3, at])))
    return packed_rows([(bucket, block, *blobs) for bucket, *blobs in parts], _STRETCHES)


def _repeats(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of bytes whose strings also start earlier, and their senders."""
    docs, firsts, lengths, sizes = unpacked(group["stretches"], "<i8", 4)
    data = unpacked(group["text"], "u1")
    rank = np.empty(len(docs), np.int64)
    rank[np.lexsort((firsts, docs))] = np.arange(len(docs))
    windows = np.where(sizes > 0, lengths - width + 1, 0)
    owner = np.repeat(np.arange(len(docs)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    again = seen_earlier(byte_groups(data), group_steps(width), (np.cumsum(sizes) - sizes)[owner] + place,
                         rank[owner] << 32 | place)
    owner, place = owner[again], place[again]
    first, last = runs_of(owner, place)
    known = np.flatnonzero(sizes == 0)
    source = np.append(owner[first], known)
    runs = np.stack([docs[source], firsts[source] + np.append(place[first], 0 * known),
                     firsts[source] + np.append(place[last] + width, lengths[known])])
    return runs, senders(group, "stretches", 4)[source]


def _cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    """The block's documents without the bytes in any of the runs."""
    texts = one_per_id(texts)
    ids = texts["doc_id"].to_numpy()
    data, offsets = text_arrays(texts["text"])
    docs, first, end = unpacked(found["runs"], "<i8", 3)
    shift = offsets[np.searchsorted(ids, docs)]
    removed = covered(len(data), shift + first, shift + end)
    gaps = removed.copy()
    gaps[1:] &= ~removed[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    gaps[begins] = removed[begins]
    before = np.append(0, np.cumsum(removed))[offsets]
    rest, at = data[~removed].tobytes(), offsets - before
    return pa.table({
        "doc_id": ids, "text": pa.array([rest[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
        "n_bytes": np.diff(offsets), "n_removed": np.diff(before),
        "n_spans": np.diff(np.append(0, np.cumsum(gaps))[offsets])})
