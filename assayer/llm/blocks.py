"""Texts as numpy arrays, and their exchange between Spark tasks in packed blocks.

Documents are dealt into blocks by a hash of their id.  A task holds one block
at a time: all its texts in one byte array, with words, hashes and windows as
further arrays.  What blocks send each other travels as compressed arrays in
binary columns, a row for each pair of sender and receiver, which costs Spark
little per value and makes about as many rows as a shuffle has segments.  The
number of blocks follows ``spark.sql.shuffle.partitions``, so a cluster sized for
its data keeps blocks of a few megabytes.  Receivers are whole partitions, whose
arrays come in parts that are worked on one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 4
PARTS = 4  # of what a receiver gets

# Random 64-bit values per byte and an odd multiplier for polynomial hashes.
_BYTES = np.frombuffer(hashlib.shake_256(b"byte values").digest(256 * 8), "<u8").copy()
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}
_SPAN_SLICE = 1 << 18  # values hashed at once, so that they stay in the processor's cache

# White space that ends a word: space, and tab to carriage return.
SPACE_BREAKS = np.ones(256, bool)
SPACE_BREAKS[[0x20, *range(0x09, 0x0E)]] = False


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_count(spark: SparkSession) -> int:
    return BLOCKS_PER_PARTITION * bucket_count(spark)


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def in_blocks(documents: DataFrame, blocks: int, *columns: str) -> DataFrame:
    """Documents that have an id, with the number of their block."""
    named = documents.select("doc_id", "text", *columns).where("doc_id IS NOT NULL")
    return named.select(block_of(F.col("doc_id"), blocks).alias("block"), "*")


def one_per_id(table: pa.Table) -> pa.Table:
    """Sorted by id; of rows that share one, the row with the greatest text."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].to_numpy()
    if not len(ids):
        return table
    last = np.append(ids[1:] != ids[:-1], True)
    return table if last.all() else table.filter(pa.array(last))


def text_arrays(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):  # no chunk at all, or too much for one
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``most`` bytes of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // most)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray = SPACE_BREAKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[1:] > offsets[:-1]]
    ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * len(known)), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any short span follows.

    Long spans of certain patterns can clash, whatever the base; ``sequence_hash``
    is for those.
    """
    values = _BYTES[values] if values.dtype == np.uint8 else values
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((prefix[ends] - prefix[starts]) * _power(_INVERSE, len(prefix))[starts])


def run_hash(prefix: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """``span_hash`` of each run of ``width`` neighbouring pieces, which the bounds part."""
    sums = prefix[bounds]
    return mixed((sums[width:] - sums[:-width]) * _power(_INVERSE, len(prefix))[bounds[:-width]])


def sequence_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's values, for spans of any length; they may overlap.

    Each place in a span has a random factor of its own, so that no pattern of
    values makes two spans clash.
    """
    sizes = ends - starts
    before = np.append(0, np.cumsum(sizes))
    sums = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(before, np.arange(0, before[-1], _SPAN_SLICE)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        first = before[a:b] - before[a]
        place = np.arange(before[b] - before[a]) - np.repeat(first, sizes[a:b])
        own = values[np.repeat(starts[a:b], sizes[a:b]) + place]
        own = _BYTES[own] if own.dtype == np.uint8 else own
        factors = mixed(np.arange(1, sizes[a:b].max(initial=0) + 1, dtype=np.uint64)) | np.uint64(1)
        running = np.append(np.uint64(0), np.cumsum(own * factors[place], dtype=np.uint64))
        sums[a:b] = running[first + sizes[a:b]] - running[first]
    return mixed(sums)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole 64-bit range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def take_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans' values one after another."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(blob: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), kind)


def unpacked(column: pa.ChunkedArray, kind: str, width: int = 1) -> np.ndarray:
    """The arrays of all rows side by side; with a width, each holds so many lines."""
    parts = [unpack(blob.as_py(), kind).reshape(width, -1) for blob in column]
    joined = np.concatenate([np.zeros((width, 0), kind), *parts], axis=1)
    return joined[0] if width == 1 else joined


def senders(group: pa.Table, column: str, width: int) -> np.ndarray:
    """The sending block of each value that ``unpacked`` returns."""
    sizes = [zstandard.frame_content_size(blob.as_py()) // (8 * width) for blob in group[column]]
    return np.repeat(group["block"].to_numpy(), sizes)


def packed_rows(rows: list[tuple], schema: str) -> pa.Table:
    """Rows of whole numbers and packed arrays as a table of the given schema."""
    fields = [field.split() for field in schema.split(",")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
             "array<binary>": pa.list_(pa.binary())}
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind])
                     for (name, kind), column in zip(fields, columns, strict=True)})


def by_receiver(receivers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each receiver that occurs, with the places of its values in their order."""
    if not len(receivers):
        return
    order = np.argsort(receivers, kind="stable")
    found, first = np.unique(receivers[order], return_index=True)
    for receiver, places in zip(found, np.split(order, first[1:]), strict=True):
        yield int(receiver), places


def in_parts(keys: np.ndarray, buckets: int, *packers: Callable[[np.ndarray], bytes]) -> Iterator[tuple]:
    """Each bucket that has keys, and for each packer the bucket's parts.

    Equal keys come to the same part; a packer gets the places of a part's keys.
    """
    nowhere = np.zeros(0, np.int64)
    parts = dict(by_receiver(keys % np.uint64(buckets * PARTS)))
    for bucket in sorted({part // PARTS for part in parts}):
        own = [parts.get(bucket * PARTS + i, nowhere) for i in range(PARTS)]
        yield bucket, *([packer(at) for at in own] for packer in packers)


def part_of(group: pa.Table, part: int, *columns: str) -> pa.Table:
    return pa.table({"block": group["block"]}
                    | {name: pc.list_element(group[name], part) for name in columns})


def runs_of(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive places of one owner."""
    breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)) + 1
    if not len(place):
        return breaks, breaks
    return np.append(0, breaks), np.append(breaks, len(place)) - 1


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in any of the runs."""
    edges = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(edges[:length]) > 0


def byte_groups(data: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each place, as one number."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,)) if len(data) > 7 else np.zeros(0, np.uint64)


def group_steps(width: int) -> list[int]:
    """Places of the eight-byte groups that together cover ``width`` bytes."""
    return [*range(0, width - 8, 8), width - 8]


def window_hash(values: np.ndarray, steps: list[int], at: np.ndarray) -> np.ndarray:
    key = np.zeros(len(at), np.uint64)
    for s in steps:
        key = (key + values[at + s]) * np.uint64(_BASE)
        key ^= key >> np.uint64(31)
    return key


def stretches(windows: np.ndarray, least: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of neighbours with one minimiser and one owner."""
    if not len(windows):
        return windows, windows
    breaks = np.flatnonzero((np.diff(windows) != 1) | (np.diff(least[windows]) != 0)
                            | (np.diff(owner[windows]) != 0)) + 1
    return windows[np.append(0, breaks)], windows[np.append(breaks, len(windows)) - 1]


def has_earlier_copy(*values: np.ndarray) -> np.ndarray:
    """Rows that equal another in all values but the last, which is greater."""
    *same, rank = values
    if not len(rank):
        return np.zeros(0, bool)
    order = np.lexsort(values[::-1])
    new = np.append(True, np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in same]))
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    known = np.empty(len(order), bool)
    known[order] = rank[order] > rank[order[lead]]
    return known


def seen_earlier(values: np.ndarray, steps: list[int], at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each window, whether an equal one has a lower rank.

    A window that begins at ``i`` consists of ``values[i + s]`` for each step.
    Windows are sorted by a hash; neighbours count as equal only if all their
    values are, and a clash of hashes makes the sort use the values themselves.
    """
    if not len(at):
        return np.zeros(0, bool)
    key = window_hash(values, steps, at)
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    one, two = at[order[same]], at[order[same + 1]]
    if any((values[one + s] != values[two + s]).any() for s in steps):
        order = np.lexsort([values[at + s] for s in steps])
        one, two = at[order[:-1]], at[order[1:]]
        same = np.flatnonzero(np.logical_and.reduce([values[one + s] == values[two + s] for s in steps]))
    new = np.ones(len(at), bool)
    new[same + 1] = False
    first = np.flatnonzero(new)
    ranks = rank[order]
    lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(at))))
    out = np.empty(len(at), bool)
    out[order] = ranks > lowest
    return out
