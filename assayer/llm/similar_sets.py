"""Group texts whose sets of shingles overlap, by shared MinHash keys and exact checks.

Texts with the same set are one from the start.  The others meet where a key of
theirs is equal.  Those whose MinHash values are mostly equal there, directly or
through further texts, are a family.  Within a family all texts are compared by
their whole sets.  A large one is dealt into blocks, every two of which meet in a
cell, so that its comparisons spread over the tasks and no row stands for a pair.
Links within a block are told once, by one of its cells; the others only tell
which groups of their two blocks belong together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.blocks import bucket_count, by_receiver, mixed, pack, packed_rows, text_slices, unpack, unpacked
from assayer.llm.components import connected_components, join_links
from assayer.session import scratch_path

PERCENT = 75  # least size of the overlap, of the united sets
# Least share of equal MinHash values in a family.  Texts that are linked by three
# quarters fall below it with a probability under 0.001.
LEAST_ALIKE = 0.5
TURNS = 256  # texts under a key that each meet all others there, before finer keys
BLOCK = 128  # texts of a family in a block, about
TOGETHER = 64  # texts of small families that are compared in one go, about
COLUMNS = 4096  # shingles that the texts of a cell are compared by at once

FILTER_BITS = 1 << 26  # of the map that keeps texts without a family from travelling, 8 MB

SLICE = 1 << 18  # bytes of text whose shingles are hashed at once, so that they stay in the processor's cache

# The shingles' hashes of all texts, and the number of shingles before each text.
Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# From the MinHash values of each text that has shingles, a row of keys.
Keys = Callable[[np.ndarray], np.ndarray]

_SKETCHES = "item long, size long, content binary, least binary"
_KEYS = "bucket int, items binary, keys binary, marks binary"
_LINKS = "a long, b long"


def minhashes(hashes: np.ndarray, before: np.ndarray, values: int) -> np.ndarray:
    """So many MinHash values of each text that has shingles, a row for each.

    The lower half of a smallest hash is as random as the whole and takes half the room.
    """
    first = before[:-1][np.diff(before) > 0]
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = mixed(np.arange(1, values + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    return np.stack([np.minimum.reduceat(hashes * factor, first).astype("<u2") for factor in factors], axis=1)


def similar_groups(texts: DataFrame, shingles: Shingles, values: int, keys: Keys, percent: int = PERCENT,
                   tensored: int = 0) -> DataFrame:
    """Item, size (of its set) and leader, the smallest item it is linked with.

    ``texts`` has item (a whole number) and text.  Two items are linked if their
    sets overlap by ``percent`` of the united set, or through further items; an
    item without shingles stands alone.  ``keys`` gets so many MinHash ``values``.
    With ``tensored``, texts that share a key must also agree in one of so many last
    pairs of values; these pairs travel with each key and are compared where texts meet.
    """
    spark = texts.sparkSession
    buckets, folder = bucket_count(spark), scratch_path(spark, "similar-sets")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            yield _sketch(batch, shingles, values)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _send(batch, values, keys, buckets).to_batches()

    def relate(group: pa.Table) -> pa.Table:
        return _relate(group, values, percent, tensored)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _cells(batches):
            yield _compare(cells, shingles, percent)

    # Texts with the same set meet once, and only their first one keeps its MinHash values.
    alike = Window.partitionBy("content").orderBy("item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = stored(texts.mapInArrow(sketch, _SKETCHES).withColumn("leader", F.first("item").over(alike))
                  .select("item", "size", "leader", F.when(F.col("item") == F.col("leader"), F.col("least")).alias("least")), "same")
    related = (same.where("length(least) > 0").mapInArrow(send, _KEYS)
               .groupBy("bucket").applyInArrow(relate, _LINKS).distinct())
    families = stored(connected_components(related), "families")
    cells = _dealt(families).join(_mostly_in(texts, families), "item").select("item", "text", F.inline("cells"))
    linked = cells.repartition(buckets, "cell").sortWithinPartitions("cell", "item").mapInArrow(compare, _LINKS).distinct()
    groups = connected_components(linked)
    return same.join(groups, same["leader"] == groups["node"], "left").select(
        "item", "size", F.coalesce("component", "leader").alias("leader"))


def _mostly_in(texts: DataFrame, families: DataFrame) -> DataFrame:
    """The texts that have a family, and few others, without a shuffle of all texts.

    Each member sets one bit of a map of fixed size, whatever the number of members;
    with more of them, more of the other texts pass.
    """
    member = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    bits = (families.select(member.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits")))
    bit = F.pmod(F.xxhash64("item"), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_part"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select("item", "text"))


def _dealt(families: DataFrame) -> DataFrame:
    """Each item with the cells in which it meets all others of its family."""
    large = (families.groupBy("component").count().where(F.col("count") > BLOCK)
             .select("component", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks")

    def cell(other: Column) -> Column:
        number = F.xxhash64("component", F.least("own", other), F.greatest("own", other))
        return F.struct(number.alias("cell"), F.col("own").alias("block"),
                        (other == (F.col("own") + 1) % F.col("blocks")).alias("tells"))

    # A block's texts meet each other in each of its cells.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("own"))
    alone = F.struct(F.xxhash64("component").alias("cell"), F.lit(0).cast("long").alias("block"), F.lit(True).alias("tells"))
    return (families.join(large, "component", "left").withColumn("own", own)
            .select(F.col("node").alias("item"), F.coalesce(F.transform(others, cell), F.array(alone)).alias("cells")))


def _distinct(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of hashes in order, and the number of members before each text."""
    hashes = hashes.copy()
    for a, b in zip(before[:-1], before[1:], strict=True):
        hashes[a:b].sort()
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    new[before[:-1][np.diff(before) > 0]] = True
    return hashes[new], np.append(0, np.cumsum(new))[before]


def _sketch(batch: pa.RecordBatch, shingles: Shingles, values: int) -> pa.RecordBatch:
    hashes, before = shingles(batch["text"])
    least = minhashes(hashes, before, values) if len(hashes) else np.zeros((0, values), "<u2")
    members, before = _distinct(hashes, before)
    # Two sums over a set's members tell it from any other set.
    sums = [np.diff(np.append(np.uint64(0), np.cumsum(mixed(members + salt), dtype=np.uint64))[before])
            for salt in (np.uint64(1), np.uint64(2))]
    sizes, items = np.diff(before), batch["item"].to_numpy()
    order = np.lexsort([items, *sums])
    first = np.ones(len(items), bool)
    first[order[1:]] = np.logical_or.reduce([np.diff(own[order]) != 0 for own in sums])
    # A text without shingles is like no other, so its item stands for its content.
    content = np.where(sizes > 0, sums, np.stack([items.astype(np.uint64), np.zeros(len(items), np.uint64)])).T
    ends = np.append(0, np.cumsum(np.where(first & (sizes > 0), 2 * values, 0))).astype(np.int32)
    return pa.record_batch({
        "item": batch["item"], "size": sizes,
        "content": _binary(np.arange(0, 16 * len(items) + 1, 16, dtype=np.int32), content),
        "least": _binary(ends, least[first[sizes > 0]])})


def _binary(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def _marks(least: np.ndarray) -> np.ndarray:
    """Four bits of each MinHash value, two values in a byte."""
    bits = (mixed(least.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
    return bits[:, ::2] << 4 | bits[:, 1::2]


def _alikeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated overlap of the sets behind two rows of marks; one in 16 marks is equal by chance."""
    differ = one ^ two
    equal = (np.count_nonzero(differ & 15 == 0, axis=1) + np.count_nonzero(differ >> 4 == 0, axis=1)) / (2 * one.shape[1])
    return (16 * equal - 1) / 15


def _send(batch: pa.RecordBatch, values: int, keys: Keys, buckets: int) -> pa.Table:
    """The keys for each bucket, with item, size and marks of its MinHash values."""
    if not len(batch):
        return packed_rows([], _KEYS)
    least = np.frombuffer(b"".join(batch["least"].to_pylist()), "<u2").reshape(-1, values)
    marks, keys = _marks(least), keys(least.astype(np.uint64)).ravel()
    owner = np.repeat(np.arange(len(batch)), len(keys) // len(batch))
    items = np.stack([batch[name].to_numpy() for name in ("item", "size")])
    return packed_rows([(bucket, pack(items[:, owner[at]]), pack((keys[at] // np.uint64(buckets)).astype("<u4")),
                         pack(marks[owner[at]]))
                        for bucket, at in by_receiver(keys % np.uint64(buckets))], _KEYS)


def _relate(group: pa.Table, values: int, percent: int, tensored: int = 0) -> pa.Table:
    """Items that share a key and look alike, each next to the smallest it is connected with here.

    Unlike texts may share a key in any number.  Where they are too many for each to
    meet all others, they meet under finer keys, made from more of their marks.
    """
    items, sizes = unpacked(group["items"], "<i8", 2)
    keys, marks = unpacked(group["keys"], "<u4"), unpacked(group["marks"], "u1").reshape(-1, values // 2)

    def alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[one], sizes[two]) >= percent * np.maximum(sizes[one], sizes[two])
        near[near] = _alikeness(marks[one[near]], marks[two[near]]) >= LEAST_ALIKE
        return near

    found = [np.zeros((2, 0), np.int64)]
    for at, own in _tensored(keys, marks, tensored):
        order, start = _by_key(own)
        row = at[order]
        pairs, family, rest = _meet(row, start, np.arange(len(row)), alike, TURNS)
        found.append(pairs)
        row, start, family = row[rest], start[rest], family[rest]
        for finer in _finer_keys(start, marks[row]):
            order, first = _by_key(finer)
            _, one, of = np.unique(first * len(keys) + family[order], return_index=True, return_inverse=True)
            found.append(_meet(row[order], first, one[of], alike)[0])
    a, b = items[np.concatenate(found, axis=1)]
    links = pa.Table.from_batches(join_links([pa.record_batch({"a": a, "b": b})]))
    return pa.table({"a": links["b"], "b": links["a"]})


def _tensored(keys: np.ndarray, marks: np.ndarray, pairs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of shared keys and, for each of the last pairs of marks, the keys combined with it."""
    if not pairs:
        yield np.arange(len(keys)), keys
        return
    order, start = _by_key(keys)
    at = order[np.bincount(start, minlength=len(keys))[start] > 1]
    for pair in range(-pairs, 0):
        yield at, keys[at].astype(np.uint64) << np.uint64(8) | marks[at, pair]


def _by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each place in it the first with the same key."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(order)])
    return order, np.repeat(first, np.diff(np.append(first, len(order))))


def _finer_keys(start: np.ndarray, marks: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of several marks each, so many that texts linked by three quarters share one.

    Longer keys for larger groups keep the texts under a key few; they miss such a
    pair with a probability under 0.001.
    """
    if not len(start):
        return
    marks = np.concatenate([marks >> 4, marks & 15], axis=1)
    length = int(np.ceil(np.log(np.bincount(start).max()) / np.log(4))) + 1
    equal = PERCENT / 100 + (1 - PERCENT / 100) / 16  # a mark of two such texts
    for nth in range(1, int(np.ceil(np.log(0.001) / np.log(1 - equal ** length))) + 1):
        keys = mixed(start.astype(np.uint64))
        for place in np.argsort(mixed(np.arange(marks.shape[1], dtype=np.uint64) + np.uint64(nth << 8)))[:length]:
            keys = mixed(keys + marks[:, place])
        yield keys


def _meet(row: np.ndarray, start: np.ndarray, family: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray],
          turns: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that connect those alike under a key, the families, and the places not done after so many turns."""
    member, joins, pairs = np.arange(len(row)), np.arange(len(row)), [np.zeros((2, 0), np.int64)]
    unsettled = np.zeros(len(row), bool)
    for nth in count():
        if nth == turns:
            break
        # Under each key the nth item meets the later ones that are not in its family yet.
        member = member[start[member] + nth < member]
        two = member[family[member] != family[start[member] + nth]]
        if not len(two):
            member = two
            break
        unsettled[start[two]] = True
        member, one = member[unsettled[start[member]]], start[two] + nth
        unsettled[start[two]] = False
        near = alike(row[one], row[two])
        old, at = np.unique(family[two[near]], return_index=True)
        one, two = one[near][at], two[near][at]
        joins[old] = family[one]
        family[member] = joins[family[member]]
        joins[old] = old
        pairs.append(np.stack([row[one], row[two]]))
    return np.concatenate(pairs, axis=1), family, member


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, small cells together, from batches sorted by cell."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        cells, start = rest["cell"].to_numpy(), 0
        for end in (np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist():
            if end - start >= TOGETHER:
                yield rest.slice(start, end - start)
                start = end
        rest = rest.slice(start)
    if rest is not None and len(rest):
        yield rest


def _compare(cells: pa.Table, shingles: Shingles, percent: int) -> pa.RecordBatch:
    """Items next to the first of their group in their block, and such firsts next to that of their group in the cell."""
    items, cell, block = (cells[name].to_numpy() for name in ("item", "cell", "block"))
    members, before = _distinct(*shingles(cells["text"]))
    sizes = np.diff(before)
    order = np.argsort(members, kind="stable")
    owner, new = np.repeat(np.arange(len(items)), sizes)[order], np.append(True, np.diff(members[order]) != 0)[:len(order)]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    both = np.zeros((len(items), len(items)))
    for least in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [least, least + COLUMNS])
        has = np.zeros((len(items), min(COLUMNS, column[-1] + 1 - least)), np.float32)
        has[owner[a:b], column[a:b] - least] = 1
        both += has @ has.T
    linked = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (cell[:, None] == cell)
    near, first = _firsts(linked & (block[:, None] == block)), _firsts(linked)
    places = np.arange(len(items))
    told, joined = cells["tells"].to_numpy() & (near < places), (near == places) & (first < places)
    return pa.record_batch({"a": items[np.append(near[told], first[joined])], "b": np.append(items[told], items[joined])})


def _firsts(linked: np.ndarray) -> np.ndarray:
    """For each place, the first that it is linked with, directly or through others."""
    np.fill_diagonal(linked, True)
    first = np.arange(len(linked))
    while True:
        least = np.where(linked, first, len(linked)).min(axis=1, initial=len(linked))
        least = least[least]
        if np.array_equal(least, first):
            return first
        first = least
