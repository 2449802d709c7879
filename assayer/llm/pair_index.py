"""Byte-level BPE encoding and decoding through an index of token pairs.

A text is split into words by the tokenizer's pattern.  The distinct words of a
slice of a partition lie side by side in one array of tokens, and an index maps
every pair of neighbours that can merge to all its positions.  Merges are applied
in the order of their ranks, each at all its positions at once; the positions of
the pairs that a merge forms join the lists of their own ranks.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import by_receiver, take_spans, text_slices

AT_ONCE = 1 << 18  # tokens or words whose places are worked out at once
MOST_WORD_BYTES = 4 << 20  # in the words that a task remembers, checked after each slice

# How the tokenizer's words follow each other.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

_CODED = "doc_id long, ids array<int>, decoded string"


def pair_index_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its token ids and of the text they decode to."""
    coded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_and_decode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each document's token ids, and the text that they decode to.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, by default the
    English one of the folder that TOKENIZER_DIR names; it is read once, here.  The
    file's special tokens count as such where a text has them, and none are added.
    Returns doc_id, ids and decoded, a row for each row, also for one without an id.
    A null text is empty and has no ids.  Other columns are left out.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = MergeRules(json.load(file))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = KnownWords(rules)
        for batch in text_slices(batches):
            ids, ends = words.encode(batch["text"].to_pylist())
            starts = np.append(0, ends)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids),
                "decoded": pa.array(rules.decode(ids, starts), pa.string())})

    return documents.select("doc_id", "text").mapInArrow(code, _CODED)


def letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Splitter:
    """Splits a text into words, a special token being one by itself."""

    def __init__(self, special: list[str]):
        self.special = special
        # Letters and numbers are those that Python's own Unicode tables have; newer
        # ones, which the pattern library knows, count as signs.
        unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
        self.newer = frozenset(regex.findall(r"[\p{L}\p{N}]", unassigned))
        self.as_signs = dict.fromkeys(map(ord, self.newer), "\N{SECTION SIGN}")

    def __call__(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self._words(text)
        longest_first = sorted(self.special, key=len, reverse=True)
        parts = regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._words(part))]

    def _words(self, text: str) -> list[str]:
        if self.newer.isdisjoint(text):
            return WORD.findall(text)
        return [text[word.start():word.end()] for word in WORD.finditer(text.translate(self.as_signs))]


class MergeRules:
    """A tokenizer file's vocabulary, and its merges as arrays in the order of their ranks."""

    def __init__(self, file: dict):
        if file["normalizer"] or file["pre_tokenizer"] != file["pre_tokenizer"] | BYTE_LEVEL:
            raise ValueError("not a plain byte-level tokenizer")
        byte_of, vocabulary = letter_bytes(), file["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.split = Splitter(list(self.special))
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in file["model"]["merges"]]
        self.merges = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs]).reshape(-1, 3)
        self.letters = np.zeros(256, np.int64)
        for letter, byte in byte_of.items():
            self.letters[byte] = vocabulary[letter]
        named = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()}
        named |= {i: token.encode() for token, i in self.special.items()}
        self.end = max(named) + 1  # stands between words
        tokens = [named.get(i, b"") for i in range(self.end)]
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        keys = self.merges[:, 0] * (self.end + 1) + self.merges[:, 1]
        self.order = np.append(np.argsort(keys), -1)
        self.keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where two tokens do not merge."""
        keys = left.astype(np.int64) * (self.end + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text of each stretch of ids; bytes that are not UTF-8 become U+FFFD."""
        data = looked_up(self.bytes, self.starts, self.sizes, ids).tobytes()
        cuts = np.append(0, np.cumsum(self.sizes[ids]))[starts]
        return [data[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def looked_up(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The values of all keys one after another, where a key has ``sizes`` values from ``starts`` on."""
    parts = (keys[i:i + AT_ONCE] for i in range(0, len(keys), AT_ONCE))
    return np.concatenate([values[:0], *(take_spans(values, starts[part], sizes[part]) for part in parts)])


class KnownWords:
    """The words that a task has met, numbered, with the ids of each."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes, self.word_bytes = np.zeros(0, np.int32), np.zeros(0, np.int64), 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where those of each text end."""
        if self.word_bytes > MOST_WORD_BYTES:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        words = [np.fromiter(map(number, self.rules.split(text or "")), np.int32) for text in texts]
        self._learn(list(self.numbers)[known:])
        lengths = np.array([len(own) for own in words], np.int64)
        words = np.concatenate([np.zeros(0, np.int32), *words])
        ids = looked_up(self.ids, np.cumsum(self.sizes) - self.sizes, self.sizes, words)
        return ids, np.append(0, np.cumsum(self.sizes[words]))[np.cumsum(lengths)]

    def _learn(self, words: list[str]) -> None:
        special = self.rules.special
        encoded = [b"" if word in special else word.encode() for word in words]
        ids, sizes = merge_pairs(encoded, self.rules)
        at = np.flatnonzero([word in special for word in words])
        ids = np.insert(ids, np.cumsum(sizes)[at], [special[words[i]] for i in at])
        sizes[at] = 1
        self.ids, self.sizes = np.append(self.ids, ids.astype(np.int32)), np.append(self.sizes, sizes)
        self.word_bytes += sum(map(len, encoded))


def merge_pairs(words: list[bytes], rules: MergeRules) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words one after another, and how many each word has."""
    lengths = np.array([len(word) for word in words], np.int64)
    # A mark stands before each word and after the last.
    marks = np.append(0, np.cumsum(lengths + 1))
    tokens = np.full(marks[-1] + 1, rules.end, np.int32)
    inside = np.ones(len(tokens), bool)
    inside[marks] = False
    tokens[inside] = rules.letters[np.frombuffer(b"".join(words), np.uint8)]
    before, after = np.arange(-1, marks[-1], dtype=np.int32), np.arange(1, marks[-1] + 2, dtype=np.int32)
    positions: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(places: np.ndarray) -> None:
        """Put the pairs that begin at these places into the index."""
        ranks = rules.ranks(tokens[places], tokens[after[places]])
        able = ranks >= 0
        places = places[able]
        for rank, own in by_receiver(ranks[able]):
            if rank not in positions:
                positions[rank] = []
                heappush(active, rank)
            positions[rank].append(places[own])

    letters = np.flatnonzero(inside)
    for i in range(0, len(letters), AT_ONCE):
        enter(letters[i:i + AT_ONCE])
    while active:
        rank = heappop(active)
        left, right, merged = rules.merges[rank]
        at = np.unique(np.concatenate(positions.pop(rank)))
        # Some of these pairs have lost a token to another merge since.
        at = at[(tokens[at] == left) & (tokens[after[at]] == right)]
        if left == right and len(at):
            # Of overlapping pairs the first merges, then the third, and so on.
            nth = np.arange(len(at))
            new = np.append(True, after[at[:-1]] != at[1:])
            at = at[(nth - np.maximum.accumulate(np.where(new, nth, 0))) % 2 == 0]
        gone = after[at]
        tokens[at], tokens[gone] = merged, -1
        after[at] = after[gone]
        before[after[at]] = at
        enter(np.concatenate([before[at], at]))
    left_over = inside & (tokens >= 0)
    return tokens[left_over], np.diff(np.append(0, np.cumsum(left_over))[marks])
