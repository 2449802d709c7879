"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is split into words by the tokenizer's pattern.  Each task encodes the
distinct words that it meets, once: a recursive query holds their tokens as
rows, joins neighbours to the merge table and contracts every word's leftmost
pair of lowest rank, until no word has a pair left.  Decoding
joins ids to the vocabulary and strings their bytes together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import text_slices

# How the rank files' tokenizers split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 20_000

SLICE = 2 << 20  # bytes of text that are encoded and decoded together
MOST_KNOWN = 8 << 20  # characters of the words that a worker learns before it forgets those not in use
MOST_SQUARES = 10_000_000  # sum of squared lengths of the words in a query, which bounds its rows
LONG_WORD = 200

# Tokens of words, a row each: a turn contracts one pair in every word.
CONTRACT_SQL = """
WITH RECURSIVE tokens(turn, word, place, id) AS (
    SELECT 0, word, place, id FROM letters
    UNION ALL (
        WITH paired AS MATERIALIZED (
            SELECT t.*, m.id AS pair
            FROM (SELECT *, lead(id) OVER (PARTITION BY word ORDER BY place) AS following FROM tokens) t
            LEFT JOIN merges m ON m.first = t.id AND m.second = t.following
        ), best AS (
            SELECT word, arg_min(place, pair::BIGINT << 32 | place) AS best
            FROM paired WHERE pair IS NOT NULL GROUP BY word
        )
        SELECT turn + 1, word, place, CASE WHEN place = best THEN pair ELSE id END
        FROM (
            SELECT paired.*, best, lag(place) OVER (PARTITION BY word ORDER BY place) AS previous
            FROM paired JOIN best USING (word)
        )
        WHERE previous IS DISTINCT FROM best
    )
)"""

# The same for long words, in fewer turns: each contracts all pairs of a word's
# lowest rank, of neighbouring ones every other, as they would follow in turn.
CONTRACT_ALL_SQL = """
WITH RECURSIVE tokens(turn, word, place, id) AS (
    SELECT 0, word, place, id FROM letters
    UNION ALL
    SELECT turn + 1, word, place, coalesce(merged, id)
    FROM (
        SELECT *, lag(merged) OVER (PARTITION BY word ORDER BY place) AS absorbed
        FROM (
            SELECT turn, word, place, id, lowest,
                CASE WHEN pair = lowest AND (nth - max(CASE WHEN pair IS DISTINCT FROM lowest THEN nth ELSE 0 END)
                    OVER (PARTITION BY word ORDER BY place)) % 2 = 1 THEN pair END AS merged
            FROM (
                SELECT t.*, m.id AS pair, min(m.id) OVER (PARTITION BY word) AS lowest
                FROM (
                    SELECT *, lead(id) OVER (PARTITION BY word ORDER BY place) AS following,
                        row_number() OVER (PARTITION BY word ORDER BY place) AS nth
                    FROM tokens
                ) t LEFT JOIN merges m ON m.first = t.id AND m.second = t.following
            )
        )
        WHERE lowest IS NOT NULL
    )
    WHERE absorbed IS NULL
)"""

FINAL_SQL = """
SELECT word, list(id ORDER BY place) AS ids
FROM (SELECT *, max(turn) OVER (PARTITION BY word) AS final FROM tokens)
WHERE turn = final GROUP BY word
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


_CODED = "doc_id long, ids binary, n_tokens long, decoded binary"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its token ids and of their decoded bytes."""
    coded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_and_decode(documents: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """Each document's token ids, and the bytes that they decode to.

    Returns doc_id, ids (little-endian 32-bit numbers, without special tokens),
    n_tokens and decoded.  ``ranks`` is the path of a rank file, by default the
    English one of the folder that TOKENIZER_DIR names; it is read once, here.  A
    null text is empty; every row, also one without an id, gives one row.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with coder(lines, pattern) as known:
            for batch in text_slices(batches, SLICE):
                ids = known.encode([text or "" for text in batch["text"].to_pylist()])
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary()),
                    "n_tokens": np.array([len(x) // 4 for x in ids]),
                    "decoded": pa.array(known.decode(ids), pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(code, _CODED)


@lru_cache(maxsize=1)
def coder(lines: bytes, pattern: str = PATTERN) -> Coder:
    """A worker's coder, which keeps the words it knows from task to task."""
    return Coder(read_ranks(lines), pattern)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file's tokens: each line has a token's bytes in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Coder:
    """Encodes and decodes with one vocabulary, within a ``with`` block.

    Its database lasts as long as the block.  A worker outlives its task, and an
    idle one would keep about 100 MB of the database's memory from other work.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.tokens = {token.decode(): np.array([rank], "<u4").tobytes()
                       for token, rank in ranks.items() if _is_text(token)}
        self.known, self.learnt = dict(self.tokens), 0
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        first, second, ids = np.array(pairs, np.int32).reshape(-1, 3).T
        self.tables = {
            "merges": pa.table({"first": first, "second": second, "id": ids}),
            "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()),
                                    "bytes": [token.decode("latin-1") for token in ranks]})}

    def __enter__(self) -> Coder:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        for name, table in self.tables.items():
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        return self

    def __exit__(self, *failure: object) -> None:
        self.db.close()

    def forget(self, used: set[str]) -> None:
        """Know only the vocabulary's own words and those in use; most others occur just once."""
        self.known, self.learnt = self.tokens | {word: self.known[word] for word in used & self.known.keys()}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [self.split(text) for text in texts]
        used = set().union(*split)
        if self.learnt > MOST_KNOWN:
            self.forget(used)
        new = used.difference(self.known)
        for sql, words in ((CONTRACT_SQL, [w for w in new if len(w) <= LONG_WORD]),
                           (CONTRACT_ALL_SQL, [w for w in new if len(w) > LONG_WORD])):
            squares = np.cumsum([0, *(len(word) ** 2 for word in words)])
            start = 0
            while start < len(words):
                end = int(np.searchsorted(squares, squares[start] + MOST_SQUARES, "right")) - 1
                end = min(max(end, start + 1), start + WORDS_AT_ONCE)
                self._learn(words[start:end], sql)
                start = end
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def _learn(self, words: list[str], contract: str) -> None:
        self.learnt += sum(map(len, words))
        encoded = [word.encode() for word in words]
        sizes = np.array([len(word) for word in encoded])
        self.db.register("letters", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "place": np.arange(sizes.sum(), dtype=np.int32),
            "id": self.letters[np.frombuffer(b"".join(encoded), np.uint8)]}))
        found = self.db.sql(contract + FINAL_SQL).to_arrow_table()
        lists = found["ids"].combine_chunks()
        ids, ends = lists.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(lists.value_lengths()) * 4
        for word, start, end in zip(found["word"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
            self.known[words[word]] = ids[start:end]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) // 4 for text in texts]),
            "place": np.arange(len(ids), dtype=np.int32), "id": ids}))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(texts))]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True
