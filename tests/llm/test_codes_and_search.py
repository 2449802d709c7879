"""Encoding, the network, vector search and address rules, each against a plain version."""

from __future__ import annotations

import math
import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken

from assayer.llm import byte_pairs
from assayer.llm.byte_pairs import PATTERN, Coder, encode_and_decode, read_ranks
from assayer.llm.character_network import CharacterNetwork
from assayer.llm.url_rules import RULES, judge_urls
from assayer.llm.vector_search import top_matches


def test_encoding_equals_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    rng = random.Random(4)
    texts = ["", None, "a" * 3000, "ab" * 700, " \n\n it's 10\0 \U0001f600中", "<|endoftext|>"]
    texts += ["".join(rng.choices("aehrtionsl \n'0.é", k=80)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_and_decode(rows, path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_coder_keeps_little_between_tasks(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_KNOWN", 1000)
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = Coder(ranks)
    for task in range(2):
        with coder:
            for part in range(8):
                texts = [f"abcabd {'abc' * (100 * task + 10 * part + i + 1)}" for i in range(10)]
                assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == list(map(plain.encode_ordinary, texts))
                assert coder.decode(coder.encode(texts)) == [text.encode() for text in texts]
                # Words that only earlier texts had are forgotten, common ones are not.
                assert "abcabd" in coder.known and len(coder.known) < len(coder.tokens) + 40
        with pytest.raises(duckdb.ConnectionException):
            coder.db.sql("SELECT 1")


def test_network_tells_held_out_windows_apart():
    # Made-up keys of random characters, and made-up words.
    rng = random.Random(1)
    keys = ["key = " + "".join(rng.choices("abcdef0123456789", k=24)) for _ in range(600)]
    words = ["and so " + "".join(rng.choices(["the", "on", "er", "in"], k=12))[:23] for _ in range(600)]
    codes = np.array([list(window.ljust(30).encode()) for window in keys + words], np.uint8)
    secret = np.arange(1200) < 600
    used = np.arange(1200) % 4 > 0
    network = CharacterNetwork().fit(codes[used], secret[used])
    found = network.probability(codes[~used]) >= network.threshold
    assert (found == secret[~used]).mean() > 0.95


@pytest.mark.parametrize("size", [3, 400])
def test_top_matches(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(16)]) for i in range(size)]
    rows += [(size + i, rows[i][1]) for i in range(2)]  # ties
    odd = [(900, None), (901, [None] * 16), (902, [math.nan] * 16), (903, [math.inf] * 16), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = sorted(tuple(row) for row in top_matches(vectors, vectors.where("vec_id % 2 = 0"), 5).collect())
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in own] for i, own in rows}
    want = []
    for i, own in whole.items():
        scores = sorted((-sum(map(int.__mul__, own, other)), j) for j, other in whole.items() if j != i)
        want += [(i, n, j, -score) for n, (score, j) in enumerate(scores[:5], 1)] if i % 2 == 0 else []
    assert got == sorted(want)


def test_address_rules(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/1?x", "http://b.net/es/", "http://b.net/es",
            "http://com/", "http://x.org?http://y.com/", "no address", None, "http://b.net#/fr/"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, tokens string")
    got = {row.page_id: (row.host, row.path, row.rule) for row in judge_urls(pages, RULES, support=0.5).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("a.example.com", "/en/1", "example.com/en/"),
        2: ("b.net", "/es/", "net/es/"), 3: ("b.net", "/es", None), 4: ("com", "/", "com/"), 5: ("x.org", "", None),
        6: ("", "", None), 7: ("", "", None), 8: ("b.net", "", None)}
