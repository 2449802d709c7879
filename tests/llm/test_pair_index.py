"""Encoding through the pair index, against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from assayer.llm.pair_index import encode_and_decode

# Made-up texts: special tokens, runs of equal letters, white space at every
# kind of place, several scripts, and letters newer than the tokenizer's tables.
ODD_TEXTS = [
    "", " ", "\n\n  \t", "a", "aaaa aaaaa aaaaaaa", "it's  we'll\r\n don't ", "x<|endoftext|>y  <|endoftext|>  z",
    "<|endoftext|><|endoftext|>", "!!<|endoftext|>!? <|endoft", "3,141.59 ٤٥ Ⅷ", "été 你好 \U0001f600\U0001f3fd ‍",
    "՘x ౜1 \U000323b0\U000323b1!", "\u0000\u0001 　\u0085 end ", "n" * 199 + " " + "nm" * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def assert_encoded(spark, library, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {row.doc_id: (row.ids, row.decoded) for row in encode_and_decode(rows).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), repr(text)[:80]
        assert got[i][1] == (text or "")


def test_odd_texts(spark, library):
    assert_encoded(spark, library, [*ODD_TEXTS, None, *ODD_TEXTS])


def test_random_texts(spark, library):
    draw = random.Random(5)
    signs = "aaaeeettthhhinos  '.,\n019äж中"
    assert_encoded(spark, library, ["".join(draw.choices(signs, k=draw.randrange(400))) for _ in range(200)])


def test_rows_and_columns(spark):
    rows = spark.createDataFrame([(None, "one", 1), (None, "one", 1), (7, None, 2)], "doc_id long, text string, ids int")
    coded = encode_and_decode(rows)
    assert coded.columns == ["doc_id", "ids", "decoded"]
    assert sorted((row.doc_id or 0, row.decoded) for row in coded.collect()) == [(0, "one"), (0, "one"), (7, "")]
    assert encode_and_decode(rows.limit(0)).count() == 0
