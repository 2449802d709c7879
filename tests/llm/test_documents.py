"""Jobs on documents against brute force, over small rows built here, odd ones included."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayer.llm import blocks, similar_sets
from assayer.llm.benchmark_leaks import leaks, phrase_matches, positional_index
from assayer.llm.blocks import pack, unpack
from assayer.llm.components import connected_components
from assayer.llm.near_documents import near_documents, pair_keys, word_shingles
from assayer.llm.quality_resampling import resample
from assayer.llm.repeated_bytes import COVER, MODULUS, _repeated_names, remove_repeated_bytes
from assayer.llm.repeated_passages import remove_repeated_passages
from assayer.llm.secrets import base_spans, find_secrets
from assayer.llm.similar_sets import _mostly_in

SCHEMA = "doc_id long, text string, runs string"  # runs clashes with a name used inside


@pytest.fixture(scope="module")
def texts():
    """Invented words with shared passages, copies, an empty, a null and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    found = {}
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 1), rng.choice(passages))
        found[i * 7 - 20] = rng.choice(["\n", "  "]).join(parts)
    copied = found[1].split() or ["a"]
    copied[len(copied) // 2] = "changed"
    return found | {1000: None, 1001: "", 1002: " \t ", 1003: found[1], 1004: " ".join(copied),
                    1005: " ".join(rng.choices(words, k=20_000)), 1006: "aa " * 500, 1007: "one two"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "x") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "x")], SCHEMA)


def test_repeated_passages(documents, texts):
    got = {row.doc_id: row for row in remove_repeated_passages(documents).collect()}
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in sorted(texts.items())}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].text == " ".join(word for k, word in enumerate(own) if k not in gone)
    assert len(got) == len(texts)


def test_repeated_bytes(documents, texts):
    got = {row.doc_id: row for row in remove_repeated_bytes(documents).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone))
        assert bytes(got[i].text) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)


def patterned_words():
    """Two different words of 2,048 letters whose letters alternate by the same rule, from either letter."""
    turns = [bin(i).count("1") % 2 for i in range(2048)]
    return ["".join("ab"[turn ^ flip] for turn in turns) for flip in (0, 1)]


def test_patterned_words_are_told_apart(spark):
    one, two = patterned_words()
    shared = " ".join(f"word{i}" for i in range(12))
    documents = spark.createDataFrame([(1, f"{shared} {one}"), (2, f"{shared} {two}"), (3, one), (4, two), (5, two)],
                                      "doc_id long, text string")
    assert {row.n_removed for row in remove_repeated_passages(documents).collect()} == {0}
    assert {row.doc_id: row.component_id for row in near_documents(documents).where("doc_id > 2").collect()} == {3: 3, 4: 4, 5: 4}
    items = spark.createDataFrame([(1, two)], "item_id long, text string")
    assert {row.doc_id for row in leaks(positional_index(documents), items).where("n_hit > 0").collect()} == {2, 4, 5}


def test_cover_has_every_difference():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_near_documents(documents, texts):
    got = {row.doc_id: row for row in near_documents(documents).collect()}
    sets = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    leader = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in got.items()} == {
        i: (len(sets[i]), leader[i], leader[i] == i) for i in sets}


def test_leaks(spark, documents, texts):
    shared = texts[1005].split()
    items = spark.createDataFrame([
        (1, re.sub("[a-e]", lambda m: m[0].upper(), " ".join(shared[100:125]))), (2, "One, two!"), (3, None), (4, "absent words only here"), (None, "one two")],
        "item_id long, text string")
    got = {row.doc_id: (row.n_words, row.n_hit, sorted(row["items"])) for row in leaks(positional_index(documents), items).collect()}
    assert got[1005] == (20_000, 25, [1])
    assert got[1007] == (2, 2, [2])
    assert got[1000] == got[1001] == (0, 0, [])
    assert len(got) == len(texts)
    assert leaks(positional_index(documents), items.limit(0)).where("n_hit > 0").isEmpty()


def test_phrases_with_slack(spark):
    index = positional_index(spark.createDataFrame([(1, "red green very blue"), (2, "blue red green")], "doc_id long, text string"))
    items = spark.createDataFrame([(5, "red green blue")], "item_id long, text string")
    assert phrase_matches(index, items).isEmpty()
    assert {row.doc_id for row in phrase_matches(index, items, slack=1).collect()} == {1}


def test_link_behind_a_nearer_text(spark):
    """The first text is nearly the last; the one between is linked with the last alone."""
    rows = []
    for i in range(0, 60, 3):
        core = [f"core{i}x{k}" for k in range(104)]
        last, between = (core + [f"{name}{i}x{k}" for k in range(16)] for name in ("last", "between"))
        rows += [(i, " ".join(["other", "start", *last[2:]])), (i + 1, " ".join(between)), (i + 2, " ".join(last))]
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in got} == {i: i - i % 3 for i in range(60)}


def test_link_among_many_alike(spark):
    """Texts that overlap by 69 % stay apart, but for one pair of each family that overlaps by 77 %."""
    rows, pairs = [], {}
    for start in range(0, 2400, 400):
        core = " ".join(f"core{start}x{k}" for k in range(104))
        one, two = start + 250, start + 390
        pairs[two] = one
        for i in range(start, start + 400):
            more = [f"pair{start}x{k}" if i in (one, two) and k < 6 else f"own{i}x{k}" for k in range(22)]
            rows.append((i, f"{core} {' '.join(more)}"))
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("NOT kept").collect()
    assert {row.doc_id: row.component_id for row in got} == pairs


def test_only_members_and_few_others_travel(spark):
    texts = spark.range(-20_000, 20_000).selectExpr("id AS item", "'x' AS text")
    members = {row.item for row in texts.where("item % 9 = 0").collect()}
    passed = {row.item for row in _mostly_in(texts, texts.where("item % 9 = 0").select(F.col("item").alias("node"))).collect()}
    assert members <= passed
    assert len(passed - members) < 20


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 60), (70, 70)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {40: 40, 50: 40, 60: 40}


def test_quality_sample_keeps_good_text(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the cat sat on a mat and saw some birds".split(), k=60)) for _ in range(200)]
    junk = [" $$$ ".join(rng.choices("buy now cheap pills".split(), k=60)) for _ in range(50)]
    rows = list(enumerate([*good, *junk, "", None]))
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 250, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {row.doc_id: row.kept for row in resample(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert sum(got[i] for i in range(200)) >= 197
    assert not any(got[i] for i in range(200, 250))
    assert len(got) == len(rows)


def test_quality_leaves_workers_small(spark):
    documents = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some text "), 250).alias("text"))
    assert resample(documents, documents.select("doc_id", F.lit(1).alias("quality"))).count() == 3000

    def kept(batches):
        for _ in batches:
            yield pa.record_batch({"size": [max(map(len, blocks._powers.values()))]})

    # Workers outlive their tasks, with the powers that they have computed.
    assert max(row.size for row in spark.range(0, 8, 1, 8).mapInArrow(kept, "size long").collect()) < 1 << 20


def test_secrets(spark):
    # All of these are made up for the test.
    text = 'x Password = "abcdefghijkl" é AKIAABCDEFGHIJKLMN 0123456789abcdef0 token:short'
    assert [(kind, text[a:b]) for kind, a, b in base_spans(text)] == [
        (0, 'Password = "abcdefghijkl'), (1, "AKIAABCDEFGHIJKLMN"), (2, "0123456789abcdef0")]
    got = find_secrets(spark.createDataFrame([(1, text), (2, None), (2, "")], "doc_id long, text string")).collect()
    assert sorted(len(row.spans) for row in got) == [0, 0, 3]


def test_stored_minhash_values_take_two_bytes():
    least = similar_sets.minhashes(np.arange(1, 90, dtype=np.uint64) << np.uint64(40), np.array([0, 40, 89]), 42)
    assert least.shape == (2, 42) and least.nbytes == 2 * 42 * 2


def test_repeated_names_of_many_senders():
    rng = np.random.default_rng(3)
    names = [np.sort(rng.integers(0, 1 << 22, 7000, dtype=np.uint32)) for _ in range(200)]
    group = pa.table({"bucket": [3] * 200, "block": range(200), "names": [pack(own) for own in names]})
    begun = time.monotonic()
    found = _repeated_names(group).to_pylist()
    assert time.monotonic() - begun < 5
    values, counts = np.unique(np.concatenate(names), return_counts=True)
    for row in found[::50]:
        want = np.intersect1d(names[row["block"]], values[counts > 1]).astype(np.uint64) | np.uint64(3 << 32)
        assert np.array_equal(unpack(row["names"], "<u8"), want)


def test_unlike_texts_under_one_key_do_not_all_meet(monkeypatch):
    rng = np.random.default_rng(4)
    least = rng.integers(0, 1 << 16, (6000, 42)).astype("<u2")
    least[3000:3100] = least[:100]
    least[3000:3100, ::4] += 1  # a quarter of the values differ
    items = np.stack([np.arange(6000), np.full(6000, 50)])
    group = pa.table({"items": [pack(items)], "keys": [pack(np.zeros(6000, "<u4"))], "marks": [pack(similar_sets._marks(least))]})
    compared, alikeness = [], similar_sets._alikeness
    monkeypatch.setattr(similar_sets, "_alikeness", lambda one, two: compared.append(len(one)) or alikeness(one, two))
    pairs = {(row["a"], row["b"]) for row in similar_sets._relate(group, 42, 75).to_pylist()}
    assert {(i, i + 3000) for i in range(100)} <= pairs and len(pairs) < 120
    assert sum(compared) < 6000 * 600


def test_a_large_family_has_one_link_for_each_text():
    rng = np.random.default_rng(5)
    items, keys = rng.permutation(400), np.repeat(np.arange(20), 300)
    own = np.concatenate([rng.permutation(400)[:300] for _ in range(20)])
    least = np.tile(rng.integers(0, 1 << 16, 40), (len(own), 1)).astype("<u2")
    group = pa.table({"items": [pack(np.stack([items[own], np.full(len(own), 50)]))], "keys": [pack(keys.astype("<u4"))],
                      "marks": [pack(similar_sets._marks(least))]})
    for tensored in (0, 10):
        links = similar_sets._relate(group, 40, 75, tensored).to_pylist()
        assert sorted(row["b"] for row in links) == list(range(1, 400)) and {row["a"] for row in links} == {0}


def test_comparing_a_large_family_tells_about_one_link_for_each_text(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words, rows = [f"w{i}" for i in range(120)], []
    for i in range(1000):  # made-up near copies, each with one word of its own
        own = list(words)
        own[rng.integers(120)] = f"own{i}"
        rows.append((i, " ".join(own)))
    told, components = [], similar_sets.connected_components
    monkeypatch.setattr(similar_sets, "connected_components", lambda links: told.append(links.count()) or components(links))
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in got} == {0} and len(got) == 1000
    assert told[1] < 1100


def test_a_document_travels_once_for_each_first_pair():
    least = np.arange(80, dtype="<u2").reshape(2, 40)
    batch = pa.record_batch({"item": [1, 2], "size": [50, 50], "least": [own.tobytes() for own in least]})
    sent = similar_sets._send(batch, 40, pair_keys, 1)
    assert len(unpack(sent["keys"][0].as_py(), "<u4")) == 2 * 10


def test_only_the_first_of_equal_texts_keeps_minhash_values():
    batch = pa.record_batch({"item": [3, 1, 2, 5, 4], "text": ["same words", "same words", "other words", None, ""]})
    got = similar_sets._sketch(batch, word_shingles, 40)
    assert [len(own) for own in got["least"].to_pylist()] == [0, 80, 80, 0, 0]
    assert len(set(got["content"].to_pylist())) == 4
