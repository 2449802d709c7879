"""The sample of documents that read like a target, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from assayer.llm.target_sampling import draw_like

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def by_brute_force(rows, target, percent):
    every, wanted = (Counter(bucket for text in texts for bucket in features(text)[1])
                     for texts in ([text for _, text in rows], target))
    all_every, all_wanted = every.total() + 10_000, wanted.total() + 10_000
    out = []
    for i, text in rows:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_every / ((every[b] + 1) * all_wanted))) for b in buckets)
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        out.append((i, words, len(buckets), weight, score))
    able = sorted((row for row in out if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    ranks = {row[0]: n for n, row in enumerate(able[:percent * len(able) // 100], 1)}
    return {(*row, ranks.get(row[0])) for row in out}


def test_equals_brute_force(spark):
    draw = random.Random(3)
    words = ["Sun", "moon", "STAR", "rät", "Ärger", "42", "x_y", "don't", "你好", "--"]
    rows = [(i, " ".join(draw.choices(words[:4 + i % 7], k=draw.randrange(60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " .,; "), (303, "one"), (304, "one, two"), (305, "long " * 50_000)]
    target = ["Moon and star", "moon MOON moon", None, "", "rät 42"]
    documents = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, rank string")
    got = draw_like(documents, spark.createDataFrame([(text,) for text in target], "text string"), percent=20)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    got = [tuple(row) for row in got.collect()]
    assert len(got) == len(rows) and set(got) == by_brute_force(rows, target, 20)


def test_empty_tables_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "a " * 30)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    rows = draw_like(documents, none, percent=100).orderBy("rank").collect()
    assert [row["rank"] for row in rows] == [1, 2, 3] and len({row.weight for row in rows}) == 1
    assert draw_like(documents.limit(0), none).count() == 0
