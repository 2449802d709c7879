"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest

from assayer.llm.hard_negatives import SEGMENTS, hard_negatives, segment_summaries

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_brute_force(rows, anchors, positives=5, negatives=3, least=50, most=95):
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in vector]) for i, label, vector, _ in rows
             if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector)}
    found = set()
    for anchor in filter(anchors, whole):
        own_label, own = whole[anchor]
        best = sorted((-sum(a * b for a, b in zip(own, vector)), i, label == own_label)
                      for i, (label, vector) in whole.items() if i != anchor)
        for score, positive, _ in [match for match in best if match[2]][:positives]:
            fits = [(i, -other) for other, i, same in best
                    if not same and least * -score <= 100 * -other <= most * -score][:negatives]
            found |= {(anchor, positive, n, i, -score, other) for n, (i, other) in enumerate(fits, 1)}
    return found


def random_rows(seed, size, count, spread):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, size))
    # Few distinct values, so that many scores are equal.
    return [(i, i % 4, [float(x) for x in np.round(2 * (centres[draw.integers(4)] + spread * draw.normal(size=size))) / 8], "x")
            for i in range(count)]


@pytest.mark.parametrize(("size", "spread"), [(3, 1.0), (64, 0.3), (70, 1.0)])
def test_equals_brute_force(spark, size, spread):
    rows = random_rows(size, size, 400, spread)
    rows += [(1000, None, [1.0] * size, ""), (1005, 1, None, ""), (1010, 1, [1.0, None], ""), (1015, 2, [float("nan")] * size, ""),
             (1020, 2, [float("inf")] + [0.0] * (size - 1), ""), (1025, 3, [0.5, -0.25], ""), (1030, 3, [], ""), (None, 1, [1.0] * size, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(table, table.where("vec_id % 5 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(row) for row in got.collect()]
    want = by_brute_force(rows, lambda i: i % 5 == 0)
    assert len(got) == len(want) > 100 and set(got) == want


def test_bounds_hold():
    draw = np.random.default_rng(1)
    one, two = (np.floor(256 * draw.normal(size=(50, 100)) + draw.normal(size=(50, 1)) * 200) for _ in range(2))
    scores, reaches = one @ two.T, []
    for a, b in zip(segment_summaries(one), segment_summaries(two), strict=True):
        half = a.shape[1] // 2
        reach = a[:, half:] @ b[:, half:].T
        assert (np.abs(scores - a[:, :half] @ b[:, :half].T) <= reach).all()
        reaches.append(reach.mean())
    assert len(reaches) == len(SEGMENTS) and reaches == sorted(reaches, reverse=True)


def test_repeated_and_missing_rows(spark):
    rows = [(0, 1, [1.0, 0.0], ""), (0, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (2, 2, [0.75, 0.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.where("vec_id = 0")
    assert [tuple(row) for row in hard_negatives(table, anchors).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives(table.limit(0), anchors).count() == 0
