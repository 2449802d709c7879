"""Ordered groups cut into short spans give the same results as whole ones."""

import pytest

from assayer.operators import batch_log
from assayer.operators.drift import label_distance, uniform_distance
from assayer.plans import run_log
from assayer.sources.tables import read_table
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("span", [1, 7])
def test_batch_log_in_short_spans(spark, odd, span):
    log = read_table(spark, odd, "batch_log")
    assert_same(batch_log.validation_time(log, span), duck(odd), run_log.VALIDATION_TIME_SQL)
    assert_same(batch_log.batch_cadence(log, span), duck(odd), run_log.BATCH_CADENCE_SQL)


def test_distances_worked_by_hand(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("one", 0.5, "car"), ("two", 0.25, "car"), ("two", 0.75, "bike"), ("none", None, None),
            ("odd", nan, "CAR"), ("odd", inf, "boat"), ("odd", -inf, "boat"), ("odd", 0.5, "boat"), (None, 2.0, "plane")]
    df = spark.createDataFrame(rows, "g string, x double, t string")
    want = {"one": (1, 0.5), "two": (2, 0.25), "none": (0, None), "odd": (4, 0.5), None: (1, 1.0)}
    for spans in (1, 3, 1000):
        assert {r.g: (r.n, r.distance) for r in uniform_distance(df, "g", "x", spans).collect()} == want
    labels = label_distance(df, "g", "t", ("car", "bike", "plane", "motorcycle"))
    assert {r.g: (r.n, r.distance) for r in labels.collect()} == {
        "one": (1, 0.75), "two": (2, 0.25), "none": (0, None), "odd": (4, 0.75), None: (1, 0.75)}
