"""Constraint metrics on small hand-made tables."""

import math

from assayer.operators.checks import Constraint, measure, summarize, verify

SCHEMA = "id int, timestamp timestamp, value double, type string"

SUITE = [
    Constraint(1, "shape", "error", "size", (), lower=1.0),
    Constraint(2, "required", "error", "completeness", ("id",), lower=1.0, upper=1.0),
    Constraint(3, "identity", "warning", "uniqueness", ("id",), lower=1.0),
    Constraint(4, "identity", "warning", "uniqueness", ("id", "type"), lower=0.5),
    Constraint(5, "domain", "warning", "compliance_range", ("value",), range_min=0.0, range_max=1.0, lower=1.0),
    Constraint(6, "domain", "error", "compliance_set", ("type",), allowed=("car", "bike"), lower=0.5),
]


def values(df):
    return {r.constraint_id: r.value for r in df.collect()}


def test_metrics(spark):
    rows = [(0, None, 0.5, "car")] * 5 + [(1, None, float("nan"), "Car"), (2, None, None, None),
                                          (None, None, 1.0, "bike"), (3, None, -0.1, "bike")]
    df = spark.createDataFrame(rows, SCHEMA)
    v = values(measure(df, SUITE))
    n = 9
    assert v[1] == 9.0
    assert v[2] == 8 / n
    assert v[3] == 3 / n                     # ids 1, 2, 3 occur once; 0 five times; null never counts
    assert v[4] == 2 / n                     # (1, Car) and (3, bike); (2, null) has a null
    assert v[5] == 6 / n                     # 0.5 x5 and the null value pass; NaN, 1.0 and -0.1 fail
    assert v[6] == 8 / n                     # Car fails: case counts; the null type passes


def test_empty_input_gives_null_ratios(spark):
    df = spark.createDataFrame([], SCHEMA)
    res = {r.constraint_id: r for r in verify(df, SUITE).collect()}
    assert set(res) == {1, 2, 3, 4, 5, 6}
    assert res[1].value == 0.0 and res[1].status == "failure"
    assert all(res[i].value is None and res[i].status == "failure" for i in (2, 3, 4, 5, 6))


def test_rollup(spark):
    rows = [(0, None, 0.5, "car"), (0, None, 0.5, "car")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.check_name: (r.status, r.failed, r.constraints) for r in summarize(verify(df, SUITE)).collect()}
    assert out["identity"] == ("warning", 2, 2)
    assert out["shape"] == ("success", 0, 1)
    assert out[None] == ("warning", 2, 6)


def test_grouped_metrics_by_type(spark):
    rows = [(0, None, 0.5, "car"), (0, None, 0.5, "car"), (1, None, 0.5, "bike"), (2, None, 0.5, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    res = {(r.type, r.constraint_id): r.value for r in measure(df, SUITE, by=("type",)).collect()}
    assert res[("car", 3)] == 0.0 and res[("bike", 3)] == 1.0 and res[(None, 3)] == 1.0
    assert res[(None, 1)] == 1.0
    assert not any(isinstance(v, float) and math.isnan(v) for v in res.values())


def test_sql_form_equals_dataframe_form(spark, odd):
    import os
    from assayer.operators.checks import constraints_from_specs, verify_sql
    from tests.conftest import spark_rows
    suite = constraints_from_specs(spark.read.parquet(os.path.join(odd, "check_specs.parquet")))
    types = {"id": "INT", "timestamp": "TIMESTAMP", "value": "DOUBLE", "type": "STRING"}
    data = spark.read.parquet(os.path.join(odd, "landed_readings.parquet")).select("id", "timestamp", "value", "type")
    cols = ["constraint_id", "check_name", "level", "metric", "n", "value", "status"]
    for df in (data, data.limit(0), spark.createDataFrame([(0, None, float("nan"), "it's")], SCHEMA)):
        df.createOrReplaceTempView("checked_rows")
        got = sorted(spark_rows(spark.sql(verify_sql(suite, "checked_rows", types)), cols))
        want = sorted(spark_rows(verify(df, suite), cols))
        assert got == want
