"""Constraints learned from one half of a table, judged on the other half."""

import pytest
from pyspark.sql import functions as F

from assayer.operators.checks import constraints_from_specs, verify
from assayer.operators.suggestions import round_range, suggest_constraints
from assayer.sources.tables import read_table


@pytest.fixture(scope="module")
def halves(spark, medium):
    rows = read_table(spark, medium, "landed_readings")
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    return rows.where(half == 0), rows.where(half == 1)


@pytest.fixture(scope="module")
def learned(halves):
    return constraints_from_specs(suggest_constraints(halves[0]))


def failures(rows, constraints):
    failed = {r.constraint_id for r in verify(rows, constraints).where("status = 'failure'").collect()}
    return {(c.metric, c.columns) for c in constraints if c.constraint_id in failed}


def test_suggestions_hold_on_other_rows(halves, learned):
    assert {("completeness", (c,)) for c in halves[0].columns} <= {(c.metric, c.columns) for c in learned}
    assert failures(halves[1], learned) == set()


def test_allowed_labels_and_range(learned):
    by_metric = {c.metric: c for c in learned if c.columns != ("id",)}
    assert by_metric["compliance_set"].allowed == ("bike", "car", "motorcycle", "plane")
    assert (by_metric["compliance_range"].range_min, by_metric["compliance_range"].range_max) == (0.0, 1.0)


# A fifth of the rows is deliberately corrupted for each case.
@pytest.mark.parametrize("column,fault,metric", [
    ("id", "CAST(NULL AS INT)", "completeness"), ("value", "value + 5", "compliance_range"),
    ("value", "CAST('NaN' AS DOUBLE)", "compliance_range"), ("type", "upper(type)", "compliance_set")])
def test_planted_faults_are_found(halves, learned, column, fault, metric):
    hit = F.pmod(F.xxhash64("id", "value"), F.lit(5)) == 0
    faulty = halves[1].withColumn(column, F.when(hit, F.expr(fault)).otherwise(F.col(column)))
    assert (metric, (column,)) in failures(faulty, learned)


def test_rows_written_twice_are_found(halves, learned):
    assert {metric for metric, _ in failures(halves[1].unionAll(halves[1]), learned)} == {"uniqueness"}


def test_key_of_two_columns_and_odd_tables(spark):
    rows = spark.range(4000).selectExpr("id % 80 AS `a b`", "id DIV 80 AS n", "'x' AS _part_", "CAST(NULL AS STRING) AS gone",
                                        "map('k', id) AS m")
    found = {(r["metric"], tuple(r["columns"])): r for r in suggest_constraints(rows).collect()}
    assert set(found) == {("uniqueness", ("a b", "n")), ("completeness", ("a b",)), ("completeness", ("n",)),
                          ("completeness", ("_part_",)), ("compliance_set", ("_part_",)), ("completeness", ("m",))}
    assert {(r["level"], r["value"], r["lower"]) for r in found.values()} == {("error", 1.0, 0.999)}
    assert suggest_constraints(rows.limit(0)).isEmpty()
    assert suggest_constraints(rows.limit(2)).isEmpty()


@pytest.mark.parametrize("ends,expected", [
    ((0.001, 0.999), (0.0, 1.0)), ((-3, 58), (-10.0, 60.0)), ((7, 7), (7.0, 8.0)), ((0, 0), (0.0, 1.0)),
    ((0.12, 0.18), (0.12, 0.19))])
def test_round_range(ends, expected):
    assert round_range(*ends) == expected
