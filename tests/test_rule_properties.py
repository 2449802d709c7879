"""The row rules against plain Python on generated text."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.functions.rules import READING_RULES, IntRule, StringRule, TimestampRule, validate

SPACE = " \t\n\x0b\x0c\r"


def int_ok(t):
    m = re.fullmatch(f"[{SPACE}]*([+-]?[0-9]+)[{SPACE}]*", t)
    return bool(m) and -2**31 <= int(m.group(1)) <= 2**31 - 1


def mask_ok(t):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return False
    try:
        datetime.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


ids = st.one_of(
    st.integers(min_value=-2**33, max_value=2**33).map(str),
    st.tuples(st.sampled_from(["", " ", "\t", "+", "-", " +"]), st.integers(0, 2**32),
              st.sampled_from(["", " ", ".5", "e2", "x"])).map(lambda p: f"{p[0]}{p[1]}{p[2]}"),
    st.text(max_size=8))
times = st.one_of(
    st.datetimes(min_value=datetime.datetime(1000, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61)).map(
        lambda p: f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d} {p[3]:02d}:{p[4]:02d}:{p[5]:02d}"),
    st.text(max_size=20))
types = st.text(max_size=24)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ids, times, types), min_size=1, max_size=40))
def test_rules_agree_with_python(spark, rows):
    df = spark.createDataFrame([(i, t, "0.5", y) for i, t, y in rows],
                               "id string, timestamp string, value string, type string")
    v = validate(df, READING_RULES).annotated.collect()
    for (i, t, y), r in zip(rows, v):
        want = []
        if not int_ok(i):
            want.append("id:int")
        if len(y) > 20:
            want.append("type:max_length")
        if not mask_ok(t):
            want.append("timestamp:mask")
        assert r.violations == want, (i, t, y, r.violations)
        assert r.valid == (not want)


def test_rule_objects_report_their_codes():
    assert IntRule("id", nullable=False).codes() == ["id:not_null", "id:int"]
    assert StringRule("type", max_length=3).codes() == ["type:max_length"]
    assert TimestampRule("t", mask=None).codes() == ["t:epoch"]
    assert READING_RULES.codes() == ["id:not_null", "id:int", "type:not_null", "type:max_length",
                                     "timestamp:not_null", "timestamp:mask"]
