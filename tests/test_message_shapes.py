"""Shapes of payloads, in the stored topics and in texts that imitate an object."""

import pytest
from pyspark.sql import functions as F

from assayer.functions.messages import field_kinds


def test_kinds(spark):
    # Made up for the test; most of them are deliberately no object.
    payloads = {
        '{"type":"car","id":7}': ["id:number", "type:string"], "{}": [], ' {"a": null} ': ["a:null"],
        '{"b":true,"a":[1],"o":{"x":1},"d":-1.5e3,"é ":"","Z":1e400}':
            ["Z:number", "a:array", "b:boolean", "d:number", "o:object", "é :string"],
        '{"a":1},{"b":2}': None, '{"a":1}]': None, '{"a":1} junk': None, "[]": None, "1": None, "null": None,
        "": None, '{"a":NaN}': None, "{'a':1}": None, '{"a":1': None, ',"x":1': None}
    got = spark.createDataFrame([(p,) for p in [*payloads, None]], "p string").select("p", field_kinds(F.col("p")).alias("k"))
    assert dict(got.collect()) == payloads | {None: None}
