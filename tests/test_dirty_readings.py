"""Faults injected into the events table, encoded as row messages, then validated.

The injected faults are made up for the test: null and non-numeric ids, ids
past 32 bits, impossible dates, missing values and over-long types, on
fixed residues of the event id.  The expected counts were worked out
independently for these inputs.
"""

import os

import pytest
from pyspark.sql import functions as F

from assayer.functions.messages import encode_json
from assayer.operators.readings import reading_outcomes

DIRTY_SQL = """
SELECT event_id,
  CASE WHEN event_id % 101 = 0 THEN NULL
       WHEN event_id % 103 = 0 THEN 'x' || CAST(event_id AS STRING)
       WHEN event_id % 107 = 0 THEN CAST(event_id + 2147483648 AS STRING)
       ELSE CAST(event_id AS STRING) END AS id,
  CASE WHEN event_id % 131 = 0 THEN NULL
       WHEN event_id % 137 = 0 THEN '2024-02-30 00:00:00'
       ELSE substr(CAST(ts AS STRING), 1, 19) END AS timestamp,
  CASE WHEN event_id % 139 = 0 THEN NULL ELSE value END AS value,
  CASE WHEN event_id % 109 = 0 THEN NULL
       WHEN event_id % 113 = 0 THEN rpad(event_type, 21, '_')
       WHEN event_id % 127 = 0 THEN rpad(event_type, 20, '_')
       ELSE event_type END AS type
FROM events
"""

EXPECTED = {
    "sf0.001": (1000, 941, 59, {"id:not_null": 10, "id:int": 18, "type:not_null": 10,
                                "type:max_length": 8, "timestamp:not_null": 8, "timestamp:mask": 7}),
    "sf0.01": (10000, 9383, 617, {"id:not_null": 100, "id:int": 190, "type:not_null": 92,
                                  "type:max_length": 88, "timestamp:not_null": 77, "timestamp:mask": 72}),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_dirty_reading_counts(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    spark.read.parquet(os.path.join(folder, "events.parquet")).createOrReplaceTempView("events")
    dirty = spark.sql(DIRTY_SQL)
    records = dirty.select(encode_json("id", "timestamp", "value", "type").alias("value"),
                           F.lit(0).alias("partition"), F.col("event_id").alias("offset"))
    out = reading_outcomes(records).cache()
    rows, valid, invalid, codes = EXPECTED[scale]
    assert out.count() == rows
    assert out.filter("valid").count() == valid
    assert out.filter("NOT valid").count() == invalid
    got = {r.code: r.n for r in out.select(F.explode("violations").alias("code"))
           .groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == codes
    out.unpersist()
