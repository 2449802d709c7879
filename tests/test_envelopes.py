"""Envelope jobs against SQL, plus hand-made envelopes for the message faults."""

import pytest
from pyspark.sql import functions as F

from assayer.operators.envelopes import envelope_validation, parse_envelopes


def _records(spark, payloads):
    rows = [(None if p is None else bytearray(p.encode()), i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_envelope_cases(spark):
    base = '"timestamp":[1704067200.25,1704067200.25],"value":[0.1,0.2],"type":["car","bike"]'
    payloads = [
        '{"id":[0,1],' + base + '}',
        '{"id":[6,"x"],' + base + '}',
        '{"id":[0,1],"timestamp":[1704067200.25,1e30],"value":[0.1,0.2],"type":["car","bike"]}',
        '{"id":[0,1],"timestamp":[1,2],"value":[0.1,0.2],"type":["car"]}',
        '{"id":[0,1],"timestamp":[1,2],"type":["car","bike"]}',
        '{"id":[],"timestamp":[],"value":[],"type":[]}',
        '{"id":[0,1],"timestamp":[1,2]',
        '{"id":13,"timestamp":"2024-03-06 21:01:29","value":0.5,"type":"car"}',
        '', None,
    ]
    p = {r.offset: r for r in parse_envelopes(_records(spark, payloads)).collect()}
    assert [(p[i].malformed, p[i].ragged) for i in range(len(payloads))] == [
        (False, False), (False, False), (False, False), (False, True), (False, True),
        (False, False), (True, False), (True, False), (True, False), (True, False)]
    v = envelope_validation(_records(spark, payloads))
    ann = {(r.offset, r.pos): r.violations for r in v.annotated.collect()}
    assert ann == {(0, 0): [], (0, 1): [], (1, 0): [], (1, 1): ["id:int"],
                   (2, 0): [], (2, 1): ["timestamp:epoch"]}
    ts = {(r.offset, r.pos): r.timestamp for r in v.valid.collect()}
    import datetime as dt
    assert ts[(0, 0)] == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)
