"""Jobs without SQL, checked against plain Python over the same records."""

import json
from collections import Counter

from assayer.plans import row_topic, streams
from assayer.sources.tables import read_table

FIELDS = ("id", "timestamp", "value", "type")


def _load(raw):
    """The payload as a JSON object, or None when it is not one."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _same_text(text, value):
    """Whether Spark's text of a JSON value names that value."""
    if value is None:
        return text is None
    if isinstance(value, str):
        return text == value
    if isinstance(value, bool):
        return text == ("true" if value else "false")
    if isinstance(value, int):
        return text == str(value)
    return text is not None and json.loads(text) == value


def test_parse_rows_raw_matches_python(spark, medium):
    records = {(r.partition, r.offset): r.value
               for r in read_table(spark, medium, "reading_records").collect()}
    got = row_topic.parse_rows_raw(spark, medium).collect()
    assert len(got) == len(records)
    for r in got:
        obj = _load(records[(r.partition, r.offset)])
        assert r.malformed == (obj is None), (r.partition, r.offset)
        if obj is not None:
            for f in FIELDS:
                assert _same_text(r[f"{f}_text"], obj.get(f)), (r.partition, r.offset, f)


def test_rejected_rows_keep_raw_text_and_codes(spark, medium):
    viol = {(r.partition, r.offset): r.violations for r in row_topic.row_violations(spark, medium).collect()}
    raw = {(r.partition, r.offset): r for r in row_topic.parse_rows_raw(spark, medium).collect()}
    rejected = row_topic.rejected_rows(spark, medium).collect()
    assert len(rejected) == sum(1 for v in viol.values() if v)
    for r in rejected:
        k = (r.partition, r.offset)
        assert r.violations == viol[k] and r.violations
        assert all(r[f"{f}_text"] == raw[k][f"{f}_text"] for f in FIELDS)


def test_windowed_counts_are_closed_windows_of_batch_counts(spark, medium):
    # One micro-batch reads the whole topic, so nothing is late; the windows
    # closed by the final watermark equal the batch counts of those windows.
    got = Counter({(r.window_start, r.type): r.readings
                   for r in streams.windowed_counts_with_watermark(spark, medium).collect()})
    batch = row_topic.readings_per_minute(spark, medium).collect()
    latest = max(r.window_end for r in batch)
    from datetime import timedelta
    watermark = max(r.timestamp for r in row_topic.cleansed_rows(spark, medium).collect()) - timedelta(minutes=10)
    want = Counter({(r.window_start, r.type): r.readings for r in batch if r.window_end <= watermark})
    assert got == want and latest > watermark


def test_stream_dedupe_keeps_one_record_per_key_and_payload(spark, medium):
    got = streams.stream_dedupe_messages(spark, medium).collect()
    keys = Counter((None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
                   for r in got)
    assert max(keys.values()) == 1
    distinct = {(None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
                for r in read_table(spark, medium, "reading_records").collect()}
    assert set(keys) == distinct
