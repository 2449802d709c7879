"""Batch-log reports against SQL over the same log."""

import pytest

from assayer.plans import run_log
from tests.conftest import assert_same, duck

CASES = [
    (run_log.validation_time, run_log.VALIDATION_TIME_SQL),
    (run_log.batch_cadence, run_log.BATCH_CADENCE_SQL),
    (run_log.slow_batches, run_log.SLOW_BATCHES_SQL),
    (run_log.batch_throughput, run_log.BATCH_THROUGHPUT_SQL),
    (run_log.replayed_batches, run_log.REPLAYED_BATCHES_SQL),
    (run_log.stream_run_summary, run_log.STREAM_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_hand_worked_cadence(spark):
    # Made-up log lines of one stream: run started at 0, three batches.
    log = spark.createDataFrame(
        [("s", 0, 0, 1500, 400, 1, 0), ("s", 1, 0, 2300, 250, 1, 0), ("s", 2, 0, 5300, 100, 1, 0)],
        "stream_id string, batch_id bigint, run_start_ms bigint, end_ms bigint, "
        "validate_ms bigint, valid_rows bigint, invalid_rows bigint")
    from assayer.operators import batch_log as bl
    cad = {r.batch_id: (r.since_prev_s, r.since_start_s) for r in bl.batch_cadence(log).collect()}
    assert cad == {0: (1.5, 1.5), 1: (0.8, 2.3), 2: (3.0, 5.3)}
    tot = {r.batch_id: r.total_s for r in bl.validation_time(log).collect()}
    assert tot == pytest.approx({0: 0.4, 1: 0.65, 2: 0.75})


def test_replay_keeps_latest_attempt(spark):
    # Made-up log: batch 1 failed in the first run and was logged again after a restart.
    log = spark.createDataFrame(
        [("s", 0, 0, 1000, 10, 5, 0), ("s", 1, 0, 2000, 10, 5, 0), ("s", 1, 0, 2000, 10, 5, 0),
         ("s", 1, 9000, 9500, 20, 6, 1), ("s", 2, 9000, 10500, None, None, None)],
        "stream_id string, batch_id bigint, run_start_ms bigint, end_ms bigint, "
        "validate_ms bigint, valid_rows bigint, invalid_rows bigint")
    from assayer.operators import batch_log as bl
    eff = {r.batch_id: (r.run_start_ms, r.end_ms) for r in bl.effective_log(log).collect()}
    assert eff == {0: (0, 1000), 1: (9000, 9500), 2: (9000, 10500)}
    rep = bl.replayed_batches(log).collect()
    assert [(r.batch_id, r.attempts, r.runs, r.lost_s) for r in rep] == [(1, 2, 2, 7.5)]
    s = bl.stream_run_summary(log).collect()[0]
    assert (s.batches, s.runs, s.uncounted, s.valid_rows, s.max_batch_id) == (3, 2, 1, 11, 2)


def test_latency_percentiles_within_rank_bounds(spark, medium):
    from assayer.operators import batch_log as bl
    log = spark.read.parquet(f"{medium}/batch_log.parquet")
    lines = {}
    for r in bl.with_cadence(bl.effective_log(log)).collect():
        lines.setdefault(r.stream_id, []).append(r)
    for r in run_log.batch_latency_percentiles(spark, medium).collect():
        rows = lines[r.stream_id]
        assert r.batches == len(rows)
        cad = sorted(x.since_prev_s for x in rows)
        for p, q in ((0.5, r.cadence_p50_s), (0.95, r.cadence_p95_s), (0.99, r.cadence_p99_s)):
            assert q in cad
            le = sum(x <= q for x in cad)
            assert (p - 0.01) * len(cad) <= le <= (p + 0.01) * len(cad) + 1
