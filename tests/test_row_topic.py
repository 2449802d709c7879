"""Row-topic jobs against SQL, plus hand-made messages for the edge cases."""

import pytest
from pyspark.sql import functions as F

from assayer.functions.rules import READING_RULES, validate
from assayer.operators.readings import parse_row_messages, row_validation
from assayer.plans import row_topic as rt
from tests.conftest import assert_same, duck

CASES = [
    (rt.cleansed_rows, rt.CLEANSED_ROWS_SQL, None),
    (rt.row_violations, rt.ROW_VIOLATIONS_SQL, None),
    (rt.int_rule, rt.INT_RULE_SQL, None),
    (rt.length_rule, rt.LENGTH_RULE_SQL, None),
    (rt.mask_rule, rt.MASK_RULE_SQL, None),
    (rt.rule_failure_counts, rt.RULE_FAILURE_COUNTS_SQL, None),
    (rt.violations_by_source, rt.VIOLATIONS_BY_SOURCE_SQL, None),
    (rt.top_invalid_sources, rt.TOP_INVALID_SOURCES_SQL, None),
    (rt.unknown_fields, rt.UNKNOWN_FIELDS_SQL, None),
    (rt.type_distribution, rt.TYPE_DISTRIBUTION_SQL, None),
    (rt.decode_payloads, rt.DECODE_PAYLOADS_SQL, None),
    (rt.duplicate_messages, rt.DUPLICATE_MESSAGES_SQL, None),
    (rt.source_activity, rt.SOURCE_ACTIVITY_SQL, None),
    (rt.messages_per_second, rt.MESSAGES_PER_SECOND_SQL, None),
    (rt.late_readings, rt.LATE_READINGS_SQL, None),
    (rt.readings_per_minute, rt.READINGS_PER_MINUTE_SQL, None),
    (rt.sliding_value_stats, rt.SLIDING_VALUE_STATS_SQL, None),
    (rt.producer_sessions, rt.PRODUCER_SESSIONS_SQL, None),
    (rt.id_counter_resets, rt.ID_COUNTER_RESETS_SQL, None),
    (rt.out_of_order_readings, rt.OUT_OF_ORDER_READINGS_SQL, None),
    (rt.arrival_delay_stats, rt.ARRIVAL_DELAY_STATS_SQL, None),
    (rt.value_histogram, rt.VALUE_HISTOGRAM_SQL, None),
    (rt.violations_by_hour, rt.VIOLATIONS_BY_HOUR_SQL, None),
    (rt.producer_time_drift, rt.PRODUCER_TIME_DRIFT_SQL, None),
    (rt.constraint_results, rt.CONSTRAINT_RESULTS_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, job, sql, cols):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql, cols)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_bucketed_order_jobs_match_unbucketed(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    # Tiny buckets force every stitching path: sessions and counters crossing buckets.
    assert_same(rt.producer_sessions(spark, folder, bucket_s=7), con, rt.PRODUCER_SESSIONS_SQL)
    assert_same(rt.id_counter_resets(spark, folder, bucket_size=5), con, rt.ID_COUNTER_RESETS_SQL)
    assert_same(rt.out_of_order_readings(spark, folder, bucket_size=5), con,
                rt.OUT_OF_ORDER_READINGS_SQL)


def _records(spark, payloads):
    rows = [(None if p is None else bytearray(p if isinstance(p, bytes) else p.encode()), 0, i)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def test_row_message_cases(spark):
    payloads = [
        '{"id":1,"timestamp":"2024-01-01 00:00:00","value":0.5,"type":"car"}',
        '{"id":2,"timestamp":1704067200,"value":0.5,"type":"car"}',
        '{"id":"6","timestamp":"2024-01-01 00:00:00","type":"car"}',
        '{"id":7,"type":12,"extra":true}',
        '{"ID":8}', '{}', '{"id":9,', '[{"id":10}]', '', None, b'\xff\xfe{"id":1}',
        '{"id":" 7 ","timestamp":"2024-02-30 00:00:00","type":"x"}',
        '{"id":2147483648,"timestamp":"2024-1-1 0:0:0","type":"car_________________"}',
        '{"id":"+7","timestamp":"2024-01-01 00:00:00","type":"car__________________"}',
        '{"id":12.5,"timestamp":"2024-01-01T00:00:00","value":"NaN","type":"\\u00e9\\ud83d\\ude00"}',
    ]
    p = {r.offset: r for r in parse_row_messages(_records(spark, payloads)).collect()}
    assert [p[i].malformed for i in range(len(payloads))] == [
        False, False, False, False, False, False, True, True, True, True, True,
        False, False, False, False]
    assert p[1].timestamp == "1704067200" and p[3].type == "12" and p[2].id == "6"
    v = {r.offset: r for r in row_validation(_records(spark, payloads)).annotated.collect()}
    assert v[0].violations == [] and v[0].valid
    assert v[1].violations == ["timestamp:mask"]
    assert v[2].violations == [] and v[2].valid
    assert v[3].violations == ["timestamp:not_null"]
    assert v[4].violations == ["id:not_null", "type:not_null", "timestamp:not_null"]
    assert v[11].violations == ["timestamp:mask"]
    assert v[12].violations == ["id:int", "timestamp:mask"]
    assert v[13].violations == ["type:max_length"]
    assert v[14].violations == ["id:int", "timestamp:mask"]
    good = {r.offset: r for r in row_validation(_records(spark, payloads)).valid.collect()}
    assert set(good) == {0, 2}
    assert good[2].id == 6 and good[2].value is None


def test_valid_rows_validate_again_clean(spark, medium):
    from assayer.sources.tables import read_table
    valid = row_validation(read_table(spark, medium, "reading_records")).valid
    texts = valid.select(*[F.col(c).cast("string").alias(c) for c in ("id", "timestamp", "value", "type")])
    again = validate(texts, READING_RULES)
    assert again.invalid.count() == 0


def test_valid_plus_invalid_is_input(spark, odd):
    from assayer.sources.tables import read_table
    rec = read_table(spark, odd, "reading_records")
    parsed = parse_row_messages(rec)
    v = row_validation(rec)
    assert v.valid.count() + v.invalid.count() == parsed.filter(~F.col("malformed")).count()


def test_typed_parse_and_losses(spark, medium):
    typed = rt.parse_rows_typed(spark, medium)
    assert typed.count() == rt._records(spark, medium).count()
    losses = rt.typed_parse_losses(spark, medium).collect()
    assert losses and all(r.raw_text is not None for r in losses)
    assert {r.field for r in losses} <= {"id", "value", "type"}


def test_quantiles_and_distinct_within_bounds(spark, medium):
    c = rt._cleansed(spark, medium).filter(~F.isnan("value") & F.col("value").isNotNull())
    vals = {}
    for r in c.select("type", "value").collect():
        vals.setdefault(r.type, []).append(r.value)
    for r in rt.value_quantiles(spark, medium).collect():
        xs = vals[r.type]
        n = len(xs)
        assert r.q in xs
        le = sum(x <= r.q for x in xs)
        assert (r.p - 0.01) * n <= le <= (r.p + 0.01) * n + 1
    ids = {}
    for r in rt._cleansed(spark, medium).select("type", "id").collect():
        ids.setdefault(r.type, set()).add(r.id)
    for r in rt.approx_distinct_ids(spark, medium).collect():
        exact = len(ids[r.type])
        if exact < 100:
            assert r.distinct_ids == exact
        else:
            assert abs(r.distinct_ids - exact) <= 0.05 * exact


def test_row_path_plan_parses_once_without_shuffle_or_python(spark, medium):
    from assayer.sources.tables import read_table
    valid = row_validation(read_table(spark, medium, "reading_records")).valid.select(
        "partition", "offset", "id", "timestamp", "value", "type")
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "key" not in scan[0].split("ReadSchema")[-1]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partition_count(spark, odd, partitions):
    con = duck(odd)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for job, sql in ((rt.producer_sessions, rt.PRODUCER_SESSIONS_SQL),
                         (rt.id_counter_resets, rt.ID_COUNTER_RESETS_SQL),
                         (rt.out_of_order_readings, rt.OUT_OF_ORDER_READINGS_SQL),
                         (rt.arrival_delay_stats, rt.ARRIVAL_DELAY_STATS_SQL),
                         (rt.constraint_results, rt.CONSTRAINT_RESULTS_SQL),
                         (rt.top_invalid_sources, rt.TOP_INVALID_SOURCES_SQL)):
            assert_same(job(spark, odd), con, sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_exact_quantile_with_null_group(spark):
    from assayer.operators.ordered import lower_quantile_micros
    rows = [("a", v) for v in (5, 1, 3, 2_000_000, 4)] + [(None, v) for v in (7, 3_500_000, 9, 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.quantile_micros for r in lower_quantile_micros(df, ["g"], "v", 0.5).collect()}
    assert got == {"a": 4, None: 7}
