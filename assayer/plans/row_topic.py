"""Jobs over the row topic (``reading_records``): one JSON reading per message.

All of them start from the same decode-parse-validate projection
(:mod:`assayer.operators.readings`), so a change to a rule changes every
report consistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assayer.functions.messages import (READING_FIELDS, READING_SCHEMA, decode_payload, is_valid_utf8,
                                        parse_json, text_schema, typed_schema, utc_floor)
from assayer.functions.rules import IntRule, StringRule, TimestampRule
from assayer.operators import checks, ordered, topic_stats
from assayer.operators.landed import strip_space
from assayer.operators.readings import (MALFORMED, parse_row_messages, parse_rows_typed as typed_parse,
                                        producer_name, reading_outcomes, row_validation)
from assayer.sources.tables import read_table, spread_input

ROW_TOPIC = "reading_records"

# The vehicle types the producer sends.
KNOWN_TYPES = ("car", "bike", "plane", "motorcycle")

# Leading or trailing white space in the sense of Unicode (and of Python's
# str.strip), as a pattern for DuckDB's regular expressions.
EDGE_SPACE_RE2 = r"^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$"

RULE_CODES = ("id:not_null", "id:int", "type:not_null", "type:max_length",
              "timestamp:not_null", "timestamp:mask")

# The row-topic checks in SQL: payload text, malformed flag, field texts and
# the outcome of each rule per record.
ROW_CHECKS_SQL = r"""
WITH rec AS (
  SELECT topic, partition, "offset", key, timestamp AS broker_time, value AS raw,
         try(decode(value)) AS payload
  FROM reading_records),
p AS (
  SELECT *, NOT coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', FALSE)
    AS malformed
  FROM rec),
q AS (SELECT *, CASE WHEN NOT malformed THEN payload END AS good FROM p),
f AS (
  SELECT *,
    json_extract_string(good, '$.id') AS id_text,
    json_extract_string(good, '$.timestamp') AS timestamp_text,
    json_extract_string(good, '$.value') AS value_text,
    json_extract_string(good, '$.type') AS type_text
  FROM q),
r AS (
  SELECT *,
    CASE WHEN id_text IS NULL THEN 'null'
         WHEN regexp_full_match(id_text, '\s*[+-]?[0-9]+\s*')
          AND TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL THEN 'pass'
         ELSE 'fail' END AS id_outcome,
    CASE WHEN type_text IS NULL THEN 'null' WHEN length(type_text) <= 20 THEN 'pass' ELSE 'fail' END
      AS type_outcome,
    CASE WHEN timestamp_text IS NULL THEN 'null'
         WHEN regexp_full_match(timestamp_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'pass'
         ELSE 'fail' END AS ts_outcome
  FROM f)
SELECT *,
  list_filter([CASE id_outcome WHEN 'null' THEN 'id:not_null' WHEN 'fail' THEN 'id:int' END,
               CASE type_outcome WHEN 'null' THEN 'type:not_null' WHEN 'fail' THEN 'type:max_length' END,
               CASE ts_outcome WHEN 'null' THEN 'timestamp:not_null' WHEN 'fail' THEN 'timestamp:mask' END],
              lambda x: x IS NOT NULL) AS violations,
  NOT malformed AND id_outcome = 'pass' AND type_outcome = 'pass' AND ts_outcome = 'pass' AS valid,
  CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS producer
FROM r
"""

CLEANSED_SQL = f"""
SELECT partition, "offset", producer, broker_time,
       TRY_CAST(regexp_replace(id_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS id,
       strptime(timestamp_text, '%Y-%m-%d %H:%M:%S') AS timestamp,
       TRY_CAST(value_text AS DOUBLE) AS value, type_text AS type
FROM ({ROW_CHECKS_SQL}) WHERE valid
"""

CLEANSED_ROWS_SQL = f"SELECT partition, \"offset\", id, timestamp, value, type FROM ({CLEANSED_SQL})"

ROW_VIOLATIONS_SQL = f"""
SELECT partition, "offset", violations, valid FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed
"""

INT_RULE_SQL = f"""
SELECT partition, "offset", id_text, id_outcome AS outcome,
       CASE WHEN id_outcome = 'pass' THEN TRY_CAST(regexp_replace(id_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS id
FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed
"""

LENGTH_RULE_SQL = f"""
SELECT partition, "offset", CAST(length(type_text) AS INTEGER) AS n_chars, type_outcome AS outcome
FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed
"""

MASK_RULE_SQL = f"""
SELECT partition, "offset", ts_outcome AS outcome,
       CASE WHEN ts_outcome = 'pass' THEN strptime(timestamp_text, '%Y-%m-%d %H:%M:%S') END AS ts
FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed
"""

RULE_FAILURE_COUNTS_SQL = f"""
WITH c AS ({ROW_CHECKS_SQL}),
codes AS (SELECT unnest(['rows', 'valid', 'invalid', 'message:malformed', 'id:not_null', 'id:int',
                         'type:not_null', 'type:max_length', 'timestamp:not_null', 'timestamp:mask']) AS code)
SELECT code, CAST((SELECT count(*) FROM c WHERE CASE code
    WHEN 'rows' THEN NOT malformed WHEN 'valid' THEN valid
    WHEN 'invalid' THEN NOT malformed AND NOT valid WHEN 'message:malformed' THEN malformed
    ELSE NOT malformed AND list_contains(violations, code) END) AS BIGINT) AS count
FROM codes
"""

VIOLATIONS_BY_SOURCE_SQL = f"""
SELECT producer, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT malformed AND NOT valid) AS invalid,
       CASE WHEN count(*) FILTER (WHERE NOT malformed) > 0
            THEN count(*) FILTER (WHERE NOT malformed AND NOT valid) / count(*) FILTER (WHERE NOT malformed)
       END AS invalid_ratio
FROM ({ROW_CHECKS_SQL}) GROUP BY producer
"""

TOP_INVALID_SOURCES_SQL = f"""
WITH s AS (
  SELECT producer, count(*) FILTER (WHERE malformed OR NOT valid) AS bad, count(*) AS records
  FROM ({ROW_CHECKS_SQL}) WHERE producer IS NOT NULL GROUP BY producer)
SELECT CAST(row_number() OVER (ORDER BY bad DESC, producer) AS INTEGER) AS rank, producer, bad, records
FROM s WHERE bad > 0 ORDER BY bad DESC, producer LIMIT 10
"""

UNKNOWN_FIELDS_SQL = f"""
WITH k AS (SELECT DISTINCT partition, "offset", broker_time, unnest(json_keys(good)) AS field
           FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed)
SELECT field, count(*) AS records, min(broker_time) AS first_time FROM k
WHERE field NOT IN ('id', 'timestamp', 'value', 'type') GROUP BY field
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT type_text, count(*) AS records,
       lower(regexp_replace(type_text, '{EDGE_SPACE_RE2}', '', 'g')) AS normalized,
       coalesce(lower(regexp_replace(type_text, '{EDGE_SPACE_RE2}', '', 'g'))
                IN ('car', 'bike', 'plane', 'motorcycle'), FALSE) AS known
FROM ({ROW_CHECKS_SQL}) WHERE NOT malformed GROUP BY type_text
"""

DECODE_PAYLOADS_SQL = """
SELECT partition, "offset", try(decode(value)) AS payload, coalesce(try(decode(value)) IS NOT NULL, FALSE) AS valid_utf8
FROM reading_records
"""

DUPLICATE_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM reading_records WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) > 1
"""

SOURCE_ACTIVITY_SQL = """
SELECT CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS producer, count(*) AS records,
       count(*) / (SELECT count(*) FROM reading_records) AS share,
       count(DISTINCT partition) AS partitions, min(timestamp) AS first_time, max(timestamp) AS last_time,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM reading_records GROUP BY 1
"""

MESSAGES_PER_SECOND_SQL = """
SELECT date_trunc('second', timestamp) AS second, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes, count(DISTINCT key) AS producers
FROM reading_records GROUP BY 1
"""

LATE_READINGS_SQL = f"""
SELECT partition, "offset", producer, timestamp AS event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(timestamp)) / 1e6 AS delay_s
FROM ({CLEANSED_SQL}) WHERE epoch_us(broker_time) - epoch_us(timestamp) > 600000000
"""

READINGS_PER_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end, type,
       count(*) AS readings, count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS valued,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS mean_value
FROM ({CLEANSED_SQL}) GROUP BY ALL
"""

SLIDING_VALUE_STATS_SQL = f"""
WITH c AS ({CLEANSED_SQL}),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, * FROM c
      UNION ALL
      SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) - INTERVAL 5 MINUTE, * FROM c)
SELECT window_start, type, count(*) AS readings,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS mean_value
FROM w GROUP BY ALL
"""

PRODUCER_SESSIONS_SQL = f"""
WITH c AS (SELECT producer, timestamp FROM ({CLEANSED_SQL}) WHERE producer IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY producer ORDER BY timestamp))
                          <= 300000000 THEN 0 ELSE 1 END AS new FROM c),
s AS (SELECT *, sum(new) OVER (PARTITION BY producer ORDER BY timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT producer, min(timestamp) AS first_event, max(timestamp) AS last_event, count(*) AS readings
FROM s GROUP BY producer, sid
"""

ID_COUNTER_RESETS_SQL = f"""
WITH c AS (SELECT producer, partition, "offset", id FROM ({CLEANSED_SQL}) WHERE producer IS NOT NULL),
l AS (SELECT *, lag(id) OVER (PARTITION BY producer, partition ORDER BY "offset") AS prev FROM c)
SELECT producer, partition, count(*) AS readings, count(*) FILTER (WHERE id < prev) AS resets,
       min(id) AS min_id, max(id) AS max_id, arg_max(id, "offset") AS last_id
FROM l GROUP BY producer, partition
"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH c AS (SELECT producer, partition, "offset", timestamp FROM ({CLEANSED_SQL}) WHERE producer IS NOT NULL),
m AS (SELECT *, max(timestamp) OVER (PARTITION BY producer, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM c)
SELECT partition, "offset", producer, timestamp AS event_time, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 AS behind_s
FROM m WHERE timestamp < prior_max
"""

ARRIVAL_DELAY_STATS_SQL = f"""
WITH c AS (SELECT partition, epoch_us(broker_time) - epoch_us(timestamp) AS d FROM ({CLEANSED_SQL}))
SELECT partition, count(*) AS readings, min(d) / 1e6 AS min_delay_s, max(d) / 1e6 AS max_delay_s,
       avg(d) / 1e6 AS mean_delay_s, quantile_disc(d, 0.5) / 1e6 AS median_delay_s,
       count(*) FILTER (WHERE d > 600000000) AS late, count(*) FILTER (WHERE d < 0) AS ahead
FROM c GROUP BY partition
"""

VALUE_HISTOGRAM_SQL = f"""
WITH c AS ({CLEANSED_SQL}),
b AS (SELECT CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' WHEN value < 0 THEN 'lt0'
                  WHEN value >= 1 THEN 'ge1'
                  ELSE 'b' || CAST(floor(value * 10) AS INTEGER) END AS bin FROM c),
bins AS (SELECT unnest(['null', 'nan', 'lt0', 'b0', 'b1', 'b2', 'b3', 'b4', 'b5', 'b6', 'b7', 'b8', 'b9', 'ge1']) AS bin)
SELECT bins.bin, count(b.bin) AS readings FROM bins LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin
"""

VIOLATIONS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', broker_time) AS hour, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT malformed AND NOT valid) AS invalid,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'id:not_null')) AS id_not_null,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'id:int')) AS id_int,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'type:not_null')) AS type_not_null,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'type:max_length')) AS type_max_length,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'timestamp:not_null')) AS timestamp_not_null,
       count(*) FILTER (WHERE NOT malformed AND list_contains(violations, 'timestamp:mask')) AS timestamp_mask
FROM ({ROW_CHECKS_SQL}) GROUP BY 1
"""

PRODUCER_TIME_DRIFT_SQL = f"""
WITH c AS (SELECT producer, (epoch_us(broker_time) - epoch_us(timestamp)) / 1e6 AS d,
                  epoch_us(broker_time) / 1e6 AS bt
           FROM ({CLEANSED_SQL}) WHERE producer IS NOT NULL)
SELECT producer, count(*) AS readings, min(d) AS min_delay_s, max(d) AS max_delay_s, avg(d) AS mean_delay_s,
       regr_slope(d, bt) * 3600.0 AS drift_s_per_hour
FROM c GROUP BY producer
"""

CONSTRAINT_RESULTS_SQL_SOURCE = f"SELECT id, timestamp, value, type FROM ({CLEANSED_SQL})"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spread_input(read_table(spark, folder, ROW_TOPIC))


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed readings with their record position, producer and broker time."""
    v = row_validation(_records(spark, folder)).valid
    return v.select("partition", "offset", producer_name().alias("producer"), "broker_time",
                    *READING_FIELDS)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as UTF-8 text (null where not valid UTF-8)."""
    return _records(spark, folder).select(
        "partition", "offset", decode_payload(F.col("value")).alias("payload"),
        is_valid_utf8(F.col("value")).alias("valid_utf8"))


def parse_rows_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The lenient typed parse of each row message; unconvertible fields become null."""
    return typed_parse(_records(spark, folder))


def parse_rows_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each row message's four fields as text, unconverted."""
    p = parse_row_messages(_records(spark, folder))
    return p.select("partition", "offset", "malformed",
                    *[F.col(f).alias(f"{f}_text") for f in READING_FIELDS])


def row_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The rules each well-formed row message breaks, in rule order."""
    v = row_validation(_records(spark, folder)).annotated
    return v.select("partition", "offset", "violations", "valid")


def cleansed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings passing every rule, cast to their types, with their position."""
    return row_validation(_records(spark, folder)).valid.select(
        "partition", "offset", *READING_FIELDS)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings breaking a rule, with their raw field texts and violation codes."""
    inv = row_validation(_records(spark, folder)).invalid
    return inv.select("partition", "offset", *[F.col(f).alias(f"{f}_text") for f in READING_FIELDS],
                      "violations")


def _outcome(text, rule):
    """'null', 'pass' or 'fail' of one rule on field text."""
    ok = rule.conforms(text, StringType())
    return (F.when(text.isNull(), F.lit("null"))
            .when(F.coalesce(ok, F.lit(False)), F.lit("pass")).otherwise(F.lit("fail")))


def int_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-bit integer rule on each message's id text."""
    rule = IntRule("id", nullable=False)
    p = parse_row_messages(_records(spark, folder)).filter(~F.col("malformed"))
    outcome = _outcome(F.col("id"), rule)
    return p.select("partition", "offset", F.col("id").alias("id_text"), outcome.alias("outcome"),
                    F.when(outcome == "pass", rule.converted(F.col("id"), StringType())).alias("id"))


def length_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The maximum-length rule (20 characters) on each message's type text."""
    rule = StringRule("type", nullable=False, max_length=20)
    p = parse_row_messages(_records(spark, folder)).filter(~F.col("malformed"))
    return p.select("partition", "offset", F.char_length("type").alias("n_chars"),
                    _outcome(F.col("type"), rule).alias("outcome"))


def mask_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The timestamp mask yyyy-MM-dd HH:mm:ss on each message, with the parsed time."""
    rule = TimestampRule("timestamp", nullable=False, mask="yyyy-MM-dd HH:mm:ss")
    p = parse_row_messages(_records(spark, folder)).filter(~F.col("malformed"))
    outcome = _outcome(F.col("timestamp"), rule)
    return p.select("partition", "offset", outcome.alias("outcome"),
                    F.when(outcome == "pass", rule.converted(F.col("timestamp"), StringType())).alias("ts"))


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, invalid and malformed records and each rule code, over the whole topic.

    One aggregation counts everything; codes that never fire show 0.
    """
    return code_counts(reading_outcomes(_records(spark, folder)))


CODE_NAMES = ("rows", "valid", "invalid", MALFORMED, *RULE_CODES)


def code_count_aggs() -> list:
    """One count per code, over records annotated with ``malformed``, ``violations``, ``valid``."""
    aggs = [F.count_if(~F.col("malformed")).alias("rows"),
            F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("valid"),
            F.count_if(~F.col("malformed") & ~F.coalesce(F.col("valid"), F.lit(True))).alias("invalid"),
            F.count_if(F.col("malformed")).alias(MALFORMED)]
    return aggs + [F.count_if(F.coalesce(F.array_contains("violations", c), F.lit(False))).alias(c)
                   for c in RULE_CODES]


def code_counts(outcomes: DataFrame) -> DataFrame:
    """Counts per code from records annotated with ``malformed``, ``violations``, ``valid``."""
    names = list(CODE_NAMES)
    stats = outcomes.agg(*code_count_aggs())
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("code"), F.col(f"`{n}`").cast("bigint").alias("count")) for n in names])))


def violations_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Validation results per producer key."""
    o = reading_outcomes(_records(spark, folder))
    g = o.groupBy(producer_name().alias("producer")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("valid"),
        F.count_if(~F.coalesce(F.col("valid"), F.lit(True))).alias("invalid"))
    judged = F.col("valid") + F.col("invalid")
    return g.withColumn("invalid_ratio", F.when(judged > 0, F.col("invalid") / judged))


def top_invalid_sources(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The producers with the most malformed or invalid messages (a top-k report)."""
    o = reading_outcomes(_records(spark, folder)).filter(F.col("key").isNotNull())
    bad = F.col("malformed") | ~F.coalesce(F.col("valid"), F.lit(True))
    g = o.groupBy(producer_name().alias("producer")).agg(
        F.count_if(bad).alias("bad"), F.count(F.lit(1)).alias("records"))
    ranked = g.filter(F.col("bad") > 0).orderBy(F.col("bad").desc(), F.col("producer")).limit(top)
    w = Window.orderBy(F.col("bad").desc(), F.col("producer"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "producer", "bad", "records")


def unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload fields the reading schema does not name, per field."""
    p = parse_row_messages(_records(spark, folder)).filter(~F.col("malformed"))
    keys = F.array_distinct(F.json_object_keys("payload"))
    named = F.array(*[F.lit(f) for f in READING_FIELDS])
    return (p.select("broker_time", F.explode(F.array_except(keys, named)).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("records"),
                                  F.min("broker_time").alias("first_time")))


def typed_parse_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Fields present in a message that the typed parse turns into null.

    Both parses run in the same projection of each record, so the two
    readings of a message meet without a join.
    """
    payload = decode_payload(F.col("value"))
    both = _records(spark, folder).select("partition", "offset", F.inline(F.array(F.struct(
        parse_json(payload, text_schema(READING_FIELDS)).alias("raw"),
        parse_json(payload, typed_schema(READING_SCHEMA)).alias("typed")))))
    fields = ("id", "value", "type")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("raw").getField(f).alias("raw_text"),
                               F.col("typed").getField(f).isNull().alias("lost")) for f in fields])
    well_formed = F.col("raw").isNotNull() & F.col("raw").getField("_corrupt_record").isNull()
    return (both.filter(well_formed).select("partition", "offset", F.inline(pairs))
            .filter(F.col("raw_text").isNotNull() & F.col("lost"))
            .select("partition", "offset", "field", "raw_text"))


def type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw type label with its count and its normalised vehicle type."""
    p = parse_row_messages(_records(spark, folder)).filter(~F.col("malformed"))
    g = p.groupBy(F.col("type").alias("type_text")).agg(F.count(F.lit(1)).alias("records"))
    normalized = F.lower(strip_space(F.col("type_text")))
    return g.select("type_text", "records", normalized.alias("normalized"),
                    F.coalesce(normalized.isin(list(KNOWN_TYPES)), F.lit(False)).alias("known"))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: the same key and payload sent more than once."""
    return topic_stats.duplicate_messages(_records(spark, folder))


def source_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How much each producer sends and when."""
    return topic_stats.source_activity(_records(spark, folder))


def messages_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Offered load: records and payload bytes per broker second."""
    return topic_stats.messages_per_second(_records(spark, folder))


def _delay_micros():
    return F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("timestamp"))


def late_readings(spark: SparkSession, folder: str, delay_s: int = 600) -> DataFrame:
    """Cleansed readings that reached the topic more than ``delay_s`` after their event time."""
    c = _cleansed(spark, folder)
    return c.filter(_delay_micros() > F.lit(delay_s * 1_000_000)).select(
        "partition", "offset", "producer", F.col("timestamp").alias("event_time"), "broker_time",
        (_delay_micros() / F.lit(1e6)).alias("delay_s"))


def _valued():
    return F.col("value").isNotNull() & ~F.isnan("value")


def readings_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean value per type in one-minute event-time windows."""
    c = _cleansed(spark, folder)
    g = c.groupBy(F.window("timestamp", "1 minute").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(_valued()).alias("valued"),
        F.avg(F.when(_valued(), F.col("value"))).alias("mean_value"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "type", "readings", "valued", "mean_value")


def sliding_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Value statistics per type over ten-minute windows sliding every five minutes."""
    c = _cleansed(spark, folder)
    v = F.when(_valued(), F.col("value"))
    g = c.groupBy(F.window("timestamp", "10 minutes", "5 minutes").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("readings"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"), F.avg(v).alias("mean_value"))
    return g.select(F.col("w.start").alias("window_start"), "type", "readings",
                    "min_value", "max_value", "mean_value")


def producer_sessions(spark: SparkSession, folder: str,
                      bucket_s: int = ordered.DEFAULT_TIME_BUCKET_S) -> DataFrame:
    """Activity sessions per producer, split at event-time gaps over five minutes."""
    c = _cleansed(spark, folder).filter(F.col("producer").isNotNull())
    return ordered.gap_sessions(c, ["producer"], "timestamp", gap_s=300, bucket_s=bucket_s)


def id_counter_resets(spark: SparkSession, folder: str,
                      bucket_size: int = ordered.DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Places where a producer's ids fall back, per producer and partition, in offset order."""
    c = _cleansed(spark, folder).filter(F.col("producer").isNotNull())
    r = ordered.counter_resets(c, ["producer", "partition"], "offset", "id", bucket_size)
    return r.select("producer", "partition", "readings", "resets",
                    F.col("min_value").alias("min_id"), F.col("max_value").alias("max_id"),
                    F.col("last_value").alias("last_id"))


def lost_readings(spark: SparkSession, folder: str, bucket_size: int = 100_000) -> DataFrame:
    """Gaps in the numbers that a producer gives its readings, per topic partition.

    A producer never checks its sends, so a number that is missing between two of
    its records stands for a reading that was lost, unless records without a
    readable number lie between them.  A repeated payload is a retry and is ignored.
    """
    group = ["key", "topic", "partition"]
    records = spread_input(read_table(spark, folder, ROW_TOPIC)).where("key IS NOT NULL")
    parsed = parse_row_messages(records, fields=("id",), keep=(*group, "offset", "value"))
    number = F.trim("id")
    numbered = parsed.select(*group, "offset", F.when(number.rlike("^[+-]?[0-9]{1,18}$"), number.try_cast("bigint")).alias("number"),
                             F.unhex(F.sha2("raw_value", 256)).alias("digest"))
    # Of equal payloads with a number the first counts; every other record does.
    place = F.when(F.col("number").isNull(), F.col("offset"))
    once = (numbered.withColumn("place", place).groupBy(*group, "digest", "place")
            .agg(F.min("offset").alias("offset"), F.any_value("number").alias("number")))
    gaps = ordered.number_gaps(once, group, "offset", "number", bucket_size)
    missing = F.col("last_missing") - F.col("first_missing") + 1
    return gaps.select(*group, "offset", "first_missing", "last_missing", missing.alias("missing"),
                       F.col("unnumbered").alias("unreadable"), F.greatest(missing - F.col("unnumbered"), F.lit(0)).alias("lost"))


def out_of_order_readings(spark: SparkSession, folder: str,
                          bucket_size: int = ordered.DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Readings behind a later event already seen from the same producer and partition."""
    c = _cleansed(spark, folder).filter(F.col("producer").isNotNull()).select(
        "producer", "partition", "offset", "timestamp")
    late = ordered.behind_prior_max(c, ["producer", "partition"], "offset", "timestamp", bucket_size)
    return late.select("partition", "offset", "producer", F.col("timestamp").alias("event_time"),
                       "prior_max",
                       ((F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("behind_s"))


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from event to topic per partition, with an exact lower median.

    One pass counts delays per (partition, whole second); the statistics
    roll up from those bins and the median is refined inside its one bin.
    """
    c = _cleansed(spark, folder).select("partition", _delay_micros().alias("d"))
    bins = c.groupBy("partition", F.floor(F.col("d") / F.lit(1_000_000)).alias("_bin")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("d").alias("_min"), F.max("d").alias("_max"),
        F.sum("d").alias("_sum"), F.count_if(F.col("d") > F.lit(600_000_000)).alias("_late"),
        F.count_if(F.col("d") < 0).alias("_ahead"))
    stats = bins.groupBy("partition").agg(
        F.sum("_c").cast("bigint").alias("readings"),
        (F.min("_min") / F.lit(1e6)).alias("min_delay_s"), (F.max("_max") / F.lit(1e6)).alias("max_delay_s"),
        (F.sum("_sum") / F.sum("_c") / F.lit(1e6)).alias("mean_delay_s"),
        F.sum("_late").cast("bigint").alias("late"), F.sum("_ahead").cast("bigint").alias("ahead"))
    med = ordered.lower_quantile_micros(c, ["partition"], "d", 0.5,
                                        hist=bins.select("partition", "_bin", "_c"))
    return stats.join(med, "partition", "left").select(
        "partition", "readings", "min_delay_s", "max_delay_s", "mean_delay_s",
        (F.col("quantile_micros") / F.lit(1e6)).alias("median_delay_s"), "late", "ahead")


def violations_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker hour: records, malformed, valid and invalid readings and each rule code.

    Shows when a producer started sending bad readings; one aggregation.
    """
    o = reading_outcomes(_records(spark, folder))
    aggs = [F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed"),
            F.count_if(F.coalesce("valid", F.lit(False))).alias("valid"),
            F.count_if(~F.coalesce("valid", F.lit(True))).alias("invalid")]
    aggs += [F.count_if(F.coalesce(F.array_contains("violations", c), F.lit(False))).alias(c.replace(":", "_"))
             for c in RULE_CODES]
    return o.groupBy(utc_floor(F.col("broker_time"), 3600).alias("hour")).agg(*aggs)


def producer_time_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer: delay from event to broker and its trend, to flag drifting clocks.

    ``drift_s_per_hour`` is the least-squares slope of the delay over broker
    time; a producer whose clock runs slow or fast shows a steady slope.
    One aggregation, combined map-side.
    """
    c = _cleansed(spark, folder).filter(F.col("producer").isNotNull())
    delay = _delay_micros() / F.lit(1e6)
    at = F.unix_micros("broker_time") / F.lit(1e6)
    return c.groupBy("producer").agg(
        F.count(F.lit(1)).alias("readings"), F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"), F.avg(delay).alias("mean_delay_s"),
        (F.regr_slope(delay, at) * F.lit(3600.0)).alias("drift_s_per_hour"))


HISTOGRAM_BINS = ("null", "nan", "lt0", "b0", "b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8", "b9", "ge1")


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed values in ten equal bins over [0, 1), with null, NaN and out-of-range apart."""
    v = F.col("value")
    conds = {"null": v.isNull(), "nan": F.isnan(v), "lt0": v < 0, "ge1": (v >= 1) & ~F.isnan(v)}
    for k in range(10):
        conds[f"b{k}"] = (v >= F.lit(k / 10)) & (v < F.lit((k + 1) / 10)) & ~F.isnan(v)
    stats = _cleansed(spark, folder).agg(
        *[F.count_if(F.coalesce(conds[b], F.lit(False))).alias(b) for b in HISTOGRAM_BINS])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("bin"), F.col(b).cast("bigint").alias("readings"))
        for b in HISTOGRAM_BINS])))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of cleansed values per type (rank error 1/accuracy)."""
    c = _cleansed(spark, folder).filter(_valued())
    g = c.groupBy("type").agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx("value", list(QUANTILES), accuracy).alias("qs"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return g.select("type", "n", F.arrays_zip(ps.alias("p"), F.col("qs").alias("q")).alias("z")) \
        .select("type", F.inline("z"), "n").select("type", "p", "n", "q")


def approx_distinct_ids(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Readings and an HLL estimate of distinct ids per type."""
    c = _cleansed(spark, folder)
    return c.groupBy("type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("distinct_ids"))


def constraint_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored constraint tested against the cleansed readings of the row topic."""
    suite = checks.constraints_from_specs(read_table(spark, folder, "check_specs"))
    data = _cleansed(spark, folder).select(*READING_FIELDS)
    return checks.verify(data, suite).select("constraint_id", "check_name", "level", "value", "status")


def _constraint_results_sql() -> str:
    from assayer.plans.landed import metrics_sql
    return (f"SELECT constraint_id, check_name, level, value, status "
            f"FROM ({metrics_sql(CONSTRAINT_RESULTS_SQL_SOURCE)})")


CONSTRAINT_RESULTS_SQL = _constraint_results_sql()
