"""Operators over a stored readings table (``id, timestamp, value, type``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.messages import to_epoch_seconds

READING_COLUMNS = ("id", "timestamp", "value", "type")

# Leading or trailing white space: Unicode white space plus the separator
# controls U+001C to U+001F, as Python's str.strip removes them.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(c):
    """Remove leading and trailing (Unicode) white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, non-null rows, distinct values and range of each reading column.

    All statistics come from one aggregation.  Times are profiled as epoch
    seconds; text by its length in code points.  NaN counts as a value and
    sorts above every number.
    """
    numeric = {"id": F.col("id").cast("double"), "value": F.col("value"),
               "timestamp": to_epoch_seconds(F.col("timestamp"))}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in READING_COLUMNS:
        aggs += [F.count(c).alias(f"{c}_nn"), F.count_distinct(c).alias(f"{c}_d")]
    for c, e in numeric.items():
        aggs += [F.min(e).alias(f"{c}_min"), F.max(e).alias(f"{c}_max")]
    aggs += [F.min(F.char_length("type")).alias("type_cmin"),
             F.max(F.char_length("type")).alias("type_cmax")]
    stats = df.agg(*aggs)
    rows = []
    for c in READING_COLUMNS:
        is_num = c in numeric
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col("rows"), F.col(f"{c}_nn").alias("non_null"),
            F.col(f"{c}_d").alias("distinct"),
            (F.col(f"{c}_min") if is_num else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"{c}_max") if is_num else F.lit(None).cast("double")).alias("max_value"),
            (F.col("type_cmin") if c == "type" else F.lit(None).cast("int")).alias("min_chars"),
            (F.col("type_cmax") if c == "type" else F.lit(None).cast("int")).alias("max_chars")))
    return stats.select(F.inline(F.array(*rows)))


def not_null_failures(df: DataFrame, columns=("id", "type", "timestamp")) -> DataFrame:
    """Rows failing the not-null rule, per required column, from one aggregation."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in columns])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("failing"), F.col("rows"))
        for c in columns])))


def repeated_ids(df: DataFrame) -> DataFrame:
    """Ids held by more than one row, with how many distinct rows hold them."""
    return (df.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*READING_COLUMNS)).alias("distinct_rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .filter(F.col("rows") > 1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``copies``; nulls equal nulls, text compared exactly."""
    return df.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def misparsed_envelopes(df: DataFrame) -> DataFrame:
    """Rows that are envelopes misread as one reading: only ``type`` holds array text."""
    t = strip_space(F.col("type"))
    hit = (F.col("id").isNull() & F.col("timestamp").isNull() & F.col("value").isNull()
           & t.startswith("[") & t.endswith("]"))
    return (df.filter(hit).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("labels", F.json_array_length("type")))


def dedupe_table(spark: SparkSession, table: str) -> str:
    """Replace a stored readings table with its distinct rows and their copy counts.

    The distinct rows are written next to the table's files and the table is
    pointed at them, so readers never see a half-written table.  Returns the
    new location.  The earlier files stay where they were.
    """
    meta = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    location = next(r["data_type"] for r in meta if r["col_name"] == "Location")
    target = f"{location.rstrip('/')}-distinct-{uuid.uuid4().hex[:8]}"
    current = spark.table(table)
    if "copies" in current.columns:
        # Already de-duplicated once: merge copy counts instead of resetting them.
        deduped = current.groupBy(*READING_COLUMNS).agg(
            F.sum(F.coalesce(F.col("copies"), F.lit(1))).cast("bigint").alias("copies"))
    else:
        deduped = distinct_rows(current.select(*READING_COLUMNS))
    deduped.write.mode("errorifexists").parquet(target)
    if "copies" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (copies BIGINT)")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return target
