"""Statistics over raw topic records: load, producers, partitions, repeats.

Every report here is a grouped aggregation, which Spark combines map-side
before the shuffle, so a producer sending a large share of the records is
reduced to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.messages import utc_floor
from assayer.operators.readings import producer_name

RECORD_POSITION = ("topic", "partition", "offset")


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, offset gaps, time span, null payloads."""
    g = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    return g.select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                    "first_time", "last_time", "null_values")


def messages_per_second(records: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct producers per broker second."""
    return records.groupBy(utc_floor(F.col("timestamp"), 1).alias("second")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("key").alias("producers"))


def source_activity(records: DataFrame) -> DataFrame:
    """Per producer: records, share of all records, partitions, time span and bytes.

    The total is one extra count, taken as a number, so no second pass over
    the grouped rows is needed.
    """
    total = records.count()
    return records.groupBy(producer_name().alias("producer")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    ).select("producer", "records",
             (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
             "partitions", "first_time", "last_time", "bytes")


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Groups of records with the same key and payload bytes (null keys match null keys)."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    g = records.filter(F.col("value").isNotNull()).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        first.alias("_first"))
    return g.filter(F.col("copies") > 1).select(
        "key", "value", "copies", "partitions", "first_time", "last_time",
        F.col("_first.offset").alias("first_offset"))
