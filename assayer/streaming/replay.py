"""Replaying the quarantine of the cleanse job after its rules were widened.

What the row-topic job set aside keeps its message, so it can be judged again
without the topic.  Recovered readings are stored with the position of their
record and their place in it, and appended to the cleansed table.  The quarantine
keeps every item with its codes; :func:`still_quarantined` leaves out those that
a replay has recovered since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.messages import READING_FIELDS
from assayer.functions.rules import LENIENT_TIME_RULES
from assayer.operators.envelopes import envelope_validation
from assayer.operators.readings import parse_row_messages, validate_rows
from assayer.sources.tables import current_table, register_table, replace_partitions
from assayer.streaming.settings import BATCH_KEYS, CleanseSettings, ensure_tables

PLACE = ("topic", "partition", "offset", "pos")
REPLAYS = "replay"  # stream id of replayed readings; each replay is a batch of it


def recover(messages: DataFrame) -> DataFrame:
    """The readings that pass now, with topic, partition, offset and pos.

    ``messages`` are topic records of the row topic.  A reading's time may also be
    epoch seconds, and an envelope of parallel arrays is unpacked; a single reading
    has pos 0.  A message is one or the other, so nothing comes twice.
    """
    single = validate_rows(parse_row_messages(messages), LENIENT_TIME_RULES).valid.withColumn("pos", F.lit(0))
    packed = envelope_validation(messages, keep=("topic", "partition", "offset")).valid
    columns = [*PLACE, *READING_FIELDS]
    return single.select(*columns).unionByName(packed.select(*columns))


def replay_quarantine(spark: SparkSession, s: CleanseSettings) -> DataFrame:
    """Judge the quarantine again and append what passes; returns all readings recovered so far.

    Readings that an earlier replay recovered are left out, so a second replay adds
    nothing.  A replay that failed after storing its readings, before they reached
    the cleansed table, is completed by the next one.
    """
    ensure_tables(spark, s)
    recovered = _recovered(spark, s)
    last = recovered.agg(F.max("batch_id")).first()[0]
    if last is not None:
        _append(spark, s, last)
    messages = (current_table(spark, s.tables["quarantine"]).where("payload IS NOT NULL")
                .select("topic", "partition", "offset", F.col("payload").alias("value")).distinct())
    new = recover(messages).join(recovered, list(PLACE), "left_anti")
    number = 0 if last is None else last + 1
    batch = new.select("*", F.lit(REPLAYS).alias("stream_id"), F.lit(number).cast("bigint").alias("batch_id"))
    replace_partitions(batch, f"{s.table}_recovered", s.table_path("_recovered"), BATCH_KEYS, fmt=s.output_format)
    _append(spark, s, number)
    return _recovered(spark, s).select(*PLACE, *READING_FIELDS)


def still_quarantined(spark: SparkSession, s: CleanseSettings) -> DataFrame:
    """The quarantine without the items of which a replay has recovered readings."""
    place = ["topic", "partition", "offset"]
    return current_table(spark, s.tables["quarantine"]).join(_recovered(spark, s).select(*place).distinct(), place, "left_anti")


def _recovered(spark: SparkSession, s: CleanseSettings) -> DataFrame:
    table = f"{s.table}_recovered"
    columns = ("topic string, partition int, offset bigint, pos int, id int, timestamp timestamp, value double, "
               "type string, stream_id string, batch_id bigint")
    register_table(spark, table, s.table_path("_recovered"), StructType.fromDDL(columns),
                   partition_by=BATCH_KEYS, fmt=s.output_format)
    return current_table(spark, table)


def _append(spark: SparkSession, s: CleanseSettings, number: int) -> None:
    """Write a replay's readings to its own partition of the cleansed table, again if they are there."""
    batch = _recovered(spark, s).where(F.col("batch_id") == number)
    replace_partitions(batch.select(*READING_FIELDS, *BATCH_KEYS), s.tables["cleansed"], s.table_path(), BATCH_KEYS,
                       fmt=s.output_format)
