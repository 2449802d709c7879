"""A table of each producer's newest reading, kept up to date by a stream.

A micro-batch adds the newest reading of each producer that it holds, as one
change folder of its own.  Which of two readings is newer does not depend on when
they arrive, so the table is the newest over all changes, whatever the cuts and
repeats of micro-batches.  Every so many batches the changes are folded into one
folder, from which later reads start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.operators.readings import cleansed_readings
from assayer.sources.tables import path_exists

FOLD_EVERY = 100  # micro-batches

# What makes a reading the newer one, from the weightiest on.
AGE = ("event_time", "broker_time", "topic", "partition", "offset")
COLUMNS = ("key", "event_time", "broker_time", "id", "value", "type")
SCHEMA = ("key binary, event_time timestamp, broker_time timestamp, topic string, partition int, offset bigint, "
          "id int, value double, type string")


def newest(readings: DataFrame) -> DataFrame:
    """One row per key: all columns of its newest reading."""
    rest = [F.col(name) for name in ("id", "value", "type")]
    return (readings.groupBy("key").agg(F.max_by(F.struct(*AGE, *rest), F.struct(*AGE)).alias("row"))
            .select("key", "row.*"))


def keyed_readings(records: DataFrame) -> DataFrame:
    """The cleansed readings of records that name their producer."""
    keep = ("key", "topic", "partition", "offset", "broker_time")
    return cleansed_readings(records, keep).where("key IS NOT NULL").withColumnRenamed("timestamp", "event_time")


def update_latest(batch: DataFrame, batch_id: int, path: str, fold_every: int = FOLD_EVERY) -> None:
    """Add a micro-batch to the table at ``path``; a repeated batch replaces its own change."""
    newest(keyed_readings(batch)).write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
    if batch_id % fold_every == fold_every - 1:
        _newest_up_to(batch.sparkSession, path, batch_id, fold_every).write.mode("overwrite").parquet(
            f"{path}/folds/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The table as it is now: key, event_time, broker_time, id, value and type."""
    if not path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    last = spark.read.parquet(f"{path}/changes").agg(F.max("batch_id")).first()[0]
    return _newest_up_to(spark, path, -1 if last is None else last, fold_every).select(*COLUMNS)


def _newest_up_to(spark: SparkSession, path: str, last: int, fold_every: int) -> DataFrame:
    """The newest readings of all batches up to the last, from the latest whole fold before it on."""
    fold = (last // fold_every) * fold_every - 1
    while fold >= 0 and not path_exists(spark, f"{path}/folds/batch_id={fold}/_SUCCESS"):
        fold -= fold_every
    changes = spark.read.schema(f"{SCHEMA}, batch_id bigint").parquet(f"{path}/changes").where(F.col("batch_id").between(fold + 1, last))
    if fold >= 0:
        changes = changes.drop("batch_id").unionByName(spark.read.schema(SCHEMA).parquet(f"{path}/folds/batch_id={fold}"))
    return newest(changes)


def start_latest(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = False,
                 trigger_s: float = 1.0, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the table at ``path`` up to date with a stream of topic records."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: update_latest(batch, batch_id, path, fold_every)))
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_s} seconds"}
    return writer.trigger(**trigger).start()
