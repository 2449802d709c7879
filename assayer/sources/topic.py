"""Topic records: the stream source's record schema, readers and writers.

With broker addresses the reader and writer use Spark's Kafka connector.
Without them a folder of Parquet files holding records in the same schema
stands in for the topic, which is how archived topics are usually kept and
how the jobs here are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from assayer.operators.ranking import with_global_rank
from assayer.sources.tables import path_exists

# Record schema of Spark's Kafka source.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

DEFAULT_TOPIC = "data-stream"

FILE_RECORDS = 100_000  # about the most records in a file of an archive's portion

PORTIONS_FROM_MS = 946_684_800_000  # modification time of an archive's first portion


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         **options: str) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``; earliest offsets by default."""
    if not servers:
        raise ValueError("broker addresses are required")
    if not topic:
        raise ValueError("a topic is required")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def kafka_sink_options(servers: str, topic: str, linger_ms: int = 100,
                       **options: str) -> dict[str, str]:
    """Options for writing to a topic with ``format("kafka")``."""
    if not servers:
        raise ValueError("broker addresses are required")
    opts = {"kafka.bootstrap.servers": servers, "topic": topic,
            "kafka.linger.ms": str(linger_ms)}
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def read_topic(spark: SparkSession, servers: str | None, topic: str, *,
               archive: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None, max_records: int | None = None,
               portions: str | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topic`` as an unbounded stream of records.

    ``servers`` selects the Kafka connector.  Without it, ``archive`` names a
    folder (or file) of Parquet record files read with the same schema; each
    new file is picked up by the next micro-batch.

    ``max_records`` bounds the records of a micro-batch.  A file-based stream is
    bounded by files only, so an archive is first cut into portions of that size
    in the folder ``portions``, as it is when the stream first starts.
    """
    if max_records and servers:
        options = {"maxOffsetsPerTrigger": str(max_records), **options}
    elif max_records and archive:
        if not portions:
            raise ValueError("give a folder for the archive's portions")
        store_portions(read_topic_batch(spark, None, topic, archive=archive), portions, max_records)
        archive, max_files_per_trigger = portions, portion_files(max_records)
        options = {"recursiveFileLookup": "true", **options}
    if servers:
        return (spark.readStream.format("kafka")
                .options(**kafka_source_options(servers, topic, starting_offsets, **options))
                .load())
    if not archive:
        raise ValueError("give broker addresses or an archive folder for the topic")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).parquet(stream_path(spark, archive))


def portion_files(max_records: int) -> int:
    """Files of a portion, so that a large one is read by several tasks."""
    return -(-max_records // FILE_RECORDS)


def store_portions(records: DataFrame, path: str, max_records: int) -> None:
    """Store records in portions of at most ``max_records``, which a stream takes in offset order.

    Every portion but the last has ``portion_files`` files, so that a stream can take
    one by their number.  All partitions of the topic advance together.  The file source goes by
    modification time, so each file gets the time that its number stands for.
    Portions that are there already stay, so a restarted stream finds the same ones.
    """
    spark = records.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ranked = with_global_rank(records, ["offset", "topic", "partition"], "_rank")
        # Files are numbered through all portions.
        files, within = portion_files(max_records), F.col("_rank") % max_records
        number = F.floor(F.col("_rank") / max_records) * files + F.floor(within * files / max_records)
        portions = ranked.withColumn("portion", number).drop("_rank")
        portions.repartition("portion").write.partitionBy("portion").mode("overwrite").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for portion in files.listStatus(folder):
        name = portion.getPath().getName()
        if name.startswith("portion="):
            for file in files.listStatus(portion.getPath()):
                files.setTimes(file.getPath(), PORTIONS_FROM_MS + 1000 * int(name.split("=")[1]), -1)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob.

    The stream source needs a folder or a pattern; a pattern matching exactly
    the one file reads it as a stream of one file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_topic_batch(spark: SparkSession, servers: str | None, topic: str, *,
                     archive: str | None = None, **options: str) -> DataFrame:
    """Read every record of ``topic`` once, as a bounded table."""
    if servers:
        opts = kafka_source_options(servers, topic, **options)
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    if not archive:
        raise ValueError("give broker addresses or an archive folder for the topic")
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(archive)


def partition_for(key: Column, value: Column, partitions: int) -> Column:
    """Topic partition of a message: keyed ones by key hash, others by payload hash."""
    return F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(partitions)).cast("int")


def write_topic(df: DataFrame, servers: str | None, topic: str = DEFAULT_TOPIC, *,
                archive: str | None = None, partitions: int = 3,
                linger_ms: int = 100, **options: str) -> DataFrame:
    """Publish the ``key``/``value`` rows of ``df`` as messages to ``topic``.

    Returns the messages as sent: ``key``, ``value`` and ``topic``.  With
    broker addresses they go to Kafka; otherwise they are appended as record
    files to ``archive``, with broker positions assigned here: a partition
    from the key (or the payload for unkeyed messages) and offsets that rise
    within a partition, from the greatest one stored.  One writer at a time may
    append to an archive; the messages returned are read back from it.
    """
    cols = df.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    msgs = df.select(key.alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        (msgs.write.format("kafka")
         .options(**kafka_sink_options(servers, topic, linger_ms, **options)).save())
        return msgs.select("key", "value", F.lit(topic).alias("topic"))
    if not archive:
        raise ValueError("give broker addresses or an archive folder for the topic")
    spark = df.sparkSession
    last = -1
    if path_exists(spark, archive):
        stored = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(archive).agg(F.max("offset")).first()[0]
        last = last if stored is None else stored
    records = msgs.select(
        "key", "value", F.lit(topic).alias("topic"),
        partition_for(F.col("key"), F.col("value"), partitions).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    # Most of a payload is digits, which this codec stores in about half the room.
    records.write.mode("append").option("compression", "zstd").parquet(archive)
    return (spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(archive)
            .where(F.col("offset") > last).select("key", "value", "topic"))
