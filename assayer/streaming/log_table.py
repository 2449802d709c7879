"""The stored batch-log table and its upsert.

The table is partitioned by ``stream_id``.  An upsert reads only the stored
partitions of the streams it touches, merges them with the new lines to one
effective line per (stream_id, batch_id), and replaces just those
partitions.  A replayed batch therefore replaces its earlier line, and
merging the same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayer.operators.batch_log import LOG_COLUMNS, effective_log
from assayer.session import checkpoint_root
from assayer.sources.tables import register_table, replace_partitions


def merge_log(lines: DataFrame, table: str, path: str) -> None:
    """Upsert batch-log ``lines`` into the log table at ``path``."""
    spark = lines.sparkSession
    lines = lines.select(*LOG_COLUMNS)
    ordered = lines.select(*[c for c in LOG_COLUMNS if c != "stream_id"], "stream_id")
    register_table(spark, table, path, ordered.schema, partition_by=("stream_id",))
    touched = lines.select("stream_id").distinct()
    stored = spark.table(table).join(touched, "stream_id", "left_semi").select(*LOG_COLUMNS)
    checkpoint_root(spark)
    # Cut the lineage to the stored partitions before they are replaced.
    merged = effective_log(stored.unionByName(lines)).checkpoint(eager=True)
    replace_partitions(merged, table, path, partition_by=("stream_id",))
