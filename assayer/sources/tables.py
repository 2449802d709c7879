"""Input tables and catalog tables at explicit paths.

A job that appends to a named table at a path must survive a restart with an
empty catalog.  Appending with ``saveAsTable`` to a table the catalog does not
know replaces the files at its path, so every write here registers the table
at its path first; registering an existing path keeps its files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread_input(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a scan before its messages are parsed, if the session asks for it.

    Parsing JSON is CPU-bound, and a topic stored in a few large row groups is
    parsed by a few tasks.  ``partitions``, or else the setting
    ``spark.assayer.parse.partitions``, names the number of tasks to use instead;
    without either a scan is left as it is.
    """
    partitions = partitions or df.sparkSession.conf.get("spark.assayer.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, table: str, path: str, schema: StructType,
                   partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Create ``table`` at ``path`` if the catalog lacks it, keeping existing files.

    When the entry is new, partitions already present at the path are added
    to the catalog, so rows written before a restart stay visible.  A table
    the catalog knows is left alone, so this is cheap to call per write.
    """
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING {fmt}{part} "
              f"LOCATION '{escaped}'")
    if partition_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as its files are now, whatever another session has replaced since."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_table(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the named table at ``path``, creating it on first use."""
    register_table(df.sparkSession, table, path, df.schema, fmt=fmt)
    df.write.format(fmt).mode("append").option("path", path).saveAsTable(table)


def overwrite_table(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Replace the content of the named table at ``path`` with ``df``.

    The table is registered before the write, so a lost catalog entry is
    restored instead of being created over unrelated files.
    """
    register_table(df.sparkSession, table, path, df.schema, fmt=fmt)
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(table)


def replace_partitions(df: DataFrame, table: str, path: str,
                       partition_by: tuple[str, ...], fmt: str = "parquet",
                       dynamic: bool = True) -> None:
    """Write ``df`` into the partitioned table, replacing only the partitions it holds.

    A replayed micro-batch writes the same partition values again, so its
    earlier rows are replaced rather than duplicated.  With ``dynamic``
    false every partition of the table is replaced.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in partition_by]
    ordered = df.select(*data_cols, *partition_by)
    register_table(spark, table, path, ordered.schema, partition_by=partition_by, fmt=fmt)
    # insertInto takes the overwrite mode from the session, so it is set for
    # this write only.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic" if dynamic else "static")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)

