"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode.

Each stage gets what the one before has kept, and its decisions take effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.benchmark_leaks import leaks, stored_index
from assayer.llm.byte_pairs import encode_and_decode
from assayer.llm.fuzzy_lines import keep_first_lines
from assayer.llm.near_documents import near_documents
from assayer.llm.quality_resampling import resample
from assayer.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality sample has."""
    verdicts = resample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(verdicts.where("NOT kept"), "doc_id", "left_anti")


def keep_one_of_similar_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any text go."""
    lines = keep_first_lines(docs).where("n_removed = 0 OR trim(text) <> ''").select("doc_id", F.col("text").alias("rest"))
    return docs.join(lines, "doc_id").withColumns({"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}).drop("rest")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return docs.join(near_documents(docs).where("NOT kept"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    found = leaks(stored_index(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", keep_good_text),
    ("lines", keep_one_of_similar_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{path}/{name.replace(' ', '-')}")
    return docs
