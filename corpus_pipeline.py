"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

``STAGES`` holds the steps in order. Each takes the session, the documents its
predecessor left and the folder of input tables, and returns a DataFrame; all
but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlab.llm import jobs
from bidlab.llm.byte_pairs import encode
from bidlab.llm.decontamination import without_benchmark_passages
from bidlab.llm.exact_duplicates import without_exact_duplicates
from bidlab.llm.near_duplicates import without_near_duplicates
from bidlab.llm.quality import good_documents
from bidlab.llm.stages import take_small_batches, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    take_small_batches(spark)
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    take_small_batches(spark)
    return without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the wording of test items."""
    take_small_batches(spark)
    return without_benchmark_passages(docs, jobs.read(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; in small blocks, since all stages share the executors' memory."""
    take_small_batches(spark)
    return encode(docs, jobs.tokenizer(), block_bytes=8_000_000)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", cut_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
