"""The corpus operators as jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels``, ``conversations`` and ``embeddings`` as Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlab.llm.byte_pairs import Tokenizer, round_trip_digests
from bidlab.llm.conversations import ordered_turns, prefix_trie, shared_openings
from bidlab.llm.decontamination import benchmark_passages
from bidlab.llm.exact_duplicates import exact_duplicate_groups
from bidlab.llm.labelled_urls import labelled_urls
from bidlab.llm.language_id import identify_languages
from bidlab.llm.language_model import score_documents
from bidlab.llm.licenses import license_statements
from bidlab.llm.near_duplicates import near_duplicate_groups
from bidlab.llm.quality import quality
from bidlab.llm.secrets import secret_spans
from bidlab.llm.toxicity import toxicity
from bidlab.llm.url_filter import judge_urls
from bidlab.llm.whitening import whiten
from bidlab.sources.readers import table_path

#: Which sites may be crawled: host and start of the path; the longest that fits holds.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(folder: str | None = None) -> Tokenizer:
    """The byte-pair ranks in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    return Tokenizer.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's url is allowed, by a rule or else by what labelled urls teach."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES, labelled_urls(spark))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is test items' wording, and which items those are."""
    found = benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return score_documents(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    return toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return round_trip_digests(read(spark, data_dir, "documents"), tokenizer())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each document's exact copies stays."""
    return exact_duplicate_groups(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), words=4, percent=80)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in each document."""
    return license_statements(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, plain and encoded."""
    found = secret_spans(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefixes that conversations share, once each group of five opens alike."""
    return prefix_trie(shared_openings(ordered_turns(read(spark, data_dir, "conversations"))))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in sixteen uncorrelated components."""
    return whiten(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(read(spark, data_dir, "documents"))
