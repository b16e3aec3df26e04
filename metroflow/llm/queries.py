"""Ready-to-run jobs over the tables of a data folder, at production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metroflow.common import read_table
from metroflow.llm import (
    backoff_scores, byte_bpe, hamming_search, language_profiles, lexical_search, line_runs, repeated_passages,
    sharded_clusters, shingle_join, source_mix, toxicity, vector_graph, warc_chunks)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list what the archives hold."""
    return warc_chunks.archived_pages(read_table(spark, data_dir, "pages"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among embeddings of the same label."""
    return vector_graph.near_embeddings(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return hamming_search.nearest_embeddings(read_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the vocabulary is read from `tokenizer_dir` or TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return backoff_scores.backoff_scores(read_table(spark, data_dir, "documents"))


def mix_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of sources at target weights takes."""
    return source_mix.mix_amounts(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language_profiles.predicted_languages(read_table(spark, data_dir, "documents"))


def shared_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    return line_runs.shared_line_digests(read_table(spark, data_dir, "documents"))


def near_copy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among documents."""
    return shingle_join.near_copy_links(read_table(spark, data_dir, "documents"))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur before."""
    return repeated_passages.passage_digests(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding."""
    return sharded_clusters.cluster_report(read_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.ranked_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
