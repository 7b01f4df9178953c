"""Corpus jobs over the tables of a folder; each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.llm import (
    archives,
    contamination,
    fill_in_middle,
    importance_sampling,
    language,
    line_duplicates,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    sharding,
    vector_search,
)
from custlake.sources.tables import read_table


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the documents, with its class, near lines and whether it repeats an earlier one."""
    return line_duplicates.line_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return contamination.contaminated_documents(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.document_languages(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.packed_documents(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of near equal bytes, and the place in it, of every document."""
    return sharding.shard_places(read_table(spark, base_dir, "documents"))


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.without_repeated_passages(read_table(spark, base_dir, "documents"), digest=True)


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of the archives that the pages were written to."""
    return archives.archived_pages(read_table(spark, base_dir, "pages"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the largest product with every fiftieth one."""
    return vector_search.nearest_embeddings(read_table(spark, base_dir, "embeddings"))


def fill_in_middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training, as digests."""
    return fill_in_middle.fill_in_middle_digests(read_table(spark, base_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark's texts, drawn by importance."""
    return importance_sampling.resampled_documents(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every document passes the quality rules, with what they measure."""
    return quality_rules.rated_documents(read_table(spark, base_dir, "documents"))
