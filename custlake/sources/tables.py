"""Readers of the landed and historical customer tables (Parquet).

Readers return lazy DataFrames; later selects and filters are pruned and
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "customer_feed"
CHANGELOG = "customer_changelog"
SILVER = "silver_customer"
LOAD_LOG = "load_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed update records: eleven text columns plus file lineage."""
    return read_table(spark, base_dir, FEED)


def read_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CHANGELOG)


def read_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SILVER)


def read_load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOAD_LOG)
