"""Upsert of a current-state table by key, rewriting only touched buckets.

Parquet tables have no row-level MERGE, so the state table is partitioned by
a hash bucket of the key. An upsert reads only the buckets its updates touch
(partition pruning), keeps the winning row per key among old and new rows,
stages the result under the shared directory (cutting lineage, since a table
cannot be overwritten while it is being read) and then replaces exactly those
bucket partitions, each written by one task. Cost follows the size of the touched buckets, not of the
whole table, and rerunning the same upsert changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.operators.ordering import latest_per_key
from custlake.sources.catalog import Lake, fresh_dir

BUCKET_COLUMN = "key_bucket"
BUCKETS_PROPERTY = "custlake.key_buckets"


def create_bucketed(lake: Lake, table: str, schema, buckets: int | None = None) -> str:
    """Create a current-state table partitioned by key bucket.

    The bucket count is fixed when the table is created and stored with it,
    so every later upsert maps a key to the same bucket. By default it
    follows ``spark.sql.shuffle.partitions``, which a cluster sizes to its data.
    """
    n = buckets or int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    if BUCKET_COLUMN not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])
    return lake.create(table, schema, [BUCKET_COLUMN], {BUCKETS_PROPERTY: str(n)})


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_rows(
    lake: Lake, table: str, updates: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]
) -> list[int]:
    """Replace the rows of the touched key buckets, which are returned, by ``combine(old and new rows)``.

    ``table`` is made by :func:`create_bucketed`; ``updates`` carries the
    table's other columns. All rows of a key reach ``combine`` together with
    those of other keys, and it must keep some row of every bucket.
    """
    spark = lake.spark
    buckets = int(lake.property(table, BUCKETS_PROPERTY))
    state = lake.read(table)
    columns = [c for c in state.columns if c != BUCKET_COLUMN]
    incoming = updates.select(*columns).withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
    updates_dir = fresh_dir(spark, f"{table}-updates")
    combine(incoming).write.parquet(updates_dir)
    incoming = spark.read.schema(incoming.schema).parquet(updates_dir)
    touched = [r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect()]  # one number per bucket
    current = state.filter(F.col(BUCKET_COLUMN).isin(touched))
    staging = fresh_dir(spark, f"{table}-staging")
    combine(current.unionByName(incoming)).select(*state.columns).write.parquet(staging)
    lake.replace_partitions(table, spark.read.schema(state.schema).parquet(staging).repartition(BUCKET_COLUMN))
    return touched


def merge_latest(lake: Lake, table: str, updates: DataFrame, key: str, order: list[Column]) -> None:
    """Upsert ``updates`` into ``table`` keeping, per key, the first row under ``order``."""
    merge_rows(lake, table, updates, key, lambda rows: latest_per_key(rows, key, order))
