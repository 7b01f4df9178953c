"""Bring a second copy of a partitioned table up to date by moving only what differs.

Each copy is summed up where it lies: rows are dealt into buckets by their
hash, and a bucket is described by its number of rows and two sums of their hashes. Only
buckets whose descriptions differ are compared row by row and taken from the
source; the rest of a touched partition comes from the copy itself, and untouched
partitions keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.customer import PARTITION_COLUMN
from custlake.sources.catalog import Lake, staged

BUCKETS = 64


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with their hash and bucket. A hash passes over NULLs, so their places are hashed too."""
    places = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in rows.columns])
    hashed = rows.withColumn("_hash", F.xxhash64(places, *rows.columns))
    return hashed.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))


def _described(rows: DataFrame, buckets: int) -> DataFrame:
    low, high = F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("_hash", 32)
    return _dealt(rows, buckets).groupBy(PARTITION_COLUMN, "_bucket").agg(
        F.struct(F.count(F.lit(1)).alias("rows"), F.sum(low).alias("low"), F.sum(high).alias("high")).alias("_sums")
    )


def sync(lake: Lake, table: str, source: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Make ``table`` equal to ``source``: the same rows, each as often.

    Returns one row per partition in which they differed: rows_added and
    rows_removed count what the table held too rarely and too often. Syncing again returns no rows.
    """
    replica = lake.read(table)
    source = source.select(*replica.columns)
    theirs = _described(replica, buckets).withColumnRenamed("_sums", "_theirs")
    both = _described(source, buckets).join(theirs, [PARTITION_COLUMN, "_bucket"], "full")
    key = [PARTITION_COLUMN, "_bucket"]
    apart = staged(both.filter(~F.col("_sums").eqNullSafe(F.col("_theirs"))).select(*key), "unequal-buckets")
    touched = [r[0] for r in apart.select(PARTITION_COLUMN).distinct().collect()]  # one value per partition

    def in_touched(rows: DataFrame) -> DataFrame:
        return _dealt(rows.filter(F.col(PARTITION_COLUMN).isin(touched)), buckets).drop("_hash")

    moved = staged(in_touched(source).join(apart, key, "left_semi").drop("_bucket"), "moved-rows")
    replaced = in_touched(replica).join(apart, key, "left_semi").drop("_bucket")
    surplus = (
        moved.withColumn("_n", F.lit(1))
        .unionByName(replaced.withColumn("_n", F.lit(-1)))
        .groupBy(*replica.columns)
        .agg(F.sum("_n").alias("_n"))
    )
    report = staged(
        surplus.groupBy(PARTITION_COLUMN)
        .agg(
            F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"),
        )
        .filter("rows_added + rows_removed > 0"),
        "sync-report",
    )
    stays = in_touched(replica).join(apart, key, "left_anti").drop("_bucket")
    content = staged(stays.unionByName(moved), f"{table}-content")
    lake.replace_listed(table, content.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN, touched)
    return report
