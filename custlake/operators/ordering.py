"""Order-dependent operators: global record numbers and latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.sources.catalog import shared_dir


def record_number(
    df: DataFrame,
    order: list[str],
    output: str = "record_number",
    partitions: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Number rows from 1 in ``order`` without gaps, without one-task windows.

    Rows are range-partitioned on the order columns plus a random salt (rows
    with equal order keys are interchangeable, so the salt only splits a large
    group of copies over several tasks), sorted inside each partition, and
    numbered by their position plus the number of rows in earlier partitions.
    The per-partition counts are one row per partition, so the broadcast of
    the offsets is bounded by the partition count, not by the data. Range
    bounds are sampled anew on each evaluation, so the numbered rows are
    checkpointed (reliably, to the shared checkpoint directory) once and both
    the counts and the final numbers read that one copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    keys = [F.asc_nulls_first(c) for c in order] + [F.asc("_salt")]
    numbered = (
        df.withColumn("_salt", F.rand(seed))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    per_partition = numbered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_pid", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(output, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_salt", "_pid", "_pos", "_first", "_offset")
    )


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
) -> DataFrame:
    """Keep each key's whole first row under ``order`` (greatest first).

    ``order`` is a list of sort expressions such as
    ``F.desc_nulls_last("dt_atualizacao")``. All NULL keys form one group.
    Spark plans ``row_number() == 1`` with a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most one row per key and
    a hot key does not flood its reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def whole_row_order(df: DataFrame, skip: list[str] = ()) -> list[Column]:
    """Greatest-first order over every column, NULL lowest and NaN highest."""
    return [F.desc_nulls_last(c) for c in df.columns if c not in skip]
