"""Previous and next rows within a key, safe for very hot keys.

``Window.partitionBy(key)`` puts every row of a key in one task, which a key
holding a large share of the data turns into one straggler. Here rows are
range-partitioned on ``(key, order...)`` instead, so a hot key's rows spread
over several consecutive range partitions. Neighbours are taken with windows
over ``(key, range partition)`` groups, each bounded by one partition's size;
the first and last row of each group then take their missing neighbour from
a summary with one row per (key, range partition), which is small. The
range-partitioned rows are checkpointed to the shared checkpoint directory so
both passes see the same partition ids (and lineage is cut there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.sources.catalog import shared_dir


def with_neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    columns: list[str],
    previous: bool = True,
    following: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each of ``columns``.

    ``order`` must make rows of a key totally ordered (rows tied on every
    order column must be interchangeable). Neighbours never cross keys;
    missing neighbours are NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew on every evaluation, so the partition ids
    # are fixed once by a reliable checkpoint before both branches read them.
    shared_dir(spark)
    ranged = (
        df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
        .withColumn("_grp", F.spark_partition_id())
        .checkpoint()
    )
    order_struct = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c).alias(c) for c in columns])
    w = Window.partitionBy(key, "_grp").orderBy(*order)
    local = ranged.withColumns(
        {
            "_i": F.row_number().over(w),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(key, "_grp")),
            "_local_prev": F.lag(values).over(w),
            "_local_next": F.lead(values).over(w),
        }
    )
    ends = ranged.groupBy(key, "_grp").agg(
        F.min_by(values, order_struct).alias("_first"), F.max_by(values, order_struct).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_grp")
    ends = ends.select(
        key,
        "_grp",
        F.lag("_last").over(across).alias("_group_prev"),
        F.lead("_first").over(across).alias("_group_next"),
    )
    joined = local.join(ends, [key, "_grp"], "left")
    added = {}
    for c in columns:
        if previous:
            added[f"prev_{c}"] = F.when(F.col("_i") == 1, F.col("_group_prev")[c]).otherwise(
                F.col("_local_prev")[c]
            )
        if following:
            added[f"next_{c}"] = F.when(F.col("_i") == F.col("_n"), F.col("_group_next")[c]).otherwise(
                F.col("_local_next")[c]
            )
    return joined.withColumns(added).drop(
        "_grp", "_i", "_n", "_local_prev", "_local_next", "_group_prev", "_group_next"
    )

