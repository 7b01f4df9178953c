"""How much the incomes and ages of a Silver run differ from those of all earlier runs.

A run is read once and leaves a sketch per measure: how many values it has,
and evenly spaced quantiles of them. Later runs are compared with the sketches, which merge
without loss: the share of earlier values up to any number is the mean of the runs' shares, weighted
by their sizes. Each share is off by less than 0.0015, so a distance by less than 0.003.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import PARTITION_COLUMN, as_date, completed_years
from custlake.operators.quality import income_ok
from custlake.sources.catalog import Lake

QUANTILES = 500
ACCURACY = 10_000

SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("cuts", T.ArrayType(T.DoubleType())),
        T.StructField(PARTITION_COLUMN, T.StringType()),
    ]
)


def run_sketches(rows: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Sketches of income and age per run; equal rows count once.

    Negative and NaN incomes and birth dates after ``as_of`` are left out.
    """
    born = F.col("dt_nascimento_cliente") <= F.lit(as_date(as_of))
    income = F.when(income_ok(F.col("vl_renda")), F.col("vl_renda"))
    age = F.when(born, completed_years("dt_nascimento_cliente", as_of).cast("double"))
    values = rows.distinct().select(
        PARTITION_COLUMN,
        F.inline(
            F.array(
                F.struct(F.lit("income").alias("measure"), income.alias("value")),
                F.struct(F.lit("age").alias("measure"), age.alias("value")),
            )
        ),
    )
    shares = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    return (
        values.filter("value IS NOT NULL")
        .groupBy("measure", PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", shares, ACCURACY).alias("cuts"))
        .select(*SKETCH_SCHEMA.fieldNames())
    )


def add_runs(lake: Lake, table: str, silver: DataFrame, as_of: _dt.date | str) -> list[str]:
    """Sketch the runs of ``silver`` that ``table`` lacks; only their partitions are read. Returns them."""
    lake.create(table, SKETCH_SCHEMA, [PARTITION_COLUMN])
    known = [r[0] for r in lake.read(table).select(PARTITION_COLUMN).distinct().collect()]  # one value per run
    lake.replace_partitions(table, run_sketches(silver.filter(~F.col(PARTITION_COLUMN).isin(known)), as_of).coalesce(1))
    return [r[0] for r in lake.read(table).select(PARTITION_COLUMN).distinct().collect() if r[0] not in known]


def distances(sketches: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Distance of each run (or of ``runs`` only) from all earlier ones, per measure.

    It is the greatest difference, over all numbers, between the shares of
    values up to that number. Runs without earlier values are left out.
    """
    later = sketches.select(F.col(PARTITION_COLUMN).alias("run"), "measure")
    if runs is not None:
        later = later.filter(F.col("run").isin(runs))
    own = F.col(PARTITION_COLUMN) == F.col("run")
    group = ["run", "measure"]
    # Every cut stands for the same share of its run, so it weighs as much as the run has values.
    cuts = (
        later.join(sketches, "measure")
        .filter(F.col(PARTITION_COLUMN) <= F.col("run"))
        .select(*group, F.explode("cuts").alias("value"), F.when(own, F.col("n")).otherwise(0).alias("run_values"),
                F.when(own, 0).otherwise(F.col("n")).alias("earlier_values"))
        .groupBy(*group, "value")
        .agg(F.sum("run_values").alias("run_values"), F.sum("earlier_values").alias("earlier_values"))
    )
    up_to, whole = Window.partitionBy(*group).orderBy("value"), Window.partitionBy(*group)

    def share(column: str):
        return F.try_divide(F.sum(column).over(up_to), F.sum(column).over(whole))

    def values(column: str):
        return (F.sum(column) / QUANTILES).cast("long").alias(column)

    return (
        cuts.withColumn("_apart", F.abs(share("run_values") - share("earlier_values")))
        .groupBy(F.col("run").alias(PARTITION_COLUMN), "measure")
        .agg(values("run_values"), values("earlier_values"), F.max("_apart").alias("distance"))
        .filter("earlier_values > 0")
    )
