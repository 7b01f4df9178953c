"""Jobs about the current customer base: erasure, profile and open corrections."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import LAKE_COLUMNS, PARTITION_COLUMN, as_date, completed_years, partition_value
from custlake.functions.text import strip_ws
from custlake.operators.changelog import latest_events
from custlake.operators.quality import income_ok, quality_flags
from custlake.plans import sql_text
from custlake.plans.etl import RUN_DATE, create_silver, latest_silver_per_key
from custlake.sources.catalog import Lake, fresh_dir
from custlake.sources.tables import read_changelog, read_feed, read_silver


def erase_customers(lake: Lake, table: str, erased: DataFrame) -> None:
    """Rewrite the partitions that hold customers of ``erased`` (cod_cliente) without their rows.

    Other partitions keep their files, so erasing twice changes nothing more.
    At most one value per partition reaches the driver.
    """
    rows = lake.read(table)
    held = rows.join(erased, "cod_cliente", "left_semi").select(PARTITION_COLUMN).distinct()
    touched = [r[0] for r in held.collect()]
    staging = fresh_dir(lake.spark, f"{table}-kept")
    rows.filter(F.col(PARTITION_COLUMN).isin(touched)).join(erased, "cod_cliente", "left_anti").write.parquet(staging)
    kept = lake.spark.read.schema(rows.schema).parquet(staging)
    lake.replace_partitions(table, kept.hint("rebalance", PARTITION_COLUMN))
    # A partition that loses all its rows is not among those just replaced.
    for day in set(touched) - {r[0] for r in kept.select(PARTITION_COLUMN).distinct().collect()}:
        lake.replace_partition(table, kept.filter(F.col(PARTITION_COLUMN) == day), PARTITION_COLUMN, day)


def silver_erase_deleted(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Erase customers whose latest change is a delete from the whole Silver history."""
    lake = lake or Lake(spark)
    create_silver(lake)
    lake.append("silver", read_silver(spark, base_dir))
    deleted = latest_events(read_changelog(spark, base_dir)).filter(F.col("op") == "d").select("cod_cliente")
    erase_customers(lake, "silver", deleted)
    return lake.read("silver").select(*LAKE_COLUMNS)


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("nm_cidade_cliente", T.StringType()),
        T.StructField("tp_pessoa", T.StringType()),
        T.StructField("customers", T.LongType()),
        T.StructField("avg_age", T.DoubleType()),
        T.StructField("avg_income", T.DoubleType()),
        T.StructField(PARTITION_COLUMN, T.StringType()),
    ]
)


def customer_profile(current: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Customers, average age and average income per city and person type.

    Case and padding of the two labels don't matter, and blank ones are NULL.
    Birth dates after ``as_of`` and incomes below zero or NaN don't count.
    """

    def label(column: str):
        text = F.upper(strip_ws(column))
        return F.when(text != "", text).alias(column)

    born = F.col("dt_nascimento_cliente") <= F.lit(as_date(as_of))
    return current.groupBy(label("nm_cidade_cliente"), label("tp_pessoa")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(born, completed_years("dt_nascimento_cliente", as_of))).alias("avg_age"),
        F.avg(F.when(income_ok(F.col("vl_renda")), F.col("vl_renda"))).alias("avg_income"),
    )


def gold_customer_profile(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Save the profile of the current customers as today's Gold partition; return it."""
    lake = lake or Lake(spark)
    day = partition_value(RUN_DATE)
    lake.create("gold_customer_profile", PROFILE_SCHEMA, [PARTITION_COLUMN])
    current = latest_silver_per_key(spark, base_dir).filter(F.col("cod_cliente").isNotNull())
    lake.replace_partition("gold_customer_profile", customer_profile(current, RUN_DATE), PARTITION_COLUMN, day)
    return lake.read("gold_customer_profile").filter(F.col(PARTITION_COLUMN) == day)


def quarantine_open_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose newest landed record fails the checks, and since when.

    Checked records are written once. Each customer's last valid place is a
    partial aggregate, and only records after it are counted.
    """
    place = F.struct("landed_at", "source_file", "line_no")
    checked_dir = fresh_dir(spark, "checked-places")
    quality_flags(read_feed(spark, base_dir), RUN_DATE).select(
        F.col("chk_key").alias("cod_cliente"), place.alias("place"), "valid"
    ).write.parquet(checked_dir)
    records = spark.read.parquet(checked_dir).filter(F.col("cod_cliente") != "")
    ends = records.groupBy("cod_cliente").agg(
        F.max("place").alias("_last"), F.max(F.when(F.col("valid"), F.col("place"))).alias("_last_valid")
    )
    still_open = F.col("_last_valid").isNull() | (F.col("_last") > F.col("_last_valid"))
    return (
        records.join(ends.filter(still_open), "cod_cliente")
        .filter(F.col("_last_valid").isNull() | (F.col("place") > F.col("_last_valid")))
        .groupBy("cod_cliente", F.col("_last_valid").isNotNull().alias("ever_valid"))
        .agg(F.count(F.lit(1)).alias("open_records"), F.min("place.landed_at").alias("open_since"))
        .select("cod_cliente", "open_records", "open_since", "ever_valid")
    )


# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
_COLUMNS = ", ".join(LAKE_COLUMNS)

SILVER_ERASE_DELETED_SQL = f"""
SELECT {_COLUMNS} FROM silver_customer WHERE cod_cliente IS NULL OR cod_cliente NOT IN (
  SELECT cod_cliente FROM customer_changelog GROUP BY cod_cliente HAVING arg_max(op, change_id) = 'd')
"""

GOLD_CUSTOMER_PROFILE_SQL = f"""
SELECT nullif({sql_text.full_upper(sql_text.stripped("nm_cidade_cliente"))}, '') AS nm_cidade_cliente,
       nullif({sql_text.full_upper(sql_text.stripped("tp_pessoa"))}, '') AS tp_pessoa, count(*) AS customers,
       avg({sql_text.age("dt_nascimento_cliente")}) FILTER (WHERE dt_nascimento_cliente <= DATE '2026-07-12') AS avg_age,
       avg(vl_renda) FILTER (WHERE vl_renda >= 0 AND NOT isnan(vl_renda)) AS avg_income, '20260712' AS anomesdia
FROM (
  SELECT * FROM silver_customer WHERE cod_cliente IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, anomesdia DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in LAKE_COLUMNS if c not in ("dt_atualizacao", "anomesdia"))}) = 1
) GROUP BY 1, 2
"""

QUARANTINE_OPEN_CUSTOMERS_SQL = f"""
SELECT k AS cod_cliente, count(*) AS open_records, min(landed_at) AS open_since, any_value(ever) AS ever_valid
FROM (
  SELECT k, landed_at, bool_or(valid) OVER (PARTITION BY k) AS ever,
         bool_or(valid) OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS closed_later
  FROM ({sql_text.flagged_feed()}) WHERE k <> ''
) WHERE NOT closed_later GROUP BY k
"""
