"""Analysis and Gold jobs over landed updates and the Silver history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import LAKE_COLUMNS, PARTITION_COLUMN, PHONE_PATTERN, exact_mean, partition_value
from custlake.functions.parse import to_date, to_int32
from custlake.functions.text import strip_ws
from custlake.operators import analytics, profiling
from custlake.operators.graph import connected_components
from custlake.operators.ordering import latest_per_key as latest_row_per_key
from custlake.operators.ordering import whole_row_order
from custlake.operators.sequence import with_neighbours
from custlake.plans import sql_text
from custlake.plans.etl import RUN_DATE, bronze_rows, latest_silver_per_key, silver_rows
from custlake.sources.catalog import Lake
from custlake.sources.tables import read_feed, read_silver


def top_updated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five customers with the most update records."""
    return analytics.top_updated(analytics.update_counts(read_feed(spark, base_dir)), 5)


def update_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of customers per number of update records."""
    return analytics.update_count_distribution(analytics.update_counts(read_feed(spark, base_dir)))


def average_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average age in completed years over all update records."""
    return analytics.average_of_ages(analytics.record_ages(read_feed(spark, base_dir), RUN_DATE))


def _todays_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_rows(bronze_rows(read_feed(spark, base_dir), RUN_DATE))


def average_age_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average age over this run's Silver customers, with how many counted."""
    ages = analytics.customer_ages(_todays_silver(spark, base_dir), RUN_DATE)
    return analytics.average_of_ages(ages, "avg_age", "customers")


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile over update records."""
    return analytics.approx_age_quantiles(analytics.record_ages(read_feed(spark, base_dir), RUN_DATE))


def approx_top_updated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate five most-updated customers from bounded per-task summaries."""
    return analytics.approx_top_updated(read_feed(spark, base_dir), 5)


GOLD_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("cod_cliente", T.IntegerType()),
        T.StructField("qtd_atualizacoes", T.LongType()),
        T.StructField(PARTITION_COLUMN, T.StringType()),
    ]
)
GOLD_AGE_SCHEMA = T.StructType(
    [
        T.StructField("avg_age", T.DoubleType()),
        T.StructField("avg_age_customer", T.DoubleType()),
        T.StructField(PARTITION_COLUMN, T.StringType()),
    ]
)


def gold_update_counts(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Save per-customer update counts as today's Gold partition; return it."""
    lake = lake or Lake(spark)
    day = partition_value(RUN_DATE)
    lake.create("gold_update_counts", GOLD_COUNTS_SCHEMA, [PARTITION_COLUMN])
    counts = analytics.update_counts(read_feed(spark, base_dir))
    lake.replace_partition("gold_update_counts", counts, PARTITION_COLUMN, day)
    return lake.read("gold_update_counts").filter(F.col(PARTITION_COLUMN) == day)


def gold_average_age(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Save average age per record and per customer as today's one-row Gold partition.

    Both averages come from one aggregate over the two tagged age sets.
    """
    lake = lake or Lake(spark)
    day = partition_value(RUN_DATE)
    lake.create("gold_average_age", GOLD_AGE_SCHEMA, [PARTITION_COLUMN])
    per_record = analytics.record_ages(read_feed(spark, base_dir), RUN_DATE).withColumn("_c", F.lit(False))
    per_customer = analytics.customer_ages(_todays_silver(spark, base_dir), RUN_DATE).withColumn("_c", F.lit(True))
    ages = per_record.unionByName(per_customer)
    row = ages.agg(
        F.sum(F.when(~F.col("_c"), F.col("age"))).alias("_rt"),
        F.count(F.when(~F.col("_c"), F.col("age"))).alias("_rn"),
        F.sum(F.when(F.col("_c"), F.col("age"))).alias("_ct"),
        F.count(F.when(F.col("_c"), F.col("age"))).alias("_cn"),
    )
    result = row.select(
        exact_mean(F.col("_rt"), F.col("_rn")).alias("avg_age"),
        exact_mean(F.col("_ct"), F.col("_cn")).alias("avg_age_customer"),
    )
    lake.replace_partition("gold_average_age", result, PARTITION_COLUMN, day)
    return lake.read("gold_average_age").filter(F.col(PARTITION_COLUMN) == day).select(
        PARTITION_COLUMN, "avg_age", "avg_age_customer"
    )


def stale_feed_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records older than their customer's current Silver state.

    The Silver side is reduced to one row per key before the join; Spark's
    adaptive execution broadcasts it when its measured size is small and
    otherwise splits the hot key's partition of the feed side.
    """
    feed = read_feed(spark, base_dir).select(
        "source_file",
        "line_no",
        to_int32("cod_cliente").alias("cod_cliente"),
        to_date("dt_atualizacao").alias("dt_atualizacao"),
    )
    current = (
        read_silver(spark, base_dir)
        .filter(F.col("cod_cliente").isNotNull())
        .groupBy("cod_cliente")
        .agg(F.max("dt_atualizacao").alias("current_dt"))
        .filter(F.col("current_dt").isNotNull())
    )
    return feed.filter(F.col("cod_cliente").isNotNull() & F.col("dt_atualizacao").isNotNull()).join(
        current, "cod_cliente"
    ).filter(F.col("dt_atualizacao") < F.col("current_dt")).select(
        "source_file", "line_no", "cod_cliente", "dt_atualizacao", "current_dt"
    )


def shared_phone_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys linked by sharing a valid phone, as connected clusters."""
    feed = read_feed(spark, base_dir)
    phone = strip_ws("telefone_cliente")
    edges = feed.select(to_int32("cod_cliente").alias("cod_cliente"), phone.alias("phone")).filter(
        F.col("cod_cliente").isNotNull() & F.col("phone").rlike(PHONE_PATTERN)
    )
    labels = connected_components(edges, "cod_cliente", "phone")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "cod_cliente", F.col("component").cast("int").alias("cluster_id"), "cluster_size"
    )


# Attributes whose change opens a new version of a customer.
HISTORY_ATTRIBUTES = [
    "nm_cliente",
    "nm_pais_cliente",
    "nm_cidade_cliente",
    "nm_rua_cliente",
    "num_casa_cliente",
    "num_telefone_cliente",
    "dt_nascimento_cliente",
    "tp_pessoa",
    "vl_renda",
]


def feed_history(bronze: DataFrame) -> DataFrame:
    """Type-2 history per customer from typed landed records.

    A record counts from its update date, or from the day it landed where
    that date does not parse. The last record of a customer and day, by
    landing order, is the one in force; it opens a version when any attribute
    differs from the previous day's (NULL equal to NULL). A version is valid
    from its day until the next version's, so none starts and ends on one day.
    """
    landing = ["landed_at", "source_file", "line_no"]
    of_day = Window.partitionBy("cod_cliente", "dt_atualizacao").orderBy(*[F.desc_nulls_last(c) for c in landing])
    dated = (
        bronze.filter(F.col("cod_cliente").isNotNull())
        .withColumn("dt_atualizacao", F.coalesce("dt_atualizacao", F.to_date("landed_at")))
        .withColumn("_last", F.row_number().over(of_day))
        .filter(F.col("_last") == 1)
        .drop("_last")
    )
    keyed = dated.withColumn(
        "attributes", F.struct(*[F.col(c) for c in HISTORY_ATTRIBUTES])
    )
    order = ["dt_atualizacao", *landing]
    linked = with_neighbours(keyed, "cod_cliente", order, ["attributes", "line_no"], following=False)
    opens = linked.filter(
        F.col("prev_line_no").isNull() | ~F.col("prev_attributes").eqNullSafe(F.col("attributes"))
    )
    versions = with_neighbours(opens, "cod_cliente", order, ["dt_atualizacao", "line_no"], previous=False)
    return versions.select(
        "cod_cliente",
        F.col("dt_atualizacao").alias("valid_from"),
        F.col("next_dt_atualizacao").alias("valid_to"),
        F.col("next_line_no").isNull().alias("is_current"),
        *HISTORY_ATTRIBUTES,
        "source_file",
        "line_no",
    )


def feed_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 customer history from landed update records."""
    return feed_history(bronze_rows(read_feed(spark, base_dir), RUN_DATE))


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's whole latest row over all Silver runs."""
    return latest_silver_per_key(spark, base_dir).select(*LAKE_COLUMNS)


def silver_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Silver partition: rows and NULL or out-of-rule counts."""
    return profiling.silver_partition_profile(read_silver(spark, base_dir), RUN_DATE)


def silver_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Silver partition: grain check of one row per customer."""
    return profiling.silver_key_duplicates(read_silver(spark, base_dir))



# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
_TYPED_KEY = sql_text.typed_int("cod_cliente")

UPDATE_COUNTS_SQL = f"""
SELECT key AS cod_cliente, count(*) AS qtd_atualizacoes
FROM (SELECT {_TYPED_KEY} AS key FROM customer_feed) WHERE key IS NOT NULL GROUP BY key
"""

TOP_UPDATED_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY qtd_atualizacoes DESC, cod_cliente DESC) AS INTEGER) AS rank,
       cod_cliente, qtd_atualizacoes
FROM ({UPDATE_COUNTS_SQL}) ORDER BY qtd_atualizacoes DESC, cod_cliente DESC LIMIT 5
"""

UPDATE_COUNT_DISTRIBUTION_SQL = f"""
SELECT qtd_atualizacoes, count(*) AS customers FROM ({UPDATE_COUNTS_SQL}) GROUP BY qtd_atualizacoes
"""

_RECORD_AGES = f"""
SELECT {sql_text.age("bd")} AS age FROM ({sql_text.flagged_feed()}) WHERE bd <= DATE '2026-07-12'
"""

AVERAGE_AGE_SQL = f"""
SELECT {sql_text.rounded_mean("sum(age)", "count(age)")} AS avg_age FROM ({_RECORD_AGES})
"""

AVERAGE_AGE_PER_CUSTOMER_SQL = f"""
SELECT {sql_text.rounded_mean("sum(age)", "count(age)")} AS avg_age, count(age) AS customers
FROM (SELECT {sql_text.age("dt_nascimento_cliente")} AS age FROM ({sql_text.silver_rows()})
      WHERE dt_nascimento_cliente <= DATE '2026-07-12')
"""

STALE_FEED_UPDATES_SQL = f"""
SELECT f.source_file, f.line_no, f.cod_cliente, f.dt_atualizacao, s.current_dt
FROM (SELECT source_file, line_no, {_TYPED_KEY} AS cod_cliente,
             {sql_text.typed_date("dt_atualizacao")} AS dt_atualizacao FROM customer_feed) f
JOIN (SELECT cod_cliente, max(dt_atualizacao) AS current_dt FROM silver_customer
      WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente) s USING (cod_cliente)
WHERE f.dt_atualizacao < s.current_dt
"""

_SILVER_COLUMNS = ", ".join(LAKE_COLUMNS)

LATEST_PER_KEY_SQL = f"""
SELECT {_SILVER_COLUMNS} FROM silver_customer
QUALIFY row_number() OVER (
  PARTITION BY cod_cliente
  ORDER BY dt_atualizacao DESC NULLS LAST, anomesdia DESC NULLS LAST,
           {", ".join(f"{c} DESC NULLS LAST" for c in LAKE_COLUMNS if c not in ("dt_atualizacao", "anomesdia"))}
) = 1
"""

SILVER_PARTITION_PROFILE_SQL = f"""
SELECT anomesdia, count(*) AS rows,
       count(*) FILTER (WHERE cod_cliente IS NULL) AS null_key,
       count(*) FILTER (WHERE nm_cliente IS NULL OR {sql_text.stripped("nm_cliente")} = '') AS null_name,
       count(*) FILTER (WHERE num_telefone_cliente IS NULL) AS null_phone,
       count(*) FILTER (WHERE dt_nascimento_cliente IS NULL) AS null_birth,
       count(*) FILTER (WHERE dt_nascimento_cliente > DATE '2026-07-12') AS future_birth,
       count(*) FILTER (WHERE dt_atualizacao IS NULL) AS null_update,
       count(*) FILTER (WHERE tp_pessoa IS NULL OR tp_pessoa NOT IN ('PF', 'PJ')) AS bad_type,
       count(*) FILTER (WHERE vl_renda IS NULL OR isnan(vl_renda) OR vl_renda < 0) AS bad_income
FROM silver_customer GROUP BY anomesdia
"""

SILVER_KEY_DUPLICATES_SQL = f"""
WITH whole AS (SELECT {_SILVER_COLUMNS}, count(*) AS copies FROM silver_customer GROUP BY ALL),
per_key AS (SELECT anomesdia, cod_cliente, sum(copies) AS n, count(*) AS d FROM whole GROUP BY anomesdia, cod_cliente)
SELECT anomesdia, CAST(sum(n) AS BIGINT) AS rows, count(cod_cliente) AS distinct_keys,
       count(*) FILTER (WHERE cod_cliente IS NOT NULL AND n >= 2) AS duplicated_keys,
       CAST(sum(n - d) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE cod_cliente IS NULL), 0) AS BIGINT) AS null_key_rows
FROM per_key GROUP BY anomesdia
"""

GOLD_UPDATE_COUNTS_SQL = f"SELECT cod_cliente, qtd_atualizacoes, '20260712' AS anomesdia FROM ({UPDATE_COUNTS_SQL})"


def silver_run_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Silver run: customers new, changed or unchanged since their previous run.

    Copies left by rerun appends collapse to one row per customer and run;
    each row is compared with the same customer's row in the previous run
    that held it (every column but the run, NULLs and NaNs equal). The
    previous run comes from the range-partitioned neighbour step, so a
    customer present in every run is never one task's whole history.
    """
    silver = read_silver(spark, base_dir).filter(F.col("cod_cliente").isNotNull())
    per_run = latest_row_per_key(silver, ["cod_cliente", PARTITION_COLUMN], whole_row_order(silver))
    attributes = F.struct(*[F.col(c) for c in LAKE_COLUMNS if c not in ("cod_cliente", PARTITION_COLUMN)])
    linked = with_neighbours(
        per_run.withColumn("attributes", attributes),
        "cod_cliente",
        [PARTITION_COLUMN],
        ["attributes", PARTITION_COLUMN],
        following=False,
    )
    first = F.col(f"prev_{PARTITION_COLUMN}").isNull()
    same = F.col("prev_attributes").eqNullSafe(F.col("attributes"))
    return linked.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(first).alias("new_customers"),
        F.count_if(~first & ~same).alias("changed_customers"),
        F.count_if(~first & same).alias("unchanged_customers"),
    )


_ATTRIBUTES = ", ".join(c for c in LAKE_COLUMNS if c not in ("cod_cliente", "anomesdia"))

SILVER_RUN_CHANGES_SQL = f"""
WITH per_run AS (
  SELECT * FROM silver_customer WHERE cod_cliente IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_cliente, anomesdia
                             ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in LAKE_COLUMNS)}) = 1
), linked AS (
  SELECT anomesdia, lag(anomesdia) OVER w AS prev_run, row({_ATTRIBUTES}) AS a, lag(row({_ATTRIBUTES})) OVER w AS prev_a
  FROM per_run WINDOW w AS (PARTITION BY cod_cliente ORDER BY anomesdia)
)
SELECT anomesdia, count(*) AS customers, count(*) FILTER (WHERE prev_run IS NULL) AS new_customers,
       count(*) FILTER (WHERE prev_run IS NOT NULL AND a IS DISTINCT FROM prev_a) AS changed_customers,
       count(*) FILTER (WHERE prev_run IS NOT NULL AND a IS NOT DISTINCT FROM prev_a) AS unchanged_customers
FROM linked GROUP BY anomesdia
"""
