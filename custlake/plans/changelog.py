"""Jobs over captured change events of the operational customer table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import PARTITION_COLUMN, partition_value
from custlake.operators import changelog as ops
from custlake.plans import sql_text
from custlake.plans.etl import RUN_DATE
from custlake.sources.catalog import Lake
from custlake.sources.tables import read_changelog, read_silver
from custlake.streaming.changes import BRONZE_EVENT_SCHEMA, append_changes, flatten

# Moment at which ``customer_state_as_of`` reconstructs the customer table.
STATE_AS_OF = _dt.datetime(2026, 3, 1, 0, 0, 0)
# Capture delay beyond which an event counts as late.
LATE_BOUND_MINUTES = 10

CHANGELOG_SILVER_SCHEMA = T.StructType(
    [
        T.StructField("cod_cliente", T.LongType()),
        T.StructField("nm_cliente", T.StringType()),
        T.StructField("nm_pais_cliente", T.StringType()),
        T.StructField("nm_cidade_cliente", T.StringType()),
        T.StructField("nm_rua_cliente", T.StringType()),
        T.StructField("num_casa_cliente", T.IntegerType()),
        T.StructField("num_telefone_cliente", T.StringType()),
        T.StructField("dt_nascimento_cliente", T.DateType()),
        T.StructField("dt_atualizacao", T.DateType()),
        T.StructField("tp_pessoa", T.StringType()),
        T.StructField("vl_renda", T.DoubleType()),
        T.StructField(PARTITION_COLUMN, T.StringType()),
    ]
)


def changelog_silver_layout(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the log's current customers to a Silver table partition; return it."""
    lake = lake or Lake(spark)
    day = partition_value(RUN_DATE)
    lake.create("silver_from_log", CHANGELOG_SILVER_SCHEMA, [PARTITION_COLUMN])
    rows = ops.silver_layout(ops.current_customers(read_changelog(spark, base_dir)), day)
    lake.replace_partition("silver_from_log", rows, PARTITION_COLUMN, day)
    return lake.read("silver_from_log").filter(F.col(PARTITION_COLUMN) == day)


CUSTOMER_BASE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("active", "added", "removed")]
)


def load_changes(lake: Lake, events: DataFrame, processing_date: _dt.date | str) -> None:
    """Take captured events through Bronze, Silver and Gold.

    Bronze (``bronze_changes``) gets the events it lacks. From all that it then
    holds, the current customers become the date's partition of
    ``silver_from_log``, and the daily size of the customer base replaces
    ``gold_customer_base``. Loading events again changes no table.
    """
    day = partition_value(processing_date)
    lake.create("bronze_changes", BRONZE_EVENT_SCHEMA, [PARTITION_COLUMN])
    lake.create("silver_from_log", CHANGELOG_SILVER_SCHEMA, [PARTITION_COLUMN])
    lake.create("gold_customer_base", CUSTOMER_BASE_SCHEMA)
    append_changes(lake, "bronze_changes", flatten(events))
    held = lake.read("bronze_changes").withColumn("after", F.struct(*ops.IMAGE_FIELDS))
    rows = ops.silver_layout(ops.current_customers(held), day)
    lake.replace_partition("silver_from_log", rows, PARTITION_COLUMN, day)
    lake.overwrite("gold_customer_base", ops.daily_customer_base(held).coalesce(1))


def changelog_lake_run(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Whole change-capture run; returns the daily size of the customer base."""
    lake = lake or Lake(spark)
    load_changes(lake, read_changelog(spark, base_dir), RUN_DATE)
    return lake.read("gold_customer_base")


def customer_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's record as it stood at a past moment."""
    return ops.current_customers(read_changelog(spark, base_dir), STATE_AS_OF)


def customer_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of each customer from the change log."""
    return ops.history_scd2(read_changelog(spark, base_dir))


def changelog_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events captured more than ten minutes after their commit."""
    return ops.late_events(read_changelog(spark, base_dir), LATE_BOUND_MINUTES)


def deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose latest change is a delete, and whether Silver holds them."""
    return ops.deleted_customers(read_changelog(spark, base_dir), read_silver(spark, base_dir))


def changelog_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and field, updates that changed that field."""
    return ops.field_changes(read_changelog(spark, base_dir))


def changelog_history_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that break a customer's change history."""
    return ops.history_problems(read_changelog(spark, base_dir))


def changelog_silver_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the log's current state versus Silver's latest rows."""
    return ops.reconcile_with_silver(read_changelog(spark, base_dir), read_silver(spark, base_dir))


# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
_AFTER = ", ".join(f"after.{f} AS {f}" for f in ops.IMAGE_FIELDS)
_DISTINCT_EVENTS = "SELECT DISTINCT ON (change_id) * FROM customer_changelog"
_LATEST = "SELECT * FROM customer_changelog QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY change_id DESC) = 1"

CUSTOMER_STATE_AS_OF_SQL = f"""
SELECT cod_cliente, {_AFTER}, change_id, commit_ts FROM (
  SELECT * FROM customer_changelog WHERE commit_ts <= TIMESTAMP '2026-03-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY change_id DESC) = 1
) WHERE op <> 'd'
"""

CHANGELOG_SILVER_LAYOUT_SQL = f"""
SELECT CAST(cod_cliente AS BIGINT) AS cod_cliente, {sql_text.full_upper("after.nm_cliente")} AS nm_cliente,
       after.nm_pais_cliente AS nm_pais_cliente, after.nm_cidade_cliente AS nm_cidade_cliente,
       after.nm_rua_cliente AS nm_rua_cliente, after.num_casa_cliente AS num_casa_cliente,
       {sql_text.good_phone("after.telefone_cliente")} AS num_telefone_cliente,
       after.dt_nascimento_cliente AS dt_nascimento_cliente, CAST(after.dt_atualizacao AS DATE) AS dt_atualizacao,
       after.tp_pessoa AS tp_pessoa, CAST(after.vl_renda AS DOUBLE) AS vl_renda, '20260712' AS anomesdia
FROM ({_LATEST}) WHERE op <> 'd'
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT change_id, cod_cliente, op, commit_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current, {_AFTER}
FROM (SELECT *, lead(commit_ts) OVER (PARTITION BY cod_cliente ORDER BY change_id) AS next_ts FROM ({_DISTINCT_EVENTS}))
WHERE op <> 'd'
"""

CHANGELOG_LATE_EVENTS_SQL = f"""
SELECT change_id, cod_cliente, op, commit_ts, captured_at,
       CAST(trunc(epoch_us(captured_at) - epoch_us(commit_ts)) // 1000000 AS BIGINT) AS delay_seconds
FROM ({_DISTINCT_EVENTS}) WHERE captured_at > commit_ts + INTERVAL 10 MINUTE
"""

DELETED_CUSTOMERS_SQL = f"""
SELECT l.cod_cliente, l.commit_ts AS deleted_at,
       l.cod_cliente IN (SELECT CAST(cod_cliente AS BIGINT) FROM silver_customer WHERE cod_cliente IS NOT NULL) AS in_silver
FROM ({_LATEST}) l WHERE l.op = 'd'
"""

CHANGELOG_FIELD_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT CAST(date_trunc('month', commit_ts) AS DATE) AS month, '{f}' AS field, count(*) AS changes
FROM ({_DISTINCT_EVENTS}) WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
  AND before.{f} IS DISTINCT FROM after.{f} GROUP BY 1"""
    for f in ops.CHANGE_FIELDS
)

CHANGELOG_SILVER_RECONCILE_SQL = f"""
WITH log AS (
  SELECT cod_cliente, {sql_text.full_upper("after.nm_cliente")} AS name,
         {sql_text.good_phone("after.telefone_cliente")} AS phone
  FROM ({_LATEST}) WHERE op <> 'd'
), silver AS (
  SELECT CAST(cod_cliente AS BIGINT) AS cod_cliente, nm_cliente AS name, num_telefone_cliente AS phone
  FROM silver_customer WHERE cod_cliente IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST, anomesdia DESC,
                                                       nm_cliente DESC NULLS LAST, num_telefone_cliente DESC NULLS LAST) = 1
)
SELECT coalesce(log.cod_cliente, silver.cod_cliente) AS cod_cliente,
       CASE WHEN silver.cod_cliente IS NULL THEN 'log_only' WHEN log.cod_cliente IS NULL THEN 'silver_only'
            WHEN log.name IS NOT DISTINCT FROM silver.name AND log.phone IS NOT DISTINCT FROM silver.phone THEN 'same'
            ELSE 'differs' END AS status
FROM log FULL OUTER JOIN silver ON log.cod_cliente = silver.cod_cliente
"""

CHANGELOG_LAKE_RUN_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(commit_ts AS DATE)), max(CAST(commit_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM customer_changelog
), last_of_day AS (
  SELECT cod_cliente, CAST(commit_ts AS DATE) AS day, max(change_id) AS change_id FROM customer_changelog GROUP BY 1, 2
), latest AS (
  SELECT cod_cliente, day, max(change_id) OVER (PARTITION BY cod_cliente ORDER BY day) AS change_id FROM last_of_day
), alive AS (
  SELECT cod_cliente, day, op <> 'd' AS alive, lag(op <> 'd', 1, false) OVER (PARTITION BY cod_cliente ORDER BY day) AS before
  FROM latest JOIN (SELECT DISTINCT change_id, op FROM customer_changelog) USING (change_id)
)
SELECT day, CAST(sum(added - removed) OVER (ORDER BY day) AS BIGINT) AS active, added, removed FROM (
  SELECT day, count(*) FILTER (alive AND NOT before) AS added, count(*) FILTER (before AND NOT alive) AS removed
  FROM days LEFT JOIN alive USING (day) GROUP BY day
)
"""
