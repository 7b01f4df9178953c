"""Bronze/Silver ETL of landed customer updates.

Bronze keeps every landed record, typed, with the name upper-cased, the phone
renamed and the processing-date partition added; it also keeps the record's
lineage (file, line, landing time) for tie-breaks and audits. Silver keeps,
per customer, the latest Bronze record with malformed phones set to NULL.

Job functions take ``(spark, base_dir)`` where ``base_dir`` holds the landed
tables, write through catalog tables in a :class:`Lake` and return what the
tables hold afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import LAKE_COLUMNS, PARTITION_COLUMN, TYPED_SCHEMA, partition_value
from custlake.operators.cleanse import null_invalid_phone, rename_phone, stamp_partition, to_typed, uppercase_name
from custlake.operators.current_history import create_history, merge_runs
from custlake.operators.merge import BUCKET_COLUMN, create_bucketed, merge_latest
from custlake.operators.ordering import latest_per_key, whole_row_order
from custlake.operators.quality import failed_checks, quality_flags
from custlake.plans import sql_text
from custlake.sources.catalog import Lake, fresh_dir
from custlake.sources.csv import read_raw_csv
from custlake.sources.tables import read_feed, read_load_log, read_silver

# Processing date of the landed snapshot these jobs run against.
RUN_DATE = _dt.date(2026, 7, 12)

LAKE_SCHEMA = T.StructType(
    [
        f if f.name != "telefone_cliente" else T.StructField("num_telefone_cliente", T.StringType())
        for f in TYPED_SCHEMA.fields
    ]
    + [T.StructField(PARTITION_COLUMN, T.StringType())]
)
LINEAGE_SCHEMA = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]
BRONZE_SCHEMA = T.StructType(LAKE_SCHEMA.fields[:-1] + LINEAGE_SCHEMA + [LAKE_SCHEMA.fields[-1]])
SILVER_SCHEMA = LAKE_SCHEMA


def silver_order() -> list:
    """Silver winner: latest update date (NULL lowest), then the later landed record."""
    return [
        F.desc_nulls_last("dt_atualizacao"),
        F.desc_nulls_last("landed_at"),
        F.desc_nulls_last("source_file"),
        F.desc_nulls_last("line_no"),
    ]


def bronze_rows(feed: DataFrame, processing_date: _dt.date | str = RUN_DATE) -> DataFrame:
    """Typed, standardised Bronze rows of landed records; the row count is kept."""
    return (
        feed.transform(to_typed)
        .transform(uppercase_name)
        .transform(rename_phone)
        .transform(stamp_partition, processing_date)
    )


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Latest Bronze record per typed key (NULL keys one group), phone checked."""
    return latest_per_key(bronze, "cod_cliente", silver_order()).transform(null_invalid_phone)


def create_bronze(lake: Lake, table: str = "bronze") -> str:
    return lake.create(table, BRONZE_SCHEMA, [PARTITION_COLUMN])


def create_silver(lake: Lake, table: str = "silver") -> str:
    return lake.create(table, SILVER_SCHEMA, [PARTITION_COLUMN])


def _partition(df: DataFrame, value: str) -> DataFrame:
    return df.filter(F.col(PARTITION_COLUMN) == value)


def bronze_load(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append every landed record to Bronze under today's partition; return it."""
    lake = lake or Lake(spark)
    create_bronze(lake)
    lake.append("bronze", bronze_rows(read_feed(spark, base_dir)))
    return _partition(lake.read("bronze"), partition_value(RUN_DATE)).select(*LAKE_COLUMNS)


def silver_load(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append this run's latest record per customer to Silver; return the partition."""
    lake = lake or Lake(spark)
    create_silver(lake)
    lake.append("silver", silver_rows(bronze_rows(read_feed(spark, base_dir))))
    return _partition(lake.read("silver"), partition_value(RUN_DATE)).select(*LAKE_COLUMNS)


def load_landed(lake: Lake, landed: DataFrame, processing_date: _dt.date | str) -> DataFrame:
    """Load landed records into Bronze, then Silver from the Bronze partition just written.

    Returns the Silver partition of the processing date. Reading the written Bronze partition back both reuses Bronze (it is
    computed once) and cuts lineage, so a lost executor during the Silver
    stage recomputes from Bronze files, not from the landed text. Both writes
    replace the date's partition, so rerunning a run that stopped half-way (or
    finished) leaves the same tables.
    """
    day = partition_value(processing_date)
    create_bronze(lake)
    create_silver(lake)
    lake.replace_partition("bronze", bronze_rows(landed, processing_date), PARTITION_COLUMN, day)
    bronze = _partition(lake.read("bronze"), day)
    lake.replace_partition("silver", silver_rows(bronze), PARTITION_COLUMN, day)
    return _partition(lake.read("silver"), day).select(*LAKE_COLUMNS)


def customer_etl_run(
    spark: SparkSession, base_dir: str, lake: Lake | None = None, processing_date: _dt.date | str = RUN_DATE
) -> DataFrame:
    """Whole run over the landed records; returns the Silver partition of the processing date."""
    return load_landed(lake or Lake(spark), read_feed(spark, base_dir), processing_date)


def load_csv_folder(lake: Lake, folder: str, processing_date: _dt.date | str) -> DataFrame:
    """Load the CSV files under ``folder`` into Bronze and Silver under a processing date.

    Columns are found by each file's header. A customer's records with equal
    update dates are ordered by file name, which carries the export time, and
    by their place in the file. A folder that does not exist raises an error.
    """
    landed = read_raw_csv(lake.spark, folder).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    return load_landed(lake, landed, processing_date)


def load_silver_partition(lake: Lake, feed: DataFrame, processing_date=RUN_DATE) -> None:
    """Load today's Silver rows replacing (not appending to) today's partition."""
    rows = silver_rows(bronze_rows(feed, processing_date))
    lake.replace_partition("silver", rows, PARTITION_COLUMN, partition_value(processing_date))


def silver_partition_rerun(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Seed Silver with its history, run today's load twice; earlier partitions stay."""
    lake = lake or Lake(spark)
    create_silver(lake)
    lake.append("silver", read_silver(spark, base_dir))
    feed = read_feed(spark, base_dir)
    load_silver_partition(lake, feed)
    load_silver_partition(lake, feed)
    return lake.read("silver").select(*LAKE_COLUMNS)


def _current_order(columns: list[str]) -> list:
    """Current-state winner: latest update date, then the later run, then whole row."""
    return [F.desc_nulls_last("dt_atualizacao"), F.desc_nulls_last(PARTITION_COLUMN)] + [
        F.desc_nulls_last(c) for c in columns if c not in ("dt_atualizacao", PARTITION_COLUMN)
    ]


def create_current(lake: Lake, table: str = "silver_current", buckets: int | None = None) -> str:
    schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])
    return create_bucketed(lake, table, schema, buckets)


def upsert_current(lake: Lake, rows: DataFrame, table: str = "silver_current") -> None:
    """Upsert Silver rows into the one-row-per-customer current-state table."""
    keyed = rows.select(*LAKE_COLUMNS).filter(F.col("cod_cliente").isNotNull())
    merge_latest(lake, table, keyed, "cod_cliente", _current_order(LAKE_COLUMNS))


def silver_current_merge(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current state after merging the Silver history and today's Silver rows."""
    lake = lake or Lake(spark)
    create_current(lake)
    upsert_current(lake, read_silver(spark, base_dir))
    upsert_current(lake, silver_rows(bronze_rows(read_feed(spark, base_dir))))
    return lake.read("silver_current").select(*LAKE_COLUMNS)


def silver_current_history(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every row that became a customer's current one as the Silver runs and today's were merged."""
    lake = lake or Lake(spark)
    create_history(lake, "silver_current_history", SILVER_SCHEMA)
    merge_runs(lake, "silver_current_history", read_silver(spark, base_dir))
    merge_runs(lake, "silver_current_history", silver_rows(bronze_rows(read_feed(spark, base_dir))).select(*LAKE_COLUMNS))
    return lake.read("silver_current_history").drop(BUCKET_COLUMN)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("anomesdia", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)


def load_pending_files(
    lake: Lake, feed: DataFrame, processing_date=RUN_DATE, log_table: str = "load_log", bronze_table: str = "bronze"
) -> int:
    """Load into Bronze only files that no earlier run loaded successfully.

    The load log is partitioned by run: a run first records its files as
    'running', writes their rows to Bronze in one job (one commit, so a stop
    leaves no half-loaded file visible), then replaces its own log partition
    with 'ok' rows. Files a stopped run committed to Bronze without logging
    them are recognised by their rows and logged 'ok' without reloading.
    The attempt rows are staged once under the shared directory, so later
    steps never re-derive the pending set from tables they are changing.
    Returns the run id.
    """
    spark = lake.spark
    day = partition_value(processing_date)
    log = lake.read(log_table)
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    landed = feed.select("source_file").distinct()
    not_ok = landed.join(log.filter(F.col("status") == "ok").select("source_file"), "source_file", "left_anti")
    attempt = not_ok.select(
        "source_file",
        F.lit(day).alias("anomesdia"),
        F.localtimestamp().alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.lit("running").alias("status"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    staging = fresh_dir(spark, f"{log_table}-run{run_id}")
    attempt.write.parquet(staging)
    this_run = spark.read.parquet(staging)
    lake.append(log_table, this_run)
    # A stopped run left its rows in the partition of its own day.
    stopped = lake.read(log_table).filter(F.col("status") == "running").select("source_file", "anomesdia").distinct()
    committed = (
        lake.read(bronze_table)
        .select("source_file", F.col(PARTITION_COLUMN).alias("anomesdia"))
        .join(stopped, ["source_file", "anomesdia"], "left_semi")
        .select("source_file")
        .distinct()
    )
    to_load = this_run.join(committed, "source_file", "left_anti").select("source_file")
    lake.append(bronze_table, bronze_rows(feed.join(to_load, "source_file", "left_semi"), processing_date))
    done = this_run.select(
        "source_file", "anomesdia", "started_at", F.localtimestamp().alias("finished_at"), F.lit("ok").alias("status")
    )
    lake.replace_partition(log_table, done, "run_id", str(run_id))
    return run_id


def resume_pending_files(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Restart the Bronze load for files without a successful load; return their rows."""
    lake = lake or Lake(spark)
    create_bronze(lake)
    if not lake.exists("load_log"):
        lake.create("load_log", LOG_SCHEMA, ["run_id"])
        lake.append("load_log", read_load_log(spark, base_dir))
    run_id = load_pending_files(lake, read_feed(spark, base_dir))
    loaded = lake.read("load_log").filter(F.col("run_id") == run_id).select("source_file")
    return lake.read("bronze").join(loaded, "source_file", "left_semi").select("source_file", *LAKE_COLUMNS)


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TYPED_SCHEMA.fieldNames()]
    + LINEAGE_SCHEMA
    + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField(PARTITION_COLUMN, T.StringType())]
)


def quarantine_split(
    lake: Lake, feed: DataFrame, as_of=RUN_DATE, quarantine_table: str = "quarantine", silver_table: str = "silver"
) -> None:
    """Send failing records with their reasons to quarantine, valid ones to Silver."""
    flagged = quality_flags(feed, as_of)
    checked_dir = fresh_dir(lake.spark, "checked-records")
    flagged.select(*feed.columns, "valid", failed_checks(flagged).alias("reasons")).write.parquet(checked_dir)
    checked = lake.spark.read.parquet(checked_dir)
    failing = checked.filter(~F.col("valid")).select(
        *TYPED_SCHEMA.fieldNames(),
        "source_file",
        "line_no",
        "landed_at",
        "reasons",
        F.lit(partition_value(as_of)).alias(PARTITION_COLUMN),
    )
    lake.append(quarantine_table, failing)
    valid = checked.filter(F.col("valid")).select(*feed.columns)
    lake.append(silver_table, silver_rows(bronze_rows(valid, as_of)))


def quarantine_invalid_records(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Quarantine failing landed records with the names of their failed checks."""
    lake = lake or Lake(spark)
    lake.create("quarantine", QUARANTINE_SCHEMA, [PARTITION_COLUMN])
    create_silver(lake)
    quarantine_split(lake, read_feed(spark, base_dir))
    rows = _partition(lake.read("quarantine"), partition_value(RUN_DATE))
    return rows.select("source_file", "line_no", "reasons")


def latest_silver_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's latest row over all Silver runs, whole and unchanged."""
    silver = read_silver(spark, base_dir)
    order = [F.desc_nulls_last("dt_atualizacao"), F.desc_nulls_last(PARTITION_COLUMN)] + whole_row_order(
        silver, skip=["dt_atualizacao", PARTITION_COLUMN]
    )
    return latest_per_key(silver, "cod_cliente", order)


def partition_register(spark: SparkSession, base_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write Silver history by path, one folder per partition, then register them."""
    lake = lake or Lake(spark)
    create_silver(lake)
    silver = read_silver(spark, base_dir)
    silver.select(*LAKE_COLUMNS).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(lake.location("silver"))
    lake.register_partitions("silver")
    lake.register_partitions("silver")
    return lake.read("silver").groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def uppercase_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed names upper-cased with full Unicode rules; no trimming, NULL kept."""
    feed = read_feed(spark, base_dir).select("source_file", "line_no", "nm_cliente")
    return uppercase_name(feed)


def rename_phone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed phones under the lake column name, values unchanged."""
    feed = read_feed(spark, base_dir).select("source_file", "line_no", "telefone_cliente")
    return rename_phone(feed)


def stamp_partition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record stamped with the processing-date partition."""
    feed = read_feed(spark, base_dir).select("source_file", "line_no")
    return stamp_partition(feed, RUN_DATE)


# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
_LAKE_SELECT = ", ".join(LAKE_COLUMNS)

SILVER_ROWS_SQL = sql_text.silver_rows()

_BRONZE_SELECT = f"""{sql_text.typed_int("cod_cliente")} AS cod_cliente, {sql_text.full_upper("nm_cliente")} AS nm_cliente,
       nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, {sql_text.typed_int("num_casa_cliente")} AS num_casa_cliente,
       telefone_cliente AS num_telefone_cliente, {sql_text.typed_date("dt_nascimento_cliente")} AS dt_nascimento_cliente,
       {sql_text.typed_date("dt_atualizacao")} AS dt_atualizacao, tp_pessoa, {sql_text.typed_double("vl_renda")} AS vl_renda,
       '20260712' AS anomesdia"""

BRONZE_ROWS_SQL = f"SELECT {_BRONZE_SELECT} FROM customer_feed"

SILVER_PARTITION_RERUN_SQL = f"SELECT {_LAKE_SELECT} FROM silver_customer UNION ALL SELECT {_LAKE_SELECT} FROM ({SILVER_ROWS_SQL})"

PARTITION_REGISTER_SQL = "SELECT anomesdia, count(*) AS rows FROM silver_customer GROUP BY anomesdia"

SILVER_CURRENT_MERGE_SQL = f"""
SELECT {_LAKE_SELECT} FROM (
  SELECT {_LAKE_SELECT} FROM silver_customer UNION ALL SELECT {_LAKE_SELECT} FROM ({SILVER_ROWS_SQL})
) WHERE cod_cliente IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cod_cliente
  ORDER BY dt_atualizacao DESC NULLS LAST, anomesdia DESC,
           {", ".join(f"{c} DESC NULLS LAST" for c in LAKE_COLUMNS if c not in ("dt_atualizacao", "anomesdia"))}
) = 1
"""

SILVER_CURRENT_HISTORY_SQL = f"""
WITH offered AS (
  SELECT {_LAKE_SELECT} FROM (
    SELECT {_LAKE_SELECT} FROM silver_customer UNION ALL SELECT {_LAKE_SELECT} FROM ({SILVER_ROWS_SQL})
  ) WHERE cod_cliente IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cod_cliente, anomesdia
    ORDER BY dt_atualizacao DESC NULLS LAST,
             {", ".join(f"{c} DESC NULLS LAST" for c in LAKE_COLUMNS if c not in ("cod_cliente", "dt_atualizacao", "anomesdia"))}
  ) = 1
), became AS (
  SELECT * FROM (
    SELECT *, max(dt_atualizacao) OVER (PARTITION BY cod_cliente ORDER BY anomesdia
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held FROM offered
  ) WHERE held IS NULL OR dt_atualizacao >= held
)
SELECT {_LAKE_SELECT}, lead(anomesdia) OVER (PARTITION BY cod_cliente ORDER BY anomesdia) AS replaced_in FROM became
"""

RESUME_PENDING_FILES_SQL = f"""
SELECT source_file, {_BRONZE_SELECT} FROM customer_feed
WHERE source_file NOT IN (SELECT source_file FROM load_log WHERE status = 'ok')
"""

QUARANTINE_INVALID_RECORDS_SQL = f"""
SELECT source_file, line_no,
       list_filter([CASE WHEN len(missing_fields) > 0 THEN 'missing_fields' END,
                    CASE WHEN NOT phone_ok THEN 'phone_format' END, CASE WHEN NOT name_ok THEN 'uppercase_name' END,
                    CASE WHEN NOT type_ok THEN 'person_type' END, CASE WHEN NOT update_ok THEN 'update_date' END,
                    CASE WHEN NOT birth_parses THEN 'birth_date' END, CASE WHEN NOT income_ok THEN 'income' END,
                    CASE WHEN NOT partition_ok THEN 'partition_format' END], lambda x: x IS NOT NULL) AS reasons
FROM ({sql_text.flagged_feed()}) WHERE NOT valid
"""


UPPERCASE_NAME_SQL = f"SELECT source_file, line_no, {sql_text.full_upper('nm_cliente')} AS nm_cliente FROM customer_feed"
RENAME_PHONE_SQL = "SELECT source_file, line_no, telefone_cliente AS num_telefone_cliente FROM customer_feed"
STAMP_PARTITION_SQL = "SELECT source_file, line_no, '20260712' AS anomesdia FROM customer_feed"
