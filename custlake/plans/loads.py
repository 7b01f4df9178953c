"""Audits of landed files and of earlier load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.sources.tables import read_feed, read_load_log

# Landed file names: clientes_<yyyyMMdd>_<HHmmss>_<NNN>_<NNNNN>.csv
FILE_NAME_PATTERN = r"(^|/)clientes_([0-9]{8})_([0-9]{6})_[0-9]{3}_[0-9]{5}\.csv$"
# Status precedence for equal start times: ok, then failed, then running.
STATUS_RANK = {"ok": 3, "failed": 2, "running": 1}


def run_audit(log: DataFrame) -> DataFrame:
    """One row per load run: files, outcomes, start and finish, completeness."""
    status = F.col("status")
    return log.groupBy("run_id").agg(
        F.max("anomesdia").alias("anomesdia"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(status == "ok").cast("long").alias("ok_files"),
        F.count_if(status == "failed").cast("long").alias("failed_files"),
        F.count_if(status == "running").cast("long").alias("running_files"),
        F.min("started_at").alias("first_start"),
        F.when(F.count_if(F.col("finished_at").isNull()) == 0, F.max("finished_at")).alias("last_finish"),
        (F.count_if(status != "ok") == 0).alias("complete"),
    )


def load_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of each earlier load run from the load log."""
    return run_audit(read_load_log(spark, base_dir))


def reconcile_files(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Landed files against the load log: attempts, latest outcome, still to load."""
    landed = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("feed_rows"))
    rank = F.coalesce(*[F.when(F.col("status") == s, F.lit(r)) for s, r in STATUS_RANK.items()], F.lit(0))
    attempts = log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct(F.col("started_at"), rank)).alias("latest_status"),
        (F.count_if(F.col("status") == "ok") > 0).alias("_loaded"),
    )
    both = landed.join(attempts, "source_file", "full")
    in_feed = F.col("feed_rows").isNotNull()
    return both.select(
        "source_file",
        in_feed.alias("in_feed"),
        F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "latest_status",
        (in_feed & ~F.coalesce("_loaded", F.lit(False))).alias("needs_load"),
    )


def file_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed or logged file: attempts, latest outcome and whether it needs loading."""
    return reconcile_files(read_feed(spark, base_dir), read_load_log(spark, base_dir))


def late_files(feed: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``max_hours`` after the export time in their name."""
    per_file = feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    day = F.regexp_extract("source_file", FILE_NAME_PATTERN, 2)
    time = F.regexp_extract("source_file", FILE_NAME_PATTERN, 3)

    def part(text, start, length):
        return F.substring(text, start, length).cast("int")

    export_ts = F.try_make_timestamp_ntz(
        part(day, 1, 4), part(day, 5, 2), part(day, 7, 2), part(time, 1, 2), part(time, 3, 2), part(time, 5, 2)
    )
    named = per_file.filter(F.col("source_file").rlike(FILE_NAME_PATTERN)).withColumn("export_ts", export_ts)
    delay = F.timestamp_diff("MICROSECOND", F.col("export_ts"), F.col("landed_at")) / F.lit(3.6e9)
    return (
        named.filter(F.col("export_ts").isNotNull())
        .withColumn("delay_hours", delay.cast("double"))
        .filter(F.col("delay_hours") > F.lit(max_hours))
        .select("source_file", "export_ts", "landed_at", "delay_hours")
    )


def late_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that arrived more than a day after their export time."""
    return late_files(read_feed(spark, base_dir))


# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
LOAD_RUN_AUDIT_SQL = """
SELECT run_id, max(anomesdia) AS anomesdia, count(*) AS files,
       count(*) FILTER (WHERE status = 'ok') AS ok_files, count(*) FILTER (WHERE status = 'failed') AS failed_files,
       count(*) FILTER (WHERE status = 'running') AS running_files, min(started_at) AS first_start,
       CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) = 0 THEN max(finished_at) END AS last_finish,
       count(*) FILTER (WHERE status <> 'ok') = 0 AS complete
FROM load_log GROUP BY run_id
"""

FILE_LOAD_RECONCILIATION_SQL = """
WITH landed AS (SELECT source_file, count(*) AS feed_rows FROM customer_feed GROUP BY source_file),
attempts AS (
  SELECT source_file, count(*) AS attempts, bool_or(status = 'ok') AS loaded
  FROM load_log GROUP BY source_file
),
latest AS (
  SELECT source_file, status AS latest_status FROM load_log
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC,
          CASE status WHEN 'ok' THEN 3 WHEN 'failed' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC) = 1
)
SELECT coalesce(l.source_file, a.source_file) AS source_file, l.source_file IS NOT NULL AS in_feed,
       coalesce(l.feed_rows, 0) AS feed_rows, coalesce(a.attempts, 0) AS attempts, t.latest_status,
       l.source_file IS NOT NULL AND NOT coalesce(a.loaded, false) AS needs_load
FROM landed l FULL OUTER JOIN attempts a ON l.source_file = a.source_file
LEFT JOIN latest t ON t.source_file = coalesce(l.source_file, a.source_file)
"""

LATE_LANDED_FILES_SQL = """
SELECT source_file, export_ts, landed_at, (epoch_us(landed_at) - epoch_us(export_ts)) / 3.6e9 AS delay_hours
FROM (
  SELECT source_file, min(landed_at) AS landed_at,
         TRY_STRPTIME(regexp_extract(source_file, 'clientes_([0-9]{8}_[0-9]{6})_[0-9]{3}_[0-9]{5}\\.csv$', 1),
                      '%Y%m%d_%H%M%S') AS export_ts
  FROM customer_feed
  WHERE regexp_matches(source_file, '(^|/)clientes_[0-9]{8}_[0-9]{6}_[0-9]{3}_[0-9]{5}\\.csv$')
  GROUP BY source_file
) WHERE export_ts IS NOT NULL AND (epoch_us(landed_at) - epoch_us(export_ts)) / 3.6e9 > 24
"""
