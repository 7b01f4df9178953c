"""The data-quality report as a long-form DataFrame, and its sink.

Rows are ``(section, position, metric, value, total, pct, detail, run_time)``
across six sections: summary, required fields, duplicate keys, format
checks, observations and (when there are failures) up to ten samples.
The input is read twice whatever its size: a top-k for the samples, then one
key-level aggregate for every counter. Bad records never fail the job: they
are counted and sampled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import REQUIRED_FIELDS, RULES
from custlake.operators import metrics
from custlake.operators.quality import quality_flags
from custlake.plans.etl import RUN_DATE
from custlake.sources.catalog import fresh_dir
from custlake.sources.csv import read_raw_csv
from custlake.sources.tables import read_feed, read_silver

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("pct", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)


def _share(n: int, total: int) -> float:
    return 100.0 * n / total if total else 0.0


def report_rows(totals: dict, samples: list[tuple]) -> list[tuple]:
    """The report's rows from the aggregated counters and the numbered samples."""
    total, valid = totals["total_rows"], totals["valid_rows"]
    rows = [
        ("1_summary", 1, "rows_read", total, total, None, None),
        ("1_summary", 2, "valid_rows", valid, total, None, None),
        ("1_summary", 3, "failed_rows", total - valid, total, None, None),
    ]
    for i, f in enumerate(REQUIRED_FIELDS):
        n = totals[f"missing_{f}"]
        rows.append(("2_required_fields", i + 1, f, n, total, _share(n, total), "missing"))
    rows.append(("3_duplicate_keys", 1, "duplicated_keys", totals["duplicated_keys"], None, None, None))
    for i, r in enumerate(RULES):
        n = totals[f"passed_{r}"]
        rows.append(("4_format_checks", i + 1, r, n, total, _share(n, total), f"{total - n} failed"))
    flags = [
        ("partition_missing", totals["partition_missing_rows"] > 0),
        ("source_phone_present", totals["source_phone_rows"] > 0),
        ("all_passed", valid == total),
    ]
    for i, (name, flag) in enumerate(flags):
        rows.append(("5_observations", i + 1, name, int(flag), None, None, None))
    for i, s in enumerate(sorted(samples)):
        number, missing, phone, name, person_type, update, birth, income, partition = s
        detail = (
            f"missing={','.join(missing)} phone='{phone}' name='{name}' person_type='{person_type}' "
            f"dt_atualizacao='{update}' dt_nascimento_cliente='{birth}' vl_renda='{income}' anomesdia='{partition}'"
        )
        rows.append(("6_failure_samples", i + 1, f"record {number}", number, None, None, detail))
    return rows


def quality_report_frame(flagged: DataFrame, order: list[str], run_time: _dt.datetime | None = None) -> DataFrame:
    """Build the report from a flagged frame; ``order`` gives record order.

    Two passes over the input: a top-k finds the first ten failing records;
    then one aggregate, grouped by trimmed key with partial aggregation in
    every task, yields every counter, the duplicate-key count and how many
    records precede each sample. Only one row of totals and at most ten
    samples reach the driver; the report rows are built from them.
    """
    spark = flagged.sparkSession
    picked, schema, keys = metrics.first_failures(flagged, order, 10)
    per_key = flagged.groupBy("chk_key").agg(
        *metrics.counter_aggregates(flagged), *metrics.preceding_counts(order, keys)
    )
    names = [c for c in per_key.columns if c != "chk_key"]
    totals = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names],
        F.count_if(F.col("total_rows") >= 2).cast("long").alias("duplicated_keys"),
    ).first().asDict()
    samples = metrics.numbered_samples(picked, schema, keys, totals, len(order)) if picked else []
    stamp = run_time or _dt.datetime.now().replace(microsecond=0)
    report = spark.createDataFrame(report_rows(totals, samples), REPORT_SCHEMA)
    return report.withColumn("run_time", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))


def feed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality report rows over the landed feed, in file order."""
    flagged = quality_flags(read_feed(spark, base_dir), RUN_DATE)
    return quality_report_frame(flagged, ["source_file", "line_no"])


def quality_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Run the quality job on the landed feed and save its report; return the saved rows."""
    target = path or f"{fresh_dir(spark, 'quality-report')}/report"
    return save_report(feed_report(spark, base_dir), target)


def quality_report_csv(
    spark: SparkSession,
    folder: str,
    processing_date: _dt.date | str = RUN_DATE,
    columns: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """The same report over the CSV files under ``folder``, before they are loaded; saved and returned.

    Columns are found by each file's header; one that a file lacks counts as
    missing in its records. ``columns`` names those to check, by default the
    ones of a landed update file. Name ``anomesdia`` or ``num_telefone_cliente``
    too where the files carry them. A folder that does not exist raises an error.
    """
    flagged = quality_flags(read_raw_csv(spark, folder, columns=columns), processing_date)
    target = path or f"{fresh_dir(spark, 'quality-report-csv')}/report"
    return save_report(quality_report_frame(flagged, ["source_file", "line_no"]), target)


def quality_report_silver(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The same report over the typed Silver table, values read as text; saved and returned.

    Bad rows never fail the job; Silver has no file order, so samples are
    numbered by partition and key.
    """
    flagged = quality_flags(read_silver(spark, base_dir), RUN_DATE)
    target = path or f"{fresh_dir(spark, 'quality-report-silver')}/report"
    return save_report(quality_report_frame(flagged, ["anomesdia", "cod_cliente"]), target)


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report to ``path`` (folders created, previous report replaced); read it back."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def quality_report_sink(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Save the feed's quality report twice to one folder and read it back.

    The second save replaces the first, so the folder holds one report.
    """
    target = path or f"{fresh_dir(spark, 'quality-report')}/report"
    report = feed_report(spark, base_dir)
    save_report(report, target)
    return save_report(report, target)
