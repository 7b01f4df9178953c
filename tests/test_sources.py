import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from custlake.functions.customer import FEED_COLUMNS
from custlake.plans import loads
from custlake.plans.etl import load_csv_folder
from custlake.plans.report import quality_report_csv
from custlake.sources.catalog import Lake
from custlake.sources.csv import read_raw_csv, read_typed_csv

# Made-up records with commas, quotes, inner line breaks and padding.
RECORDS = [
    ["1", "ANA, LIMA", "BR", "Natal", 'Rua "A"', "10", "(84)91111-0001", "1990-07-12", "2024-01-10", "PF", "100.50"],
    ["02", " padded\t", "BR", "Belém", "Rua B\nfundos", "s/n", "(91)92222-0002\n", "n/a", "2024-02-30", "pj", "abc"],
    ["", "", "", "", "", "", "", "", "", "", ""],
    ["3", "ÉDI", "BR", "Recife", "x" * 5000, "30", "(81)93333-0003", "2000-02-29", "2023-12-31", "PF", "1e3"],
]


def _write(root, name, rows, columns=FEED_COLUMNS):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(columns)
        w.writerows([[row[FEED_COLUMNS.index(c)] for c in columns] for row in rows])


def test_raw_scan_keeps_text_and_file_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a/one.csv", RECORDS)
    _write(root, "b/two.csv", RECORDS[::-1] * 3)
    got = read_raw_csv(spark, root).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no) for r in got] == [("a/one.csv", i + 1) for i in range(4)] + [
        ("b/two.csv", i + 1) for i in range(12)
    ]
    for r in got[:4]:
        want = RECORDS[r.line_no - 1]
        assert [r[c] or "" for c in FEED_COLUMNS] == want


def test_columns_are_found_by_header(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a.csv", RECORDS)
    _write(root, "b.csv", RECORDS, FEED_COLUMNS[:0:-1])
    got = read_raw_csv(spark, root).orderBy("source_file", "line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4] * 2
    for a, b in zip(got[:4], got[4:], strict=True):
        assert b.cod_cliente is None
        assert a[3:] == b[3:]


def test_wide_files_are_read_to_their_last_column(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a.csv", RECORDS)
    # Sixty made-up columns come before the known ones.
    with open(os.path.join(root, "b.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([[f"extra {i}" for i in range(60)] + row for row in [FEED_COLUMNS, *RECORDS]])
    got = read_raw_csv(spark, root).orderBy("source_file", "line_no").collect()
    assert len(got) == 8
    assert [[r[c] or "" for c in FEED_COLUMNS] for r in got] == RECORDS * 2
    with pytest.raises(Exception, match="more than 64 fields"):
        read_raw_csv(spark, root, max_fields=64).collect()


def test_records_are_not_shuffled_to_find_their_header(spark):
    """However many records there are, only one row per file split moves."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a.csv", [[str(i)] * len(FEED_COLUMNS) for i in range(3)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        scan = read_raw_csv(spark, root)
        assert [r.line_no for r in scan.orderBy("line_no").collect()] == [1, 2, 3]
        plan = scan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_csv_folders_load_under_their_processing_dates(spark):
    lake = Lake(spark)
    for day, records in (("2026-06-01", RECORDS[:2]), ("2026-07-12", RECORDS), ("2026-07-12", RECORDS)):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _write(root, "one.csv", records)
        load_csv_folder(lake, root, day)
    for table in ("bronze", "silver"):
        assert dict(lake.read(table).groupBy("anomesdia").count().collect()) == {"20260601": 2, "20260712": 4}
    with pytest.raises(AnalysisException):
        load_csv_folder(lake, "/tmp/no-such-landing-folder-for-custlake", "2026-07-12")


def test_quality_report_over_csv_folders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a.csv", RECORDS)
    _write(root, "b.csv", RECORDS, FEED_COLUMNS[:0:-1])  # without the customer key
    rows = quality_report_csv(spark, root, "2026-07-12").collect()
    got = {(r.section, r.metric): r.value for r in rows}
    assert got["1_summary", "rows_read"] == 8
    assert got["1_summary", "valid_rows"] == 2
    assert got["2_required_fields", "cod_cliente"] == 5
    assert got["2_required_fields", "nm_cliente"] == 2
    assert [r.value for r in rows if r.section == "6_failure_samples"] == [2, 3, 5, 6, 7, 8]
    with pytest.raises(AnalysisException):
        quality_report_csv(spark, "/tmp/no-such-landing-folder-for-custlake")


def test_typed_scan_turns_bad_cells_into_null(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "one.csv", RECORDS)
    got = read_typed_csv(spark, root).orderBy("line_no").collect()
    assert [r.cod_cliente for r in got] == [1, 2, None, 3]
    assert [r.num_casa_cliente for r in got] == [10, None, None, 30]
    assert [r.dt_atualizacao for r in got] == [dt.date(2024, 1, 10), None, None, dt.date(2023, 12, 31)]
    assert [r.vl_renda for r in got] == [100.5, None, None, 1000.0]


def test_missing_path_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_raw_csv(spark, "/tmp/no-such-landing-folder-for-custlake")


def test_load_log_audits(spark, small_dir):
    import pandas as pd

    log = pd.read_parquet(f"{small_dir}/load_log.parquet")
    audit = {r.run_id: r for r in loads.load_run_audit(spark, small_dir).collect()}
    assert set(audit) == set(log["run_id"])
    for run_id, g in log.groupby("run_id"):
        a = audit[run_id]
        assert a.files == len(g) and a.ok_files == (g.status == "ok").sum()
        assert a.complete == (g.status == "ok").all()
    recon = {r.source_file: r for r in loads.file_load_reconciliation(spark, small_dir).collect()}
    feed = pd.read_parquet(f"{small_dir}/customer_feed.parquet")
    assert set(recon) == set(feed.source_file) | set(log.source_file)
    for f, n in feed.groupby("source_file").size().items():
        assert recon[f].feed_rows == n
        assert recon[f].needs_load == (not (log[log.source_file == f].status == "ok").any())


def test_late_files_parse_the_export_time(spark):
    # Made-up landed file names and landing times.
    rows = [
        ("landing/clientes/2026/05/10/clientes_20260510_111957_001_00000.csv", dt.datetime(2026, 5, 12, 11, 19, 58)),
        ("landing/clientes/2026/05/11/clientes_20260511_000000_001_00001.csv", dt.datetime(2026, 5, 11, 23, 0, 0)),
        ("landing/other/name.csv", dt.datetime(2026, 5, 30)),
    ]
    df = spark.createDataFrame(rows, "source_file string, landed_at timestamp_ntz")
    got = loads.late_files(df).collect()
    assert len(got) == 1 and got[0].export_ts == dt.datetime(2026, 5, 10, 11, 19, 57)
    assert abs(got[0].delay_hours - (48 + 1 / 3600)) < 1e-9
