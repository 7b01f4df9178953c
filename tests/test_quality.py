import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute
from custlake.functions.customer import FEED_COLUMNS
from custlake.operators import metrics
from custlake.operators.quality import failed_checks, quality_flags
from custlake.plans import feed_quality
from custlake.sources.tables import read_feed

FLAGS = ["phone_ok", "name_ok", "type_ok", "update_ok", "birth_ok", "income_ok", "partition_ok", "valid", "strict_valid"]

# A ten-record edge file: made-up customers exercising padding, ties, bad
# values and blank keys.
EDGE_ROWS = [
    ("1", "ANA LIMA", "BR", "Natal", "Rua A", "10", "(84)91111-0001", "1990-07-12", "2024-01-10", "PF", "100.50"),
    ("1", "Ana Lima", "BR", "Natal", "Rua A", "10", "84 91111 0001", "1990-07-12", "2024-03-05", "PF", "120.00"),
    ("2", "JOÃO REIS", "BR", "Belém", "Rua B, fundos", "20", "(91)92222-0002", "1980-07-13", "2024-02-01", "pj", "0"),
    ("2", "JOÃO REIS", "BR", "Belém", "Rua C", "21", "(91)92222-0003", "1980-07-13", "2024-02-01", "PJ", "-1"),
    ("3", "", "BR", "Recife", "Rua D", "30", "", "2000-02-29", "2024-02-30", "XX", "abc"),
    ("3", "LIA PAZ", "BR", "Recife", "Rua D", "30", "(81)93333-0003", "2000-02-29", "2023-12-31", "PF", "NaN"),
    ("4", "RUI SA", "BR", "Macapá", "Rua E", "40", "(96)94444-0004", "2090-01-01", "2024-04-01", "PF", "1e3"),
    ("5", "123", "BR", "Palmas", "Rua F", "50", " (63)95555-0005 ", "1975-01-01", "2024-05-01", "PF", "5"),
    ("", "SEM CHAVE", "BR", "Manaus", "Rua G", "60", "(92)96666-0006", "n/a", "2024-06-01", "PF", "6"),
    ("", "SEM CHAVE", "BR", "Manaus", "Rua G", "61", "(92)9666-0007", "1960-12-31", "2024-06-02", "PF", "7"),
]


def edge_feed(spark):
    rows = [(*r, "landing/edge.csv", i + 1, dt.datetime(2026, 7, 11, 3, 0)) for i, r in enumerate(EDGE_ROWS)]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, line_no long, landed_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def _expected(pdf: pd.DataFrame):
    return {(r["source_file"], r["line_no"]): brute.verdict(r) for r in pdf.to_dict("records")}


def test_record_flags_match_brute_force(spark, any_dir):
    got = quality_flags(read_feed(spark, any_dir), brute.RUN_DATE).toPandas()
    pdf = pd.read_parquet(f"{any_dir}/customer_feed.parquet")
    want = _expected(pdf)
    assert len(got) == len(pdf)
    for r in got.to_dict("records"):
        w = want[(r["source_file"], r["line_no"])]
        assert list(r["missing_fields"]) == w["missing_fields"], r
        for f in FLAGS:
            assert bool(r[f]) == w[f], (f, r)


def test_edge_file_counts(spark):
    flagged = quality_flags(edge_feed(spark), brute.RUN_DATE)
    counters = metrics.quality_counters(flagged)
    summary = metrics.quality_summary(counters).first()
    assert (summary.total_rows, summary.valid_rows, summary.failed_rows) == (10, 4, 6)
    assert counters.first()["strict_valid_rows"] == 3
    missing = {r.field: r.missing_rows for r in metrics.completeness(counters).collect()}
    assert (missing["cod_cliente"], missing["nm_cliente"], missing["num_telefone_cliente"], missing["anomesdia"]) == (2, 1, 1, 1)
    rules = {r.rule: (r.passed, r.failed) for r in metrics.rule_counts(counters).collect()}
    assert rules["phone_format"][0] == 7 and rules["uppercase_name"][0] == 8 and rules["person_type"][0] == 9
    assert rules["update_date"][0] == 9 and rules["birth_date"][0] == 8 and rules["income"][0] == 7
    assert all(p + f == 10 for p, f in rules.values())
    assert metrics.duplicate_keys(edge_feed(spark)).first().duplicated_keys == 4
    samples = metrics.failure_samples(flagged, ["source_file", "line_no"], 10)
    assert [r.record_number for r in samples.collect()] == [2, 4, 5, 6, 9, 10]


def test_empty_input_reports_zero_and_all_passed(spark):
    empty = edge_feed(spark).limit(0)
    counters = metrics.quality_counters(quality_flags(empty, brute.RUN_DATE))
    assert [r.missing_pct for r in metrics.completeness(counters).collect()] == [0.0] * 8
    obs = metrics.quality_observations(counters).first()
    assert obs.all_passed and not obs.partition_missing and not obs.source_phone_present
    assert metrics.failure_samples(quality_flags(empty, brute.RUN_DATE), ["source_file", "line_no"]).count() == 0


def test_lake_phone_column_is_chosen_by_schema(spark):
    # Made-up phone numbers. Both phone columns present: the lake one wins even when blank.
    df = spark.createDataFrame(
        [("", "(11)99999-9999"), ("(21)88888-8888", None)], "num_telefone_cliente string, telefone_cliente string"
    )
    got = [r.chk_phone for r in quality_flags(df, brute.RUN_DATE).select("chk_phone").collect()]
    assert got == ["", "(21)88888-8888"]
    only_source = spark.createDataFrame([(" (21)88888-8888\n",)], "telefone_cliente string")
    assert quality_flags(only_source, brute.RUN_DATE).first().chk_phone == "(21)88888-8888"
    neither = spark.createDataFrame([("x",)], "nm_cliente string")
    assert quality_flags(neither, brute.RUN_DATE).first().chk_phone == ""


def test_given_partition_kept_and_checked_by_shape(spark):
    df = spark.createDataFrame(
        [("99999999", "2024-05-10"), ("2024-05-10", "2024-05-10"), ("", "2024-02-20"), (None, "invalid")],
        "anomesdia string, dt_atualizacao string",
    )
    rows = quality_flags(df, brute.RUN_DATE).select("chk_partition", "partition_ok").collect()
    assert [(r.chk_partition, r.partition_ok) for r in rows] == [
        ("99999999", True),
        ("2024-05-10", False),
        ("20240220", True),
        ("", False),
    ]


def test_missing_fields_reports_blank_required_fields(spark):
    # Made up for this test.
    row = dict.fromkeys(["nm_cliente", "tp_pessoa"], " ") | {
        "cod_cliente": "83",
        "num_telefone_cliente": "(48)93333-0127",
        "anomesdia": "20251203",
        "dt_nascimento_cliente": "1971-11-30",
        "dt_atualizacao": "2025-12-02",
        "vl_renda": "77.1",
    }
    df = spark.createDataFrame([row])
    missing = quality_flags(df, brute.RUN_DATE).first().missing_fields
    assert missing == ["nm_cliente", "tp_pessoa"]


def test_failed_check_names_follow_report_order(spark):
    flagged = quality_flags(edge_feed(spark), brute.RUN_DATE)
    reasons = {r.line_no: r.reasons for r in flagged.select("line_no", failed_checks(flagged).alias("reasons")).collect()}
    assert reasons[1] == [] and reasons[7] == []
    assert reasons[5] == ["missing_fields", "phone_format", "uppercase_name", "person_type", "update_date", "income", "partition_format"]


@pytest.mark.parametrize("job", ["quality_summary", "rule_counts", "completeness", "duplicate_keys", "quality_by_file"])
def test_job_totals_are_consistent(spark, small_dir, job):
    df = getattr(feed_quality, job)(spark, small_dir)
    rows = pd.read_parquet(f"{small_dir}/customer_feed.parquet").to_dict("records")
    verdicts = [brute.verdict(r) for r in rows]
    if job == "quality_summary":
        r = df.first()
        assert (r.total_rows, r.valid_rows) == (len(rows), sum(v["valid"] for v in verdicts))
    elif job == "rule_counts":
        assert all(r.passed + r.failed == len(rows) for r in df.collect())
    elif job == "completeness":
        got = {r.field: r.missing_rows for r in df.collect()}
        assert got == {f: sum(f in v["missing_fields"] for v in verdicts) for f in brute.REQUIRED}
    elif job == "duplicate_keys":
        assert df.first().duplicated_keys == brute.duplicate_keys(rows)
    else:
        got = {r.source_file: (r.rows, r.valid_rows) for r in df.collect()}
        want = {}
        for r, v in zip(rows, verdicts):
            n, ok = want.get(r["source_file"], (0, 0))
            want[r["source_file"]] = (n + 1, ok + v["valid"])
        assert got == want


def test_flags_need_no_python_udf(spark, small_dir):
    plan = quality_flags(read_feed(spark, small_dir), brute.RUN_DATE)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_all_counters_come_from_one_scan(spark, small_dir):
    counters = metrics.quality_counters(quality_flags(read_feed(spark, small_dir), brute.RUN_DATE))
    plan = counters._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_report_agrees_with_section_queries(spark, small_dir):
    from custlake.plans import report

    rows = report.quality_report(spark, small_dir).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r.section, []).append(r)
    summary = feed_quality.quality_summary(spark, small_dir).first()
    assert [r.value for r in by_section["1_summary"]] == [summary.total_rows, summary.valid_rows, summary.failed_rows]
    assert by_section["3_duplicate_keys"][0].value == feed_quality.duplicate_keys(spark, small_dir).first().duplicated_keys
    samples = [r.record_number for r in feed_quality.failure_samples(spark, small_dir).collect()]
    assert [r.value for r in by_section["6_failure_samples"]] == samples
    passed = {r.rule: r.passed for r in feed_quality.rule_counts(spark, small_dir).collect()}
    assert {r.metric: r.value for r in by_section["4_format_checks"]} == passed


def test_silver_report_counts_typed_rows(spark, any_dir):
    from custlake.plans import report

    silver = pq.read_table(f"{any_dir}/silver_customer.parquet").to_pylist()
    checked = [brute.verdict({k: None if v is None else str(v) for k, v in r.items()}) for r in silver]
    rows = report.quality_report_silver(spark, any_dir).collect()
    got = {(r.section, r.metric): r.value for r in rows}
    valid = sum(c["valid"] for c in checked)
    assert got["1_summary", "rows_read"] == len(silver)
    assert got["1_summary", "valid_rows"] == valid
    assert got["1_summary", "failed_rows"] == len(silver) - valid
    for field in brute.REQUIRED:
        assert got["2_required_fields", field] == sum(field in c["missing_fields"] for c in checked)
    assert sum(r.section == "6_failure_samples" for r in rows) == min(10, len(silver) - valid)


def test_report_sink_replaces_previous_report(spark, small_dir, tmp_path):
    from custlake.plans import report

    target = str(tmp_path / "reports" / "quality")
    first = report.quality_report_sink(spark, small_dir, target).count()
    second = report.quality_report_sink(spark, small_dir, target).count()
    assert first == second > 0
