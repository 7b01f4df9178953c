import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from custlake.functions.customer import LAKE_COLUMNS
from custlake.plans import etl
from custlake.plans.analytics import gold_average_age
from custlake.sources.catalog import Lake


def _feed(dir_):
    return pd.read_parquet(f"{dir_}/customer_feed.parquet").to_dict("records")


def brute_bronze(rows):
    out = []
    for r in rows:
        out.append(
            {
                "cod_cliente": brute.typed_int(r["cod_cliente"]),
                "nm_cliente": None if r["nm_cliente"] is None else r["nm_cliente"].upper(),
                "nm_pais_cliente": r["nm_pais_cliente"],
                "nm_cidade_cliente": r["nm_cidade_cliente"],
                "nm_rua_cliente": r["nm_rua_cliente"],
                "num_casa_cliente": brute.typed_int(r["num_casa_cliente"]),
                "num_telefone_cliente": r["telefone_cliente"],
                "dt_nascimento_cliente": brute.typed_date(r["dt_nascimento_cliente"]),
                "dt_atualizacao": brute.typed_date(r["dt_atualizacao"]),
                "tp_pessoa": r["tp_pessoa"],
                "vl_renda": brute.typed_double(r["vl_renda"]),
                "anomesdia": "20260712",
                "_order": (r["landed_at"], r["source_file"], r["line_no"]),
            }
        )
    return out


def brute_silver(rows):
    best = {}
    for b in brute_bronze(rows):
        k = b["cod_cliente"]
        rank = (b["dt_atualizacao"] is not None, b["dt_atualizacao"] or 0, b["_order"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, b)
    out = []
    for _, b in best.values():
        b = dict(b)
        phone = b["num_telefone_cliente"]
        b["num_telefone_cliente"] = phone if phone is not None and brute.PHONE.fullmatch(phone) and "\n" not in phone else None
        del b["_order"]
        out.append(b)
    return out


def _norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return "<null>" if v is None or not (isinstance(v, float) and math.isnan(v)) else "NaN"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return repr(v)


def _rows(df):
    return sorted(tuple(_norm(r[c]) for c in LAKE_COLUMNS) for r in df.collect())


def _brute_rows(rows):
    return sorted(tuple(_norm(r[c]) for c in LAKE_COLUMNS) for r in rows)


def test_etl_run_matches_brute_force(spark, any_dir):
    lake = Lake(spark)
    silver = etl.customer_etl_run(spark, any_dir, lake)
    rows = _feed(any_dir)
    assert _rows(silver) == _brute_rows(brute_silver(rows))
    bronze = lake.read("bronze")
    assert bronze.count() == len(rows)
    assert {r.partition for r in lake.partitions("silver").collect()} == {"anomesdia=20260712"}
    assert {r.partition for r in lake.partitions("bronze").collect()} == {"anomesdia=20260712"}


def test_bronze_keeps_rows_and_types(spark, small_dir):
    got = etl.bronze_load(spark, small_dir)
    assert _rows(got) == _brute_rows(brute_bronze(_feed(small_dir)))


def test_rerun_replaces_only_todays_partition(spark, small_dir):
    lake = Lake(spark)
    result = etl.silver_partition_rerun(spark, small_dir, lake)
    history = pd.read_parquet(f"{small_dir}/silver_customer.parquet")
    today = brute_silver(_feed(small_dir))
    assert result.count() == len(history) + len(today)
    assert result.filter(F.col("anomesdia") == "20260712").count() == len(today)
    per_partition = {r.anomesdia: r["count"] for r in result.groupBy("anomesdia").count().collect()}
    for day, n in history.groupby("anomesdia").size().items():
        assert per_partition[day] == n


def test_current_merge_holds_one_latest_row_per_key_and_is_idempotent(spark, small_dir):
    lake = Lake(spark)
    merged = etl.silver_current_merge(spark, small_dir, lake)
    first = _rows(merged)
    keys = [r[0] for r in first]
    assert None not in keys and len(keys) == len(set(keys))
    etl.upsert_current(lake, etl.silver_rows(etl.bronze_rows(spark.read.parquet(f"{small_dir}/customer_feed.parquet"))))
    assert _rows(lake.read("silver_current").select(*LAKE_COLUMNS)) == first
    history = pd.read_parquet(f"{small_dir}/silver_customer.parquet")
    candidates = {}
    for r in history.to_dict("records") + brute_silver(_feed(small_dir)):
        if r["cod_cliente"] is None or (isinstance(r["cod_cliente"], float) and math.isnan(r["cod_cliente"])):
            continue
        d = r["dt_atualizacao"]
        d = None if d is None or (isinstance(d, float) and math.isnan(d)) or pd.isna(d) else pd.Timestamp(d).date()
        rank = (d is not None, d or 0, r["anomesdia"])
        k = int(r["cod_cliente"])
        if k not in candidates or rank > candidates[k]:
            candidates[k] = rank
    got = {int(r[0]): r for r in first}
    assert set(got) == set(candidates)
    for k, rank in candidates.items():
        assert got[k][11] == repr(rank[2])


def test_resume_loads_only_pending_files_once(spark, small_dir):
    lake = Lake(spark)
    etl.create_bronze(lake)
    lake.create("load_log", etl.LOG_SCHEMA, ["run_id"])
    log = spark.read.parquet(f"{small_dir}/load_log.parquet")
    # Forget the first file's successful load: it becomes pending.
    first_file = sorted(r.source_file for r in log.select("source_file").distinct().collect())[0]
    lake.append("load_log", log.filter(F.col("source_file") != first_file))
    feed = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    etl.load_pending_files(lake, feed)
    loaded = lake.read("bronze")
    assert loaded.select("source_file").distinct().collect()[0].source_file == first_file
    assert loaded.count() == feed.filter(F.col("source_file") == first_file).count()
    run_id = etl.load_pending_files(lake, feed)
    assert lake.read("bronze").count() == loaded.count()
    assert lake.read("load_log").filter(F.col("run_id") == run_id).count() == 0
    statuses = lake.read("load_log").filter(F.col("source_file") == first_file).select("status").collect()
    assert [s.status for s in statuses] == ["ok"]


@pytest.mark.parametrize("bronze_written", [False, True])
def test_load_stopped_before_its_log_resumes_on_the_next_day(spark, small_dir, monkeypatch, bronze_written):
    lake = Lake(spark)
    etl.create_bronze(lake)
    lake.create("load_log", etl.LOG_SCHEMA, ["run_id"])
    feed = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    append = lake.append

    def stop(table, *_):
        raise RuntimeError(table)

    with monkeypatch.context() as stopped:
        if bronze_written:
            stopped.setattr(lake, "replace_partition", stop)
        else:
            stopped.setattr(lake, "append", lambda table, rows: (stop if table == "bronze" else append)(table, rows))
        with pytest.raises(RuntimeError):
            etl.load_pending_files(lake, feed, "2026-07-12")
    assert {r.status for r in lake.read("load_log").collect()} == {"running"}

    run_id = etl.load_pending_files(lake, feed, "2026-07-13")
    per_day = {r.anomesdia: r["count"] for r in lake.read("bronze").groupBy("anomesdia").count().collect()}
    assert per_day == {"20260712" if bronze_written else "20260713": feed.count()}
    logged = lake.read("load_log").filter(F.col("run_id") == run_id).collect()
    assert {r.status for r in logged} == {"ok"}
    assert sorted(r.source_file for r in logged) == sorted(r.source_file for r in feed.select("source_file").distinct().collect())


def test_average_age_per_record_and_per_customer(spark, any_dir):
    rows = _feed(any_dir)
    births = {
        "avg_age": [brute.iso_date(r["dt_nascimento_cliente"]) for r in rows],
        "avg_age_customer": [r["dt_nascimento_cliente"] for r in brute_silver(rows)],
    }
    saved = gold_average_age(spark, any_dir).collect()
    assert [r.anomesdia for r in saved] == ["20260712"]
    for column, dates in births.items():
        ages = [brute.completed_years(d) for d in dates if d is not None and d <= brute.RUN_DATE]
        assert saved[0][column] == brute.round_half_up(sum(ages), len(ages))


def test_quarantine_and_silver_split_the_feed(spark, small_dir):
    lake = Lake(spark)
    quarantined = etl.quarantine_invalid_records(spark, small_dir, lake)
    rows = _feed(small_dir)
    failing = [r for r in rows if not brute.verdict(r)["valid"]]
    assert quarantined.count() == len(failing)
    valid = [r for r in rows if brute.verdict(r)["valid"]]
    assert lake.read("silver").count() == len(brute_silver(valid))


def test_partition_register_lists_text_partitions(spark, small_dir):
    got = {r.anomesdia: r.rows for r in etl.partition_register(spark, small_dir).collect()}
    history = pd.read_parquet(f"{small_dir}/silver_customer.parquet")
    assert got == history.groupby("anomesdia").size().to_dict()
    assert all(isinstance(k, str) and len(k) == 8 for k in got)


def test_latest_per_key_plan_limits_rows_before_the_shuffle(spark, small_dir):
    silver = etl.latest_silver_per_key(spark, small_dir)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    keys = [r.cod_cliente for r in silver.collect()]
    assert len(keys) == len(set(keys))


def test_etl_run_is_idempotent(spark, small_dir):
    lake = Lake(spark)
    first = _rows(etl.customer_etl_run(spark, small_dir, lake))
    second = _rows(etl.customer_etl_run(spark, small_dir, lake))
    assert first == second
    assert lake.read("bronze").count() == len(_feed(small_dir))
