import datetime as dt

import pandas as pd

from custlake.operators import changelog as ops
from custlake.plans import changelog
from custlake.sources.catalog import Lake


def _events(dir_):
    df = pd.read_parquet(f"{dir_}/customer_changelog.parquet")
    return df.drop_duplicates(subset=["change_id"])


def _latest(events):
    return events.sort_values("change_id").groupby("cod_cliente").tail(1)


def test_current_state_as_of(spark, any_dir):
    events = _events(any_dir)
    as_of = pd.Timestamp(changelog.STATE_AS_OF)
    counted = _latest(events[events["commit_ts"] <= as_of])
    want = {int(r.cod_cliente): int(r.change_id) for r in counted.itertuples() if r.op != "d"}
    got = {r.cod_cliente: r.change_id for r in changelog.customer_state_as_of(spark, any_dir).collect()}
    assert got == want


def test_deleted_customers(spark, any_dir):
    events = _events(any_dir)
    latest = _latest(events)
    silver_keys = set(pd.read_parquet(f"{any_dir}/silver_customer.parquet")["cod_cliente"].dropna().astype(int))
    want = {int(r.cod_cliente): int(r.cod_cliente) in silver_keys for r in latest.itertuples() if r.op == "d"}
    got = {r.cod_cliente: r.in_silver for r in changelog.deleted_customers(spark, any_dir).collect()}
    assert got == want


def test_history_versions_close_on_next_event(spark, any_dir):
    events = _events(any_dir).sort_values("change_id")
    want = {}
    for _, g in events.groupby("cod_cliente"):
        rows = list(g.itertuples())
        for i, r in enumerate(rows):
            if r.op != "d":
                nxt = rows[i + 1].commit_ts if i + 1 < len(rows) else None
                want[int(r.change_id)] = None if nxt is None else pd.Timestamp(nxt)
    got = {
        r.change_id: None if r.valid_to is None else pd.Timestamp(r.valid_to)
        for r in changelog.customer_history_scd2(spark, any_dir).collect()
    }
    assert got == want


def test_late_events_and_field_changes(spark, small_dir):
    events = _events(small_dir)
    late = events[(events["captured_at"] - events["commit_ts"]) > pd.Timedelta(minutes=10)]
    got = {r.change_id: r.delay_seconds for r in changelog.changelog_late_events(spark, small_dir).collect()}
    want = {int(r.change_id): int((r.captured_at - r.commit_ts).total_seconds()) for r in late.itertuples()}
    assert got == want
    changes = changelog.changelog_field_changes(spark, small_dir).collect()
    total = {}
    for r in events[(events.op == "u") & events.before.notna() & events.after.notna()].itertuples():
        month = dt.date(r.commit_ts.year, r.commit_ts.month, 1)
        for f in ops.CHANGE_FIELDS:
            if r.before[f] != r.after[f] and not (pd.isna(r.before[f]) and pd.isna(r.after[f])):
                total[(month, f)] = total.get((month, f), 0) + 1
    assert {(r.month, r.field): r.changes for r in changes} == total


def test_history_check_on_made_up_events(spark):
    image = {f: None for f in ops.IMAGE_FIELDS}
    a = dict(image, nm_cliente="A")
    b = dict(image, nm_cliente="B")
    t = dt.datetime(2026, 1, 1)
    # Made-up change events for three keys.
    rows = [
        (1, "c", 10, t, t, None, a),
        (2, "u", 10, t, t, a, b),
        (3, "u", 10, t, t, a, a),  # before differs from the previous after
        (4, "d", 10, t, t, a, None),
        (5, "u", 10, t, t, None, a),  # after a delete
        (6, "u", 11, t, t, None, a),  # not created first
        (7, "c", 12, t, t, None, a),
        (8, "r", 12, t, t, None, a),  # created again
        (8, "r", 12, t, t, None, a),  # redelivered copy
    ]
    schema = (
        "change_id long, op string, cod_cliente long, commit_ts timestamp_ntz, captured_at timestamp_ntz, "
        "before struct<nm_cliente:string,nm_pais_cliente:string,nm_cidade_cliente:string,nm_rua_cliente:string,"
        "num_casa_cliente:int,telefone_cliente:string,dt_nascimento_cliente:date,dt_atualizacao:timestamp_ntz,"
        "tp_pessoa:string,vl_renda:decimal(12,2)>, "
        "after struct<nm_cliente:string,nm_pais_cliente:string,nm_cidade_cliente:string,nm_rua_cliente:string,"
        "num_casa_cliente:int,telefone_cliente:string,dt_nascimento_cliente:date,dt_atualizacao:timestamp_ntz,"
        "tp_pessoa:string,vl_renda:decimal(12,2)>"
    )
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.change_id, r.problem) for r in ops.history_problems(df).collect())
    assert got == [(3, "before_mismatch"), (5, "after_delete"), (6, "not_created_first"), (8, "created_again")]
    state = {r.cod_cliente: r.change_id for r in ops.current_customers(df).collect()}
    assert state == {10: 5, 11: 6, 12: 8}


def test_reconcile_covers_both_sides(spark, small_dir):
    got = {r.cod_cliente: r.status for r in changelog.changelog_silver_reconcile(spark, small_dir).collect()}
    events = _events(small_dir)
    log_keys = {int(r.cod_cliente) for r in _latest(events).itertuples() if r.op != "d"}
    silver_keys = set(pd.read_parquet(f"{small_dir}/silver_customer.parquet")["cod_cliente"].dropna().astype(int))
    assert set(got) == log_keys | silver_keys
    assert {k for k, s in got.items() if s == "log_only"} == log_keys - silver_keys
    assert {k for k, s in got.items() if s == "silver_only"} == silver_keys - log_keys


def _image(v):
    return None if v is None else {f: v[f] for f in ops.IMAGE_FIELDS}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return all((pd.isna(a[f]) and pd.isna(b[f])) or a[f] == b[f] for f in ops.IMAGE_FIELDS)


def test_history_check_matches_a_scan_of_each_history(spark, any_dir):
    events = _events(any_dir).sort_values("change_id")
    want = set()
    for _, g in events.groupby("cod_cliente"):
        rows = list(g.itertuples())
        deleted = False
        for i, r in enumerate(rows):
            cid = int(r.change_id)
            if i == 0 and r.op in ("u", "d"):
                want.add((cid, "not_created_first"))
            if deleted:
                want.add((cid, "after_delete"))
            if i > 0 and r.op in ("c", "r"):
                want.add((cid, "created_again"))
            if i > 0 and r.op in ("u", "d") and r.before is not None:
                if not _same(_image(r.before), _image(rows[i - 1].after)):
                    want.add((cid, "before_mismatch"))
            deleted = deleted or r.op == "d"
    got = {(r.change_id, r.problem) for r in changelog.changelog_history_check(spark, any_dir).collect()}
    assert got == want


def test_lake_run_counts_customers_day_by_day_and_can_run_again(spark, any_dir):
    lake = Lake(spark)
    got = [tuple(r) for r in changelog.changelog_lake_run(spark, any_dir, lake).orderBy("day").collect()]
    events = _events(any_dir).sort_values("change_id")
    days = pd.date_range(events.commit_ts.min().normalize(), events.commit_ts.max().normalize())
    active, want = set(), []
    for day in days:
        latest = events[events.commit_ts < day + pd.Timedelta(days=1)].groupby("cod_cliente").op.last()
        now = set(latest[latest != "d"].index)
        want.append((day.date(), len(now), len(now - active), len(active - now)))
        active = now
    assert got == want
    tables = ("bronze_changes", "silver_from_log", "gold_customer_base")
    before = {t: sorted(map(repr, lake.read(t).collect())) for t in tables}
    assert len(before["bronze_changes"]) == len(events)
    assert len(before["silver_from_log"]) == got[-1][1]
    changelog.changelog_lake_run(spark, any_dir, lake)
    assert {t: sorted(map(repr, lake.read(t).collect())) for t in tables} == before
