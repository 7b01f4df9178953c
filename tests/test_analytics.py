from collections import Counter

import pandas as pd

import brute
from custlake.plans import analytics
from custlake.plans.feed_quality import approx_distinct_customers


def _feed(dir_):
    return pd.read_parquet(f"{dir_}/customer_feed.parquet").to_dict("records")


def _counts(rows):
    return Counter(k for k in (brute.typed_int(r["cod_cliente"]) for r in rows) if k is not None)


def _ages(rows):
    ages = []
    for r in rows:
        b = brute.iso_date(r["dt_nascimento_cliente"])
        if b is not None and b <= brute.RUN_DATE:
            ages.append(brute.completed_years(b))
    return sorted(ages)


def test_top_updated_and_distribution(spark, any_dir):
    counts = _counts(_feed(any_dir))
    top = analytics.top_updated_customers(spark, any_dir).orderBy("rank").collect()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], -kv[0]))[:5]
    assert [(r.rank, r.cod_cliente, r.qtd_atualizacoes) for r in top] == [(i + 1, k, n) for i, (k, n) in enumerate(want)]
    dist = {r.qtd_atualizacoes: r.customers for r in analytics.update_count_distribution(spark, any_dir).collect()}
    assert dist == dict(Counter(counts.values()))
    assert sum(q * c for q, c in dist.items()) == sum(counts.values())


def test_average_age_per_record(spark, any_dir):
    ages = _ages(_feed(any_dir))
    got = analytics.average_age(spark, any_dir).first().avg_age
    assert got == brute.round_half_up(sum(ages), len(ages))


def test_approximations_stay_within_their_bounds(spark, any_dir):
    rows = _feed(any_dir)
    ages = _ages(rows)
    n = len(ages)
    for r in analytics.approx_age_quantiles(spark, any_dir).collect():
        lo, hi = r.q * n - 0.01 * n, r.q * n + 0.01 * n
        ranks = [i + 1 for i, a in enumerate(ages) if a == r.age]
        assert any(lo <= k <= hi for k in ranks), r
    counts = _counts(rows)
    total = sum(counts.values())
    c5 = sorted(counts.values(), reverse=True)[4]
    est = analytics.approx_top_updated(spark, any_dir).orderBy("rank").collect()
    assert len({r.cod_cliente for r in est}) == 5
    for r in est:
        assert abs(r.est_count - counts[r.cod_cliente]) <= 0.001 * total
        assert counts[r.cod_cliente] >= c5 - 0.002 * total
    assert all(a.est_count >= b.est_count for a, b in zip(est, est[1:]))
    keys = {(brute.strip(r["cod_cliente"]) or "") for r in rows} - {""}
    got = approx_distinct_customers(spark, any_dir).first().distinct_estimate
    assert abs(got - len(keys)) <= 0.02 * len(keys)


def test_shared_phone_clusters_match_union_find(spark, any_dir):
    rows = _feed(any_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for r in rows:
        k = brute.typed_int(r["cod_cliente"])
        phone = brute.strip(r["telefone_cliente"]) or ""
        if k is not None and brute.PHONE.fullmatch(phone):
            by_phone.setdefault(phone, set()).add(k)
    for keys in by_phone.values():
        keys = sorted(keys)
        for k in keys[1:]:
            parent[find(k)] = find(keys[0])
    comps = {}
    for k in parent:
        comps.setdefault(find(k), set()).add(k)
    want = {k: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for k in c}
    got = {r.cod_cliente: (r.cluster_id, r.cluster_size) for r in analytics.shared_phone_clusters(spark, any_dir).collect()}
    assert got == want


def test_stale_updates(spark, small_dir):
    rows = _feed(small_dir)
    silver = pd.read_parquet(f"{small_dir}/silver_customer.parquet").dropna(subset=["cod_cliente", "dt_atualizacao"])
    current = silver.groupby("cod_cliente")["dt_atualizacao"].max().to_dict()
    want = sorted(
        (r["source_file"], r["line_no"])
        for r in rows
        if (k := brute.typed_int(r["cod_cliente"])) is not None
        and (d := brute.typed_date(r["dt_atualizacao"])) is not None
        and k in current
        and d < pd.Timestamp(current[k]).date()
    )
    got = sorted((r.source_file, r.line_no) for r in analytics.stale_feed_updates(spark, small_dir).collect())
    assert got == want


def test_gold_tables_replace_their_partition(spark, small_dir):
    from custlake.sources.catalog import Lake

    lake = Lake(spark)
    first = analytics.gold_update_counts(spark, small_dir, lake).count()
    second = analytics.gold_update_counts(spark, small_dir, lake).count()
    assert first == second == len(_counts(_feed(small_dir)))
    age = analytics.gold_average_age(spark, small_dir, lake).collect()
    assert len(age) == 1 and age[0].avg_age == analytics.average_age(spark, small_dir).first().avg_age


def test_feed_history_versions_are_contiguous(spark, small_dir):
    history = analytics.feed_history_scd2(spark, small_dir).toPandas()
    for _, g in history.groupby("cod_cliente"):
        assert g["is_current"].sum() == 1
        assert (g["is_current"] == g["valid_to"].isna()).all()
        starts = set(g["valid_from"])
        assert all(v in starts for v in g["valid_to"].dropna())
        assert (g["valid_to"].dropna().values > g.loc[g["valid_to"].notna(), "valid_from"].values).all()


def test_components_follow_long_chains(spark):
    from custlake.operators.graph import connected_components

    # A chain of 120 keys linked pairwise through values, plus a separate pair.
    edges = [(i, f"v{i}") for i in range(120)] + [(i + 1, f"v{i}") for i in range(119)] + [(1000, "x"), (1001, "x")]
    df = spark.createDataFrame(edges, "k long, v string")
    got = {r.k: r.component for r in connected_components(df, "k", "v").collect()}
    assert got == {**{i: 0 for i in range(120)}, 1000: 1000, 1001: 1000}


def test_components_of_a_chain_whose_smallest_key_is_far(spark):
    from custlake.operators.graph import connected_components

    order = [*range(1, 301), 0]
    edges = [(k, f"v{i}") for i in range(300) for k in order[i : i + 2]]
    got = connected_components(spark.createDataFrame(edges, "k long, v string"), "k", "v").collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


def test_top_updated_returns_five_rows_for_evenly_spread_keys(spark):
    from custlake.operators.analytics import approx_top_updated

    feed = spark.range(40_000).selectExpr("CAST(id % 10000 AS STRING) AS cod_cliente")
    top = approx_top_updated(feed, 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and len({r.cod_cliente for r in top}) == 5
    assert all(0 <= r.est_count <= 4 for r in top)
