"""Rules between columns, against plain grouping of every candidate."""

from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd

from custlake.functions.customer import FEED_COLUMNS
from custlake.functions.text import WHITESPACE
from custlake.operators import column_rules as operator
from custlake.operators.column_rules import column_rules


def _plain(rows, columns):
    """(records, breaking) of every rule among one and two determining columns."""
    found = {}
    for determining in [*combinations(columns, 1), *combinations(columns, 2)]:
        for determined in columns:
            if determined in determining or any(((a,), determined) in found for a in determining):
                continue
            groups = defaultdict(Counter)
            for r in rows:
                key = tuple(r[c] for c in determining)
                if all(key) and r[determined]:
                    groups[key][r[determined]] += 1
            groups = [g for g in groups.values() if g.total() > 1]
            n, breaking = sum(g.total() for g in groups), sum(g.total() - max(g.values()) for g in groups)
            if n and 100 * breaking <= 5 * n:
                found[determining, determined] = n, breaking
    return found


def test_rules_match_plain_grouping(spark, any_dir):
    feed = spark.read.parquet(f"{any_dir}/customer_feed.parquet")
    identity = ["source_file", "line_no"]
    table, breaking = column_rules(feed, FEED_COLUMNS, identity)
    rows = pd.read_parquet(f"{any_dir}/customer_feed.parquet").drop_duplicates(identity)[FEED_COLUMNS].to_dict("records")
    rows = [{c: (v or "").strip(WHITESPACE).upper() for c, v in r.items()} for r in rows]
    want = _plain(rows, FEED_COLUMNS)
    got = {(tuple(r.determining.split(",")), r.determined): (r.records, r.breaking) for r in table.collect()}
    assert got == want and got
    counted = Counter((tuple(r.determining.split(",")), r.determined) for r in breaking.collect())
    assert counted == {rule: n for rule, (_, n) in want.items() if n}


def test_breaking_records_are_named(spark):
    rows = [(i, f"({i % 4})", f"city {i % 4}") for i in range(40)] + [(40, " (1)", "CITY 1 "), (41, "(1)", "elsewhere"), (42, "(1)", " ")]
    df = spark.createDataFrame([*rows, rows[-1]], "id long, code string, city string")
    table, breaking = column_rules(df, ["code", "city"], ["id"])
    assert sorted(map(tuple, table.collect())) == [("city", "code", 41, 0), ("code", "city", 42, 1)]
    assert [tuple(r) for r in breaking.collect()] == [("code", "city", 41)]
    table, breaking = column_rules(df.limit(0), ["code", "city"], ["id"])
    assert table.count() == breaking.count() == 0


def test_records_move_once_per_column(spark, monkeypatch):
    """Groups of any size are counted in full, without a row per record and combination of columns."""
    monkeypatch.setattr(operator, "TASK_RECORDS", 50)
    columns = ["code", "city", "state", "number"]
    rows = [(i, str(i % 90), "big" if i % 3 else f"city {i % 90}", "A" if i % 50 else "B", str(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, code string, city string, state string, number string")
    grouped = []
    monkeypatch.setattr(operator, "_grouped", lambda values, rules, f=operator._grouped: grouped.append(len(rules)) or f(values, rules))
    table, breaking = column_rules(df, columns, ["id"])
    want = _plain([dict(zip(columns, map(str.upper, r[1:]), strict=True)) for r in rows], columns)
    assert {(tuple(r.determining.split(",")), r.determined): (r.records, r.breaking) for r in table.collect()} == want
    counted = Counter((tuple(r.determining.split(",")), r.determined) for r in breaking.collect())
    assert counted == {rule: n for rule, (_, n) in want.items() if n} and counted
    assert max(grouped) < 6  # of 24 candidates, only those that common values may follow
