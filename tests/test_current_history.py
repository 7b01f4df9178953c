"""The history of current rows, and merges that touch only some key buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from custlake.functions.customer import LAKE_COLUMNS
from custlake.operators.current_history import create_history, merge_runs
from custlake.operators.merge import BUCKET_COLUMN, create_bucketed, merge_latest
from custlake.plans.etl import SILVER_SCHEMA
from custlake.sources.catalog import Lake


def _row(key, run, updated, city=None):
    values = {"cod_cliente": key, "anomesdia": run, "dt_atualizacao": updated, "nm_cidade_cliente": city}
    return tuple(values.get(c) for c in LAKE_COLUMNS)


def _replayed(rows):
    """Merge the runs one by one into a plain table of current rows."""
    current, history = {}, {}
    for run in sorted({r[-1] for r in rows}):
        offered = {}
        for r in (r for r in rows if r[-1] == run and r[0] is not None):
            rank = (r[8] or dt.date.min, r[3] or "")
            if r[0] not in offered or rank > offered[r[0]][0]:
                offered[r[0]] = rank, r
        for key, (_, row) in offered.items():
            held = current.get(key)
            if held and (held[8] or dt.date.min) > (row[8] or dt.date.min):
                continue
            if held:
                history[key, held[-1]] = (*held, run)
            current[key] = row
            history[key, run] = (*row, None)
    return sorted(history.values(), key=repr)


def test_runs_can_be_merged_in_any_order_and_again(spark):
    rng = random.Random(4)
    dates = [None, *(dt.date(2026, 1, d) for d in range(1, 9))]
    runs = [f"202602{d:02d}" for d in range(1, 8)]
    rows = [_row(rng.choice([None, *range(12)]), rng.choice(runs), rng.choice(dates), rng.choice("ab")) for _ in range(250)]
    lake = Lake(spark)
    create_history(lake, "history", SILVER_SCHEMA, buckets=4)
    late_first = [runs[4:], runs[2:4], runs[:2], runs[3:5]]
    for part in late_first:
        merge_runs(lake, "history", spark.createDataFrame([r for r in rows if r[-1] in part], SILVER_SCHEMA))
    got = lake.read("history").drop(BUCKET_COLUMN)
    assert got.columns == [*LAKE_COLUMNS, "replaced_in"]
    assert sorted(map(tuple, got.collect()), key=repr) == _replayed(rows)


def test_a_merge_reads_and_rewrites_only_touched_buckets(spark):
    lake = Lake(spark)
    create_bucketed(lake, "state", SILVER_SCHEMA, buckets=8)
    day = dt.date(2026, 1, 1)
    rows = [_row(k, "20260101", day) for k in range(100)]
    merge_latest(lake, "state", spark.createDataFrame(rows, SILVER_SCHEMA), "cod_cliente", [F.desc("dt_atualizacao")])

    def files():
        found = lake.read("state").select(BUCKET_COLUMN, F.col("_metadata.file_path")).distinct().collect()
        return {r[0]: r[1] for r in found}

    before = files()
    newer = spark.createDataFrame([_row(5, "20260102", dt.date(2026, 1, 2))], SILVER_SCHEMA)
    # Another bucket's file may be unreadable: the merge doesn't open it.
    merge_latest(lake, "state", newer, "cod_cliente", [F.desc("dt_atualizacao")])
    after = files()
    assert sum(before[b] != after[b] for b in before) == 1
    assert lake.read("state").count() == 100
    assert lake.read("state").filter("cod_cliente = 5").first().anomesdia == "20260102"
