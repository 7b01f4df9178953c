"""Drift between Silver runs, copies kept in step, and copies laid out for lookups."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlake.functions.customer import LAKE_COLUMNS
from custlake.operators import layout
from custlake.operators.replication import sync
from custlake.plans.etl import create_silver
from custlake.sources.catalog import Lake


def _rows(df):
    return Counter(map(repr, df.select(*LAKE_COLUMNS).collect()))


def _age(born):
    return 2026 - born.year - ((7, 12) < (born.month, born.day))


def test_sync_moves_what_differs_and_nothing_more(spark, any_dir):
    source = spark.read.parquet(f"{any_dir}/silver_customer.parquet").select(*LAKE_COLUMNS)
    runs = sorted(r[0] for r in source.select("anomesdia").distinct().collect())
    lake = Lake(spark)
    create_silver(lake)
    day = F.col("anomesdia")
    # A made-up copy: one run is missing, one is unknown to the source, one lost its phones, two columns are swapped in another.
    swapped = source.filter(day == runs[2]).withColumns({"nm_pais_cliente": F.col("nm_rua_cliente"), "nm_rua_cliente": F.col("nm_pais_cliente")})
    old = source.filter(day == runs[0]).withColumn("num_telefone_cliente", F.lit(None).cast("string"))
    extra = source.filter(day == runs[1]).withColumn("anomesdia", F.lit("20200101"))
    for part in (source.filter(~day.isin(runs[0], runs[2], runs[-1])), swapped, old, extra, source.filter(day == runs[3]).limit(2)):
        lake.append("silver", part)
    replica = lake.read("silver")

    def files():
        return {r[0]: r[1] for r in lake.read("silver").groupBy("anomesdia").agg(F.sort_array(F.collect_set("_metadata.file_path"))).collect()}

    ours, theirs, before = _rows(source), _rows(replica), files()
    want = Counter()
    for sign, more in (("rows_added", ours - theirs), ("rows_removed", theirs - ours)):
        for row, n in more.items():
            want[row[-10:-2], sign] += n
    got = sync(lake, "silver", source).collect()
    assert {(r.anomesdia, s): r[s] for r in got for s in ("rows_added", "rows_removed") if r[s]} == dict(want)
    assert _rows(lake.read("silver")) == ours
    after = files()
    assert all(after[d] == before[d] for d in before if d not in {r.anomesdia for r in got})
    assert sync(lake, "silver", source).count() == 0


def test_the_laid_out_copy_holds_the_same_rows(spark, tmp_path, small_dir):
    silver = spark.read.parquet(f"{small_dir}/silver_customer.parquet").select(*LAKE_COLUMNS)
    copy = layout.write_for_lookups(silver, str(tmp_path / "copy"), "nm_cidade_cliente", "dt_atualizacao", rows_per_file=5)
    assert _rows(copy) == _rows(silver)
