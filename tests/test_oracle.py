"""Compare jobs with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from custlake.plans import  customers, etl

TABLES = ["customer_feed", "customer_changelog", "silver_customer", "load_log"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{sf_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def test_quarantine_matches_reference_sql(spark, any_dir):
    got = etl.quarantine_invalid_records(spark, any_dir)
    want = duck(any_dir).execute(etl.QUARANTINE_INVALID_RECORDS_SQL).fetchall()
    assert _rows([tuple(r) for r in got.collect()]) == _rows(want)


def test_customer_profile_matches_reference_sql(spark, any_dir):
    def by_group(rows):
        return {(r[0], r[1], r[5]): tuple(math.nan if v is None else v for v in r[2:5]) for r in rows}

    got = by_group(customers.gold_customer_profile(spark, any_dir).collect())
    want = by_group(duck(any_dir).execute(customers.GOLD_CUSTOMER_PROFILE_SQL).fetchall())
    assert got.keys() == want.keys()
    for group, values in want.items():
        # Means of floating-point values depend on the order of summation.
        assert got[group] == pytest.approx(values, rel=1e-12, nan_ok=True)
