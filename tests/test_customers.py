"""Erasing customers from the whole Silver history."""

import datetime as dt

from pyspark.sql import functions as F

from custlake.functions.customer import LAKE_COLUMNS
from custlake.plans.customers import erase_customers
from custlake.plans.etl import SILVER_SCHEMA, create_silver
from custlake.sources.catalog import Lake


def test_erasing_touches_only_partitions_that_hold_the_customers(spark):
    def row(key, run):
        values = {"cod_cliente": key, "anomesdia": run, "dt_atualizacao": dt.date(2026, 1, 1)}
        return tuple(values.get(c) for c in LAKE_COLUMNS)

    lake = Lake(spark)
    create_silver(lake)
    # Customer 1 is alone in the third run.
    rows = [row(1, "20260101"), row(2, "20260101"), row(None, "20260101"), row(2, "20260102"), row(1, "20260103")]
    lake.append("silver", spark.createDataFrame(rows, SILVER_SCHEMA))

    def files():
        listed = F.sort_array(F.collect_set("_metadata.file_path"))
        return dict(lake.read("silver").groupBy("anomesdia").agg(listed).collect())

    before, erased = files(), spark.createDataFrame([(1,)], "cod_cliente int")
    erase_customers(lake, "silver", erased)
    kept = sorted((r.anomesdia, r.cod_cliente or 0) for r in lake.read("silver").collect())
    assert kept == [("20260101", 0), ("20260101", 2), ("20260102", 2)]
    after = files()
    assert after["20260102"] == before["20260102"] and after["20260101"] != before["20260101"]
    erase_customers(lake, "silver", erased)
    assert files() == after
