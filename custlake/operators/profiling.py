"""Profiles of landed text and of the Silver table.

All profiles are single aggregates (or a short chain of them) whose partial
aggregation runs in the scan tasks; their results are small per group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.customer import PHONE_PATTERN, as_date
from custlake.functions.text import strip_ws
from custlake.operators.cleanse import typed_value

# Typed columns whose conversion can silently turn text into NULL.
TYPED_COLUMNS = ["cod_cliente", "num_casa_cliente", "dt_nascimento_cliente", "dt_atualizacao", "vl_renda"]


def typed_cast_failures(feed: DataFrame) -> DataFrame:
    """Per typed column: non-blank texts and those the typed load turns into NULL."""
    aggs = []
    for name in TYPED_COLUMNS:
        text = F.col(name)
        non_blank = text.isNotNull() & (text != "")
        aggs.append(F.count_if(non_blank).alias(f"nb_{name}"))
        aggs.append(F.count_if(non_blank & typed_value(name).isNull()).alias(f"fail_{name}"))
    row = feed.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"nb_{name}").cast("long").alias("non_blank"),
                F.col(f"fail_{name}").cast("long").alias("failures"),
            )
            for name in TYPED_COLUMNS
        ]
    )
    return row.select(F.inline(entries))


def key_format_class(raw) -> F.Column:
    """Class of a landed key text, first match wins."""
    trimmed = strip_ws(raw)
    digits = raw.rlike(r"^[0-9]+\z")
    value = F.when(digits & (F.length(raw) <= 10), raw.try_cast("long"))
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit("blank"))
        .when(raw != trimmed, F.lit("padded"))
        .when(raw.rlike(r"^0[0-9]+\z"), F.lit("leading_zero"))
        .when(digits & F.coalesce(value.between(1, 2147483647), F.lit(False)), F.lit("digits"))
        .when(digits, F.lit("out_of_range"))
        .when(raw.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("decimal"))
        .otherwise(F.lit("other"))
    )


def key_format_anomalies(feed: DataFrame) -> DataFrame:
    """Rows and distinct raw texts per key-format class (NULL counts as one text)."""
    raw = F.col("cod_cliente")
    classed = feed.select(key_format_class(raw).alias("class"), raw.alias("raw"))
    # Group by (class, text) first: the hot key collapses map-side, and the
    # second aggregate sees one row per distinct text.
    per_text = classed.groupBy("class", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("class").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_values")
    )


def invalid_phone_shapes(feed: DataFrame) -> DataFrame:
    """Failing non-empty phones grouped by shape (ASCII digits masked as N)."""
    phone = strip_ws(F.col("telefone_cliente"))
    failing = feed.select(phone.alias("phone")).filter(
        (F.col("phone") != "") & ~F.col("phone").rlike(PHONE_PATTERN)
    )
    return failing.groupBy(F.regexp_replace("phone", "[0-9]", "N").alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("phone").alias("example")
    )


def silver_partition_profile(silver: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per Silver partition: rows and counts of NULL or out-of-rule values."""
    day = as_date(as_of)
    name = strip_ws(F.col("nm_cliente"))
    income = F.col("vl_renda")
    return silver.groupBy("anomesdia").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cod_cliente").isNull()).cast("long").alias("null_key"),
        F.count_if(name.isNull() | (name == "")).cast("long").alias("null_name"),
        F.count_if(F.col("num_telefone_cliente").isNull()).cast("long").alias("null_phone"),
        F.count_if(F.col("dt_nascimento_cliente").isNull()).cast("long").alias("null_birth"),
        F.count_if(F.col("dt_nascimento_cliente") > F.lit(day)).cast("long").alias("future_birth"),
        F.count_if(F.col("dt_atualizacao").isNull()).cast("long").alias("null_update"),
        F.count_if(~F.coalesce(F.col("tp_pessoa").isin("PF", "PJ"), F.lit(False))).cast("long").alias("bad_type"),
        F.count_if(income.isNull() | F.isnan(income) | (income < 0)).cast("long").alias("bad_income"),
    )


def silver_key_duplicates(silver: DataFrame) -> DataFrame:
    """Per Silver partition: grain check of one row per customer.

    Whole rows are grouped first (NULLs equal, NaN equal to NaN), then keys,
    then partitions; each level is much smaller than the one before.
    """
    columns = silver.columns
    whole = silver.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy("anomesdia", "cod_cliente").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    has_key = F.col("cod_cliente").isNotNull()
    return per_key.groupBy("anomesdia").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count_if(has_key).cast("long").alias("distinct_keys"),
        F.count_if(has_key & (F.col("_rows") >= 2)).cast("long").alias("duplicated_keys"),
        F.sum(F.col("_rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_rows"))), F.lit(0)).cast("long").alias("null_key_rows"),
    )
