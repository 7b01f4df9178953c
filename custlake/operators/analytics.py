"""Summary analytics over customer update records: update counts and ages.

Counts per key are hash aggregates with map-side partial aggregation, so a
hot key (one shared test account holds a large share of all updates) is
collapsed to one row per task before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.functions.customer import as_date, completed_years, exact_mean
from custlake.functions.parse import iso_date, to_int32
from custlake.functions.text import strip_ws


def update_counts(feed: DataFrame) -> DataFrame:
    """Update records per integer customer key; NULL keys are skipped.

    Every record counts, repeated records included. The key is the landed
    text converted without trimming (optional sign and ASCII digits within
    the 32-bit range).
    """
    keyed = feed.select(to_int32("cod_cliente").alias("cod_cliente")).filter(F.col("cod_cliente").isNotNull())
    return keyed.groupBy("cod_cliente").agg(F.count(F.lit(1)).alias("qtd_atualizacoes"))


def top_updated(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` keys with the most updates, ties to the larger key; ranked 1..k.

    ``limit`` after ``orderBy`` plans as a top-k (each task keeps k rows); the
    rank window only sees those k rows.
    """
    order = [F.desc("qtd_atualizacoes"), F.desc("cod_cliente")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cod_cliente",
        "qtd_atualizacoes",
    )


def update_count_distribution(counts: DataFrame) -> DataFrame:
    """How many customers have each number of update records."""
    return counts.groupBy("qtd_atualizacoes").agg(F.count(F.lit(1)).alias("customers"))


def record_ages(feed: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Age in completed years of every record whose birth date parses.

    The birth text is trimmed and read under the ISO grammar; dates after
    ``as_of`` are ignored like unparseable ones.
    """
    birth = iso_date(F.col("dt_nascimento_cliente").cast("string"))
    dated = feed.select(birth.alias("_birth"))
    return dated.filter(F.col("_birth") <= F.lit(as_date(as_of))).select(
        completed_years("_birth", as_of).alias("age")
    )


def average_of_ages(ages: DataFrame, name: str = "avg_age", count_name: str | None = None) -> DataFrame:
    """Mean age rounded half up to two decimals (NULL when no age counts)."""
    agg = ages.agg(F.sum("age").alias("_total"), F.count("age").alias("_n"))
    cols = [exact_mean(F.col("_total"), F.col("_n")).alias(name)]
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return agg.select(*cols)


def customer_ages(silver: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Ages of Silver customers whose typed birth date is not after ``as_of``."""
    return silver.filter(F.col("dt_nascimento_cliente") <= F.lit(as_date(as_of))).select(
        completed_years("dt_nascimento_cliente", as_of).alias("age")
    )


def approx_age_quantiles(
    ages: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate age quantiles with rank error about 1/accuracy of the rows.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries one summary per task instead of the ages.
    """
    qs = list(quantiles)
    summary = ages.agg(F.percentile_approx("age", qs, accuracy).alias("_ages"))
    return summary.select(F.posexplode("_ages").alias("_i", "age")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("age").cast("int").alias("age"),
    )


def approx_distinct_keys(feed: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed-text keys (blank ignored)."""
    key = strip_ws(F.col("cod_cliente").cast("string"))
    return feed.select(F.when(key != "", key).alias("_k")).agg(
        F.approx_count_distinct("_k", rsd=relative_sd).cast("double").alias("distinct_estimate")
    )


def _misra_gries(capacity: int, k: int):
    """Per-partition Misra-Gries summary over Arrow batches of keys.

    Exact counts of each batch are merged into at most ``capacity`` counters;
    when more survive, the (capacity+1)-th largest count is subtracted from
    all. Every key's count is underestimated by at most rows/(capacity+1).
    The ``k`` largest stay even where nothing is left of their counts.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["cod_cliente"].dropna().astype("int64").value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                largest = summary.nlargest(capacity + 1)
                left = summary[summary > largest.iloc[-1]]
                summary = (left if len(left) >= k else largest.iloc[:k]) - largest.iloc[-1]
        yield pd.DataFrame(
            {"cod_cliente": summary.index.astype("int32"), "est": summary.values.astype("int64")}
        )

    return summarise


def approx_top_updated(feed: DataFrame, k: int = 5, capacity: int = 2000) -> DataFrame:
    """Approximate top-``k`` keys by update count with bounded count error.

    Each task reduces its keys to a Misra-Gries summary of ``capacity``
    counters (bounded memory and shuffle, whatever the number of distinct
    keys); the summaries are summed by key. Estimates are at most
    rows/(capacity+1) below the exact counts.
    """
    keys = feed.select(to_int32("cod_cliente").alias("cod_cliente")).filter(F.col("cod_cliente").isNotNull())
    summaries = keys.mapInPandas(_misra_gries(capacity, k), "cod_cliente int, est long")
    merged = summaries.groupBy("cod_cliente").agg(F.sum("est").alias("est"))
    order = [F.desc("est"), F.desc("cod_cliente")]
    top = merged.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cod_cliente",
        F.col("est").cast("double").alias("est_count"),
    )
