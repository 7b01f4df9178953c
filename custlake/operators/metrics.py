"""Quality metrics over a flagged frame (see ``quality.quality_flags``).

``quality_counters`` is one aggregate over the flagged records: Spark runs it
as a partial aggregate in every scan task and a single tiny final merge, so
summary, completeness, rule counts and observations cost one pass however
large the input. The per-section functions reshape that one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import REQUIRED_FIELDS, RULES
from custlake.functions.text import strip_ws
from custlake.operators.quality import RULE_FLAGS


def counter_aggregates(flagged: DataFrame, has_source_phone: bool | None = None) -> list[F.Column]:
    """Aggregate expressions of every report counter over flagged records."""
    if has_source_phone is None:
        has_source_phone = "telefone_cliente" in flagged.columns
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("valid").alias("valid_rows"),
        F.count_if("strict_valid").alias("strict_valid_rows"),
        F.count_if(F.col("chk_partition") == "").alias("partition_missing_rows"),
    ]
    for field in REQUIRED_FIELDS:
        aggs.append(F.count_if(F.array_contains("missing_fields", field)).alias(f"missing_{field}"))
    for rule, flag in RULE_FLAGS.items():
        aggs.append(F.count_if(flag).alias(f"passed_{rule}"))
    if has_source_phone:
        filled = F.coalesce(strip_ws(F.col("telefone_cliente").cast("string")) != "", F.lit(False))
        aggs.append(F.count_if(filled).alias("source_phone_rows"))
    else:
        aggs.append(F.lit(0).cast("long").alias("source_phone_rows"))
    return aggs


def quality_counters(flagged: DataFrame, has_source_phone: bool | None = None) -> DataFrame:
    """One row with every counter of the quality report.

    ``has_source_phone`` says whether the input carried ``telefone_cliente``;
    by default it is read from the flagged frame's columns.
    """
    return flagged.agg(*counter_aggregates(flagged, has_source_phone))


def quality_summary(counters: DataFrame) -> DataFrame:
    """Records read, records passing every check, records with a failure."""
    return counters.select(
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        (F.col("total_rows") - F.col("valid_rows")).cast("long").alias("failed_rows"),
    )


def completeness(counters: DataFrame) -> DataFrame:
    """Missing count and share per required field, zeros included; 0% when empty."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field).alias("field"),
                F.col(f"missing_{field}").cast("long").alias("missing_rows"),
            )
            for i, field in enumerate(REQUIRED_FIELDS)
        ]
    )
    rows = counters.select("total_rows", F.inline(entries))
    pct = F.coalesce(
        F.try_divide(F.col("missing_rows") * F.lit(100.0), F.col("total_rows").cast("double")), F.lit(0.0)
    )
    return rows.select("position", "field", "missing_rows", pct.alias("missing_pct"))


def rule_counts(counters: DataFrame) -> DataFrame:
    """Passed and failed counts of the seven format checks; each pair sums to the total."""
    entries = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.col(f"passed_{rule}").cast("long").alias("passed"))
            for rule in RULES
        ]
    )
    rows = counters.select("total_rows", F.inline(entries))
    return rows.select("rule", "passed", (F.col("total_rows") - F.col("passed")).cast("long").alias("failed"))


def quality_observations(counters: DataFrame) -> DataFrame:
    """Three report flags: partition not inferable, source phone filled, all passed."""
    return counters.select(
        (F.col("partition_missing_rows") > 0).alias("partition_missing"),
        (F.col("source_phone_rows") > 0).alias("source_phone_present"),
        (F.col("valid_rows") == F.col("total_rows")).alias("all_passed"),
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Records per customer key compared as trimmed text (NULL is the empty key).

    A hash aggregate with map-side partial counts: a hot key leaves each
    task as a single row.
    """
    key = F.coalesce(strip_ws(F.col("cod_cliente").cast("string")), F.lit(""))
    return records.groupBy(key.alias("cod_cliente")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_key_detail(records: DataFrame) -> DataFrame:
    """Every trimmed-text key with two or more records, with its record count."""
    return key_counts(records).filter(F.col("rows") >= 2)


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Number of distinct keys seen in two or more records (not surplus rows)."""
    return key_counts(records).agg(F.count_if(F.col("rows") >= 2).cast("long").alias("duplicated_keys"))


def quality_by_file(flagged: DataFrame) -> DataFrame:
    """Per landed file: records read, records passing the verdict, and their share."""
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valid").cast("long").alias("valid_rows")
    )
    return per_file.withColumn("valid_pct", F.col("valid_rows") * F.lit(100.0) / F.col("rows"))


def _precedes(order: list[str], key: tuple) -> F.Column:
    """Lexicographic "row < key" over ``order`` with NULLs first."""
    cond = F.lit(False)
    for i in range(len(order) - 1, -1, -1):
        c, v = F.col(order[i]), key[i]
        if v is None:
            lt, eq = F.lit(False), c.isNull()
        else:
            lt, eq = c.isNull() | (c < F.lit(v)), F.coalesce(c == F.lit(v), F.lit(False))
        cond = lt | (eq & cond)
    return cond


def first_failures(flagged: DataFrame, order: list[str], limit: int = 10) -> tuple[list, T.StructType, list[tuple]]:
    """The first ``limit`` failing records in ``order`` (a top-k, no full sort).

    Returns the rows (order keys first), the schema of their checked values
    and the distinct order keys. At most ``limit`` rows reach the driver.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    # Failing records sort first on the verdict; sorting instead of filtering
    # keeps Catalyst from inlining every check into a pushed-down filter.
    picked = (
        flagged.select(
            F.col("valid").alias("_valid"),
            *[F.col(c).alias(k) for c, k in zip(order, keys)],
            "missing_fields",
            F.col("chk_phone").alias("phone"),
            F.col("chk_name").alias("name"),
            F.col("chk_type").alias("person_type"),
            F.col("chk_update").alias("dt_atualizacao"),
            F.col("chk_birth").alias("dt_nascimento_cliente"),
            F.col("chk_income").alias("vl_renda"),
            F.col("chk_partition").alias("anomesdia"),
        )
        .orderBy("_valid", *[F.asc_nulls_first(k) for k in keys])
        .limit(limit)
    )
    rows = [r for r in picked.collect() if not r["_valid"]]
    schema = T.StructType(
        [T.StructField("record_number", T.LongType())]
        + [f for f in picked.schema.fields if f.name not in keys and f.name != "_valid"]
    )
    distinct_keys: list[tuple] = []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in distinct_keys:
            distinct_keys.append(k)
    return rows, schema, distinct_keys


def preceding_counts(order: list[str], keys: list[tuple]) -> list[F.Column]:
    """One count per sample key: records strictly before it in ``order``."""
    return [F.count_if(_precedes(order, k)).alias(f"_before{i}") for i, k in enumerate(keys)]


def numbered_samples(rows, schema: T.StructType, keys: list[tuple], before: dict, order_width: int) -> list[tuple]:
    """Record numbers of the sampled rows; equal copies take consecutive numbers."""
    out = []
    seen: dict[tuple, int] = {}
    for r in rows:
        k = tuple(r[i + 1] for i in range(order_width))
        copy = seen.get(k, 0)
        seen[k] = copy + 1
        number = before[f"_before{keys.index(k)}"] + 1 + copy
        out.append((number, *[r[f.name] for f in schema.fields[1:]]))
    return out


def failure_samples(flagged: DataFrame, order: list[str], limit: int = 10) -> DataFrame:
    """The first ``limit`` failing records in file order, numbered in file order.

    ``order`` names the columns that give file order (for landed records,
    ``source_file`` and ``line_no``). The failing records come from a top-k
    (each task keeps its first ``limit`` rows, no full sort); only those
    ``limit`` order keys reach the driver. One more aggregate counts, for
    each of them, the records that precede it, which gives its record number.
    """
    spark = flagged.sparkSession
    rows, schema, keys = first_failures(flagged, order, limit)
    if not rows:
        return spark.createDataFrame([], schema)
    before = flagged.agg(*preceding_counts(order, keys)).first().asDict()
    return spark.createDataFrame(numbered_samples(rows, schema, keys, before, len(order)), schema)
