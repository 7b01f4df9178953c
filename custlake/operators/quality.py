"""Record-level data-quality checks.

``quality_flags`` projects every check of a record once, as Boolean columns
that are never NULL (a missing value fails its check). All report metrics,
samples, the quarantine split and the streaming counts read this one flagged
frame, so each scan evaluates every rule exactly once and the metrics come
from a single aggregate.

The check accepts any DataFrame: typed values (dates, numbers) are read as
text, an input with the lake phone column is checked on it, and an absent
``anomesdia`` is inferred from the update date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.functions.customer import (
    PARTITION_PATTERN,
    PERSON_TYPES,
    PHONE_PATTERN,
    REQUIRED_FIELDS,
    RULES,
    as_date,
)
from custlake.functions.parse import iso_date, quality_number
from custlake.functions.text import names_where, strip_ws
from custlake.operators.cleanse import resolved_phone

# Flag column behind each of the seven format checks, in report order.
RULE_FLAGS = dict(
    zip(
        RULES,
        ["phone_ok", "name_ok", "type_ok", "update_ok", "birth_ok", "income_ok", "partition_ok"],
    )
)


def _text(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def phone_ok(phone: Column) -> Column:
    return F.coalesce(phone.rlike(PHONE_PATTERN), F.lit(False))


def name_ok(name: Column) -> Column:
    """Non-empty and equal to its full Unicode upper case ('123' passes)."""
    return F.coalesce((name != F.lit("")) & (name == F.upper(name)), F.lit(False))


def type_ok(person_type: Column) -> Column:
    return F.coalesce(person_type.isin(*PERSON_TYPES), F.lit(False))


def income_ok(value: Column) -> Column:
    """A parsed income that is at least zero and not NaN."""
    return F.coalesce((value >= F.lit(0.0)) & ~F.isnan(value), F.lit(False))


def partition_ok(partition: Column) -> Column:
    return F.coalesce(partition.rlike(PARTITION_PATTERN), F.lit(False))


def quality_flags(df: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Add the checked values, the missing-field list and every check flag.

    Added columns: ``chk_*`` (trimmed values as checked; ``chk_type`` is
    upper-cased, ``chk_partition`` is the given or inferred anomesdia or ''),
    ``missing_fields`` (blank required fields in report order), one flag per
    check, ``birth_parses``, ``valid`` (every check, with the birth date only
    required to parse) and ``strict_valid`` (also rejects future births).
    """
    run_day = as_date(as_of)
    staged = df.withColumns(
        {
            "chk_key": F.coalesce(strip_ws(_text(df, "cod_cliente")), F.lit("")),
            "chk_name": F.coalesce(strip_ws(_text(df, "nm_cliente")), F.lit("")),
            "chk_type": F.coalesce(F.upper(strip_ws(_text(df, "tp_pessoa"))), F.lit("")),
            "chk_update": F.coalesce(strip_ws(_text(df, "dt_atualizacao")), F.lit("")),
            "chk_birth": F.coalesce(strip_ws(_text(df, "dt_nascimento_cliente")), F.lit("")),
            "chk_income": F.coalesce(strip_ws(_text(df, "vl_renda")), F.lit("")),
            "chk_phone": resolved_phone(df),
            "_given_partition": F.coalesce(strip_ws(_text(df, "anomesdia")), F.lit("")),
        }
    )
    staged = staged.withColumns(
        {
            "_update_date": iso_date("chk_update", trim=False),
            "_birth_date": iso_date("chk_birth", trim=False),
            "_income_value": quality_number("chk_income", trim=False),
        }
    )
    # A given, non-blank anomesdia is kept; otherwise it is the update date.
    inferred = F.coalesce(F.date_format("_update_date", "yyyyMMdd"), F.lit(""))
    staged = staged.withColumn(
        "chk_partition",
        F.when(F.col("_given_partition") == "", inferred).otherwise(F.col("_given_partition")),
    )
    required_values = {
        "cod_cliente": "chk_key",
        "nm_cliente": "chk_name",
        "dt_nascimento_cliente": "chk_birth",
        "dt_atualizacao": "chk_update",
        "tp_pessoa": "chk_type",
        "vl_renda": "chk_income",
        "num_telefone_cliente": "chk_phone",
        "anomesdia": "chk_partition",
    }
    # Checked values are trimmed and never NULL, so blank means empty.
    missing = names_where([(F.col(required_values[f]) == "", f) for f in REQUIRED_FIELDS])
    flagged = staged.withColumns(
        {
            "missing_fields": missing,
            "phone_ok": phone_ok(F.col("chk_phone")),
            "name_ok": name_ok(F.col("chk_name")),
            "type_ok": type_ok(F.col("chk_type")),
            "update_ok": F.col("_update_date").isNotNull(),
            "birth_parses": F.col("_birth_date").isNotNull(),
            "birth_ok": F.coalesce(F.col("_birth_date") <= F.lit(run_day), F.lit(False)),
            "income_ok": income_ok(F.col("_income_value")),
            "partition_ok": partition_ok(F.col("chk_partition")),
        }
    )
    valid = (
        (F.size("missing_fields") == 0)
        & F.col("phone_ok")
        & F.col("name_ok")
        & F.col("type_ok")
        & F.col("update_ok")
        & F.col("birth_parses")
        & F.col("income_ok")
        & F.col("partition_ok")
    )
    return flagged.withColumn("valid", valid).withColumn(
        "strict_valid", F.col("valid") & F.col("birth_ok")
    ).drop("_update_date", "_birth_date", "_income_value", "_given_partition")


def failed_checks(flagged: DataFrame) -> Column:
    """Names of the failed checks of a flagged record, in report order.

    ``missing_fields`` comes first when any required field is blank; the birth
    date only fails here when it does not parse, as in the verdict.
    """
    reasons = [(F.size("missing_fields") > 0, "missing_fields")]
    for rule, flag in RULE_FLAGS.items():
        if rule == "birth_date":
            flag = "birth_parses"
        reasons.append((~F.col(flag), rule))
    return names_where(reasons)
