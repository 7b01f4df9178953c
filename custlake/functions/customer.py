"""Column definitions and value rules of the customer registration data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.text import col_of

# Columns of a landed update file, in file order.
FEED_COLUMNS = [
    "cod_cliente",
    "nm_cliente",
    "nm_pais_cliente",
    "nm_cidade_cliente",
    "nm_rua_cliente",
    "num_casa_cliente",
    "telefone_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
]

# Typed schema of the update file, in file order.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("cod_cliente", T.IntegerType()),
        T.StructField("nm_cliente", T.StringType()),
        T.StructField("nm_pais_cliente", T.StringType()),
        T.StructField("nm_cidade_cliente", T.StringType()),
        T.StructField("nm_rua_cliente", T.StringType()),
        T.StructField("num_casa_cliente", T.IntegerType()),
        T.StructField("telefone_cliente", T.StringType()),
        T.StructField("dt_nascimento_cliente", T.DateType()),
        T.StructField("dt_atualizacao", T.DateType()),
        T.StructField("tp_pessoa", T.StringType()),
        T.StructField("vl_renda", T.DoubleType()),
    ]
)

# Bronze and Silver layout: the phone is renamed and the partition comes last.
LAKE_COLUMNS = [
    "cod_cliente",
    "nm_cliente",
    "nm_pais_cliente",
    "nm_cidade_cliente",
    "nm_rua_cliente",
    "num_casa_cliente",
    "num_telefone_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
    "anomesdia",
]

# Lineage columns that identify a landed record.
LINEAGE_COLUMNS = ["source_file", "line_no", "landed_at"]

PARTITION_COLUMN = "anomesdia"

# Required fields of the quality check, in report order.
REQUIRED_FIELDS = [
    "cod_cliente",
    "nm_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
    "num_telefone_cliente",
    "anomesdia",
]

# The seven format checks of the quality report, in report order.
RULES = [
    "phone_format",
    "uppercase_name",
    "person_type",
    "update_date",
    "birth_date",
    "income",
    "partition_format",
]

# A good phone: (NN)NNNNN-NNNN with ASCII digits and nothing around it.
PHONE_PATTERN = r"^\([0-9]{2}\)[0-9]{5}-[0-9]{4}\z"
# A partition value: exactly eight ASCII digits.
PARTITION_PATTERN = r"^[0-9]{8}\z"
# Accepted person types: individual and company.
PERSON_TYPES = ["PF", "PJ"]


def partition_value(day: _dt.date | str) -> str:
    """The anomesdia text (yyyyMMdd) of a processing date."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def as_date(day: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def checked_phone(c: Column | str) -> Column:
    """The phone when it has the exact good shape, otherwise NULL."""
    c = col_of(c)
    return F.when(c.rlike(PHONE_PATTERN), c)


def completed_years(birth: Column | str, as_of: _dt.date | str) -> Column:
    """Age in completed years on ``as_of``.

    One year less than the year difference when the month and day of
    ``as_of`` come before the birth month and day, so a 29 February birth
    turns a year older on 1 March of common years.
    """
    b = col_of(birth)
    a = as_date(as_of)
    before_birthday = F.lit(a.month * 100 + a.day) < F.month(b) * 100 + F.dayofmonth(b)
    return (F.lit(a.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of non-negative integers rounded half up to ``scale`` decimals.

    Computed in integer arithmetic, floor((2 * 10^s * total + count) /
    (2 * count)) / 10^s, so no floating-point or double-rounding error enters
    the result. NULL when ``count`` is zero.
    """
    unit = 10**scale
    scaled = F.floor((total.cast("long") * (2 * unit) + count) / (count * 2))
    return F.when(count > 0, scaled / F.lit(float(unit)))
