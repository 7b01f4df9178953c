"""One best record per customer, column by column from the last valid value.

A customer's newest record often has a bad phone or a blank name where an
older one had a good value. Each column takes the value of the last record in which it is
valid. That is one partial aggregate over structs of (place in time, value), so
a customer with very many records leaves each task as one row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.customer import PERSON_TYPES, as_date, checked_phone
from custlake.functions.parse import iso_date, quality_number, to_int32
from custlake.functions.text import strip_ws
from custlake.operators.quality import income_ok


def golden_records(feed: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Merge all landed records of each customer key into one.

    Keys are those that convert to numbers. Records follow their update date
    (without one first), landing time, file and line. Valid are filled names and
    addresses, house numbers of digits, phones in the exact form, birth dates
    up to ``as_of``, known person types and incomes of at least zero.
    recovered is the number of columns taken from an earlier record than the last.
    """

    def filled(name: str):
        return F.nullif(strip_ws(name), F.lit(""))

    house, birth, person = strip_ws("num_casa_cliente"), iso_date("dt_nascimento_cliente"), F.upper(strip_ws("tp_pessoa"))
    income = quality_number("vl_renda")
    values = {
        "nm_cliente": F.upper(filled("nm_cliente")),
        "nm_pais_cliente": filled("nm_pais_cliente"),
        "nm_cidade_cliente": filled("nm_cidade_cliente"),
        "nm_rua_cliente": filled("nm_rua_cliente"),
        "num_casa_cliente": F.when(house.rlike("^[0-9]"), to_int32(house)),
        "num_telefone_cliente": checked_phone(strip_ws("telefone_cliente")),
        "dt_nascimento_cliente": F.when(birth <= F.lit(as_date(as_of)), birth),
        "tp_pessoa": F.when(person.isin(*PERSON_TYPES), person),
        "vl_renda": F.when(income_ok(income), income),
    }
    place = F.struct(iso_date("dt_atualizacao").alias("updated"), "landed_at", "source_file", "line_no")
    records = feed.select(
        to_int32("cod_cliente").alias("cod_cliente"), place.alias("place"), *[v.alias(c) for c, v in values.items()]
    ).filter("cod_cliente IS NOT NULL")
    last_valid = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("place", F.col(c).alias("value")))).alias(c) for c in values
    ]
    merged = records.groupBy("cod_cliente").agg(F.max("place").alias("_last"), *last_valid)
    earlier = [F.when(F.col(f"{c}.place") < F.col("_last"), 1).otherwise(0) for c in values]
    chosen = [F.col(f"{c}.value").alias(c) for c in values]
    return merged.select("cod_cliente", sum(earlier, F.lit(0)).alias("recovered"), *chosen)
