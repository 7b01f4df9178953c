"""Row-preserving transforms of landed customer records.

Each function is ``DataFrame -> DataFrame`` built from Spark expressions only,
so a chain of them collapses into one projection inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.customer import FEED_COLUMNS, PARTITION_COLUMN, checked_phone, partition_value
from custlake.functions.parse import iso_date, to_date, to_double, to_int32, yyyymmdd
from custlake.functions.text import is_blank, strip_ws

_INT_COLUMNS = {"cod_cliente", "num_casa_cliente"}
_DATE_COLUMNS = {"dt_nascimento_cliente", "dt_atualizacao"}
_DOUBLE_COLUMNS = {"vl_renda"}


def typed_value(name: str, c=None, empty_as_null: bool = False):
    """The typed-load conversion of one landed text column (no trimming)."""
    c = F.col(name) if c is None else c
    if name in _INT_COLUMNS:
        return to_int32(c)
    if name in _DATE_COLUMNS:
        return to_date(c)
    if name in _DOUBLE_COLUMNS:
        return to_double(c)
    return F.nullif(c, F.lit("")) if empty_as_null else c


def to_typed(df: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Convert the eleven landed text columns to the typed schema.

    Unparseable cells become NULL and every row is kept; other columns
    (lineage such as ``source_file``) pass through unchanged. Text columns
    stay as landed unless ``empty_as_null`` asks for the CSV-reader view in
    which an empty cell is NULL.
    """
    return df.withColumns(
        {name: typed_value(name, empty_as_null=empty_as_null) for name in FEED_COLUMNS if name in df.columns}
    )


def uppercase_name(df: DataFrame, column: str = "nm_cliente") -> DataFrame:
    """Upper-case the name with full Unicode rules; no trimming, NULL stays NULL."""
    return df.withColumn(column, F.upper(F.col(column)))


def rename_phone(df: DataFrame) -> DataFrame:
    """Rename the source phone column to the lake name; a no-op if absent."""
    return df.withColumnsRenamed({"telefone_cliente": "num_telefone_cliente"})


def stamp_partition(df: DataFrame, processing_date: _dt.date | str) -> DataFrame:
    """Add the processing date as the yyyyMMdd partition column, last."""
    return df.withColumn(PARTITION_COLUMN, F.lit(partition_value(processing_date)))


def null_invalid_phone(df: DataFrame, column: str = "num_telefone_cliente") -> DataFrame:
    """Keep a phone only when it has the exact good shape, else NULL.

    The value is neither trimmed nor reformatted and no row is dropped.
    """
    return df.withColumn(column, checked_phone(column))


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip Unicode whitespace from both ends of every text value."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: strip_ws(c) for c in columns})


def resolved_phone(df: DataFrame):
    """The phone to check, chosen by column: the lake column, else the source one.

    The choice is made from the schema, never per value, so a NULL lake phone
    stays empty even when the source phone is filled. Trimmed; NULL is ''.
    """
    if "num_telefone_cliente" in df.columns:
        c = F.col("num_telefone_cliente")
    elif "telefone_cliente" in df.columns:
        c = F.col("telefone_cliente")
    else:
        return F.lit("")
    return F.coalesce(strip_ws(c.cast("string")), F.lit(""))


def resolve_phone_column(df: DataFrame, output: str = "phone") -> DataFrame:
    return df.withColumn(output, resolved_phone(df))


def coerce_dates(df: DataFrame, columns=("dt_nascimento_cliente", "dt_atualizacao")) -> DataFrame:
    """Turn date text into dates under the ISO grammar; invalid becomes NULL."""
    return df.withColumns({c: iso_date(F.col(c).cast("string")) for c in columns})


def inferred_partition(df: DataFrame):
    """anomesdia to check: a non-blank given value, else the update date."""
    update = F.col("dt_atualizacao") if "dt_atualizacao" in df.columns else F.lit(None)
    from_update = yyyymmdd(iso_date(update.cast("string")))
    if PARTITION_COLUMN in df.columns:
        given = F.col(PARTITION_COLUMN).cast("string")
        return F.when(is_blank(given), from_update).otherwise(given)
    return from_update


def backfill_partition(df: DataFrame) -> DataFrame:
    """Fill a blank or absent anomesdia from the update date, keeping given values."""
    return df.withColumn(PARTITION_COLUMN, inferred_partition(df))
