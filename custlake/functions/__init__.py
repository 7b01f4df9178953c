"""Column-expression builders: trimming, strict parsing, customer rules."""

from custlake.functions.customer import (
    FEED_COLUMNS,
    LAKE_COLUMNS,
    LINEAGE_COLUMNS,
    PARTITION_COLUMN,
    PERSON_TYPES,
    PHONE_PATTERN,
    REQUIRED_FIELDS,
    RULES,
    TYPED_SCHEMA,
    checked_phone,
    completed_years,
    exact_mean,
    partition_value,
)
from custlake.functions.parse import iso_date, quality_number, to_date, to_double, to_int32, yyyymmdd
from custlake.functions.text import WHITESPACE, is_blank, strip_ws

__all__ = [
    "FEED_COLUMNS",
    "LAKE_COLUMNS",
    "LINEAGE_COLUMNS",
    "PARTITION_COLUMN",
    "PERSON_TYPES",
    "PHONE_PATTERN",
    "REQUIRED_FIELDS",
    "RULES",
    "TYPED_SCHEMA",
    "WHITESPACE",
    "checked_phone",
    "completed_years",
    "exact_mean",
    "is_blank",
    "iso_date",
    "partition_value",
    "quality_number",
    "strip_ws",
    "to_date",
    "to_double",
    "to_int32",
    "yyyymmdd",
]
