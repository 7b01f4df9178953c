"""Write a table so that lookups by either of two columns skip most of its files.

Rows are numbered by the first column and cut into slices of equal size; each
slice is numbered by the second column and cut into as many files. A file then covers a small
range of both columns, all files are equally large, and readers pass over the others by
their statistics. Numbering splits values that very many rows share.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.operators.ordering import record_number

MIN_SLICES = 4
ROWS_PER_FILE = 1_000_000


def write_for_lookups(
    rows: DataFrame, path: str, first: str, second: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``rows`` to ``path`` for lookups by ``first`` and by ``second``; return the copy.

    There are at least 16 files, one to a folder, and as many more as ``rows_per_file`` asks for.
    """
    total = rows.count()
    slices = max(MIN_SLICES, ceil(sqrt(total / rows_per_file)))
    sliced = record_number(rows, [first], "_number").withColumn(
        "_slice", F.floor((F.col("_number") - 1) * slices / F.lit(max(total, 1)))
    )
    ordered = record_number(sliced.drop("_number"), ["_slice", second], "_number")
    place = F.floor((F.col("_number") - 1) * slices * slices / F.lit(max(total, 1))).cast("int")
    cells = ordered.select(*rows.columns, place.alias("file_no"))
    cells.repartition(slices * slices, "file_no").write.partitionBy("file_no").parquet(path)
    return rows.sparkSession.read.schema(cells.schema).parquet(path).select(*rows.columns)


def file_ranges(copy: DataFrame, **columns: str) -> DataFrame:
    """Rows of every file of a copy, and min_ and max_ of the columns given by name, NULLs left out."""
    ranges = [
        f(column).alias(f"{kind}_{name}") for name, column in columns.items() for kind, f in (("min", F.min), ("max", F.max))
    ]
    files = copy.groupBy(F.col("_metadata.file_path").alias("_path")).agg(F.count(F.lit(1)).alias("file_rows"), *ranges)
    return files.select(F.regexp_extract("_path", "[^/]+/[^/]+$", 0).alias("file"), *files.columns[1:])
