"""Comma-separated landed files.

``read_raw_csv`` reads every value as text by header name, with doubled
quotes and quoted line breaks handled, and numbers each record within its
file in file order. ``read_typed_csv`` applies the typed-load conversion to
that text, so the CSV path and the Parquet path convert alike.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.functions.customer import FEED_COLUMNS
from custlake.operators.cleanse import to_typed


def _csv_options(multi_line: bool) -> dict:
    return {
        "escape": '"',
        "multiLine": multi_line,
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


def widest_header(spark: SparkSession, root: str) -> int:
    """Number of fields that the widest header under ``root`` can have, from every file's first line.

    Commas inside quoted names count too, so the number can be too large, never too small.
    """
    lines = spark.read.text(root, **_FILES).select(
        F.col("_metadata.file_path").alias("_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_place"),
        F.regexp_count("value", F.lit(",")).alias("_commas"),
    )
    first = lines.groupBy("_path").agg(F.min_by("_commas", "_place").alias("_commas"))
    return (first.agg(F.max("_commas")).first()[0] or 0) + 1


def _local_part(path: str) -> str:
    parsed = urlparse(path)
    return (parsed.path if parsed.scheme else path).rstrip("/")


def read_raw_csv(
    spark: SparkSession,
    root: str,
    multi_line: bool = True,
    columns: list[str] | None = None,
    max_fields: int | None = None,
) -> DataFrame:
    """Read all CSV files under ``root`` as text, with file lineage.

    Every file's own header says where its columns are, so files may order
    them differently; a column that a file lacks is NULL there, and one that
    is not asked for is left out. ``columns`` defaults to those of a landed
    update file. Adds ``source_file`` (the file's path relative to ``root``)
    and ``line_no`` (the record's number within its file, from 1, in file
    order). A blank cell, quoted or not, reads as NULL. A path that does not
    exist raises an error. ``multi_line`` keeps quoted line breaks inside a
    value; it reads each file in one task, so very large single files should
    be split upstream.

    Records are read as wide as the widest header, which one light pass over
    the files finds. ``max_fields`` saves that pass; a wider header than it
    then raises an error when the rows are read.

    Headers and record numbers come from the scan position: rows of one file
    split are read in order, so a split's first position and its row count
    give every row's number once splits are ordered by their byte offset. Only
    one small row per split is shuffled for that, and broadcast to the records, so
    these stay where they are read. Spark's driver lists the same files anyway.
    """
    columns = columns or FEED_COLUMNS
    width = max_fields or widest_header(spark, root)
    fields = [f"_{i}" for i in range(width + 1)]  # the last one shows a header that is wider
    raw = spark.read.csv(
        root, schema=", ".join(f"`{f}` string" for f in fields), header=False, **_csv_options(multi_line), **_FILES
    )
    scanned = raw.select(
        F.array(*fields).alias("_values"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Other rows than headers pass without their values.
    names = F.when(F.arrays_overlap("_values", F.array(*[F.lit(c) for c in columns])), F.col("_values"))
    splits = (
        scanned.select("_path", "_block", "_pos", names.alias("_names"))
        .groupBy("_path", "_block")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"), F.min_by("_names", "_pos").alias("_names"))
    )
    in_file = Window.partitionBy("_path").orderBy("_block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.first("_names").over(in_file).alias("_header"),
    )
    relative = F.regexp_replace(F.url_decode("_path"), r"^.*?\Q" + _local_part(root) + r"/\E", "")

    too_wide = F.raise_error(F.concat(F.lit(f"a header has more than {width} fields: "), "_path"))
    header = F.when(F.get("_header", F.lit(width)).isNotNull(), too_wide).otherwise(F.col("_header"))

    def value(name: str):
        place = F.array_position(header, name).cast("int") - 1
        return F.nullif(F.get("_values", place), F.lit("")).alias(name)

    return (
        scanned.join(F.broadcast(offsets), ["_path", "_block"])
        .withColumn("line_no", (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
        .filter(F.col("line_no") > 0)
        .select(relative.alias("source_file"), "line_no", *[value(c) for c in columns])
    )


def read_typed_csv(spark: SparkSession, root: str, multi_line: bool = True) -> DataFrame:
    """Read landed CSV under the fixed typed schema; bad cells become NULL."""
    return to_typed(read_raw_csv(spark, root, multi_line), empty_as_null=True)
