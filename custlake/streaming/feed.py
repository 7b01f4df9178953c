"""Streaming ingestion of landed update files.

Landed files arrive in a landing folder as Parquet with the feed's text
columns and lineage (``source_file``, ``line_no``, ``landed_at``). The file
source tracks which files a query has processed in its checkpoint, so a
restart resumes after the last committed micro-batch.

Sinks are exactly-once per landing file: each row keeps the path of the file
it came in, and a micro-batch that is replayed after a failure first drops
files whose rows are already in the table. A landed CSV file delivered in
several parts is loaded whole, whichever batches its parts come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from custlake.functions.customer import FEED_COLUMNS, PARTITION_COLUMN
from custlake.functions.parse import yyyymmdd
from custlake.operators.cleanse import rename_phone, to_typed, uppercase_name
from custlake.operators.quality import quality_flags
from custlake.plans.etl import BRONZE_SCHEMA
from custlake.sources.catalog import Lake

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


BRONZE_STREAM_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields[:-1] + [T.StructField("landing_path", T.StringType()), BRONZE_SCHEMA.fields[-1]]
)


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed records under the fixed feed schema, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("landing_path"))


def bronze_stream_rows(records: DataFrame) -> DataFrame:
    """Typed Bronze rows partitioned by landing day (yyyyMMdd of landed_at)."""
    return (
        records.transform(to_typed)
        .transform(uppercase_name)
        .transform(rename_phone)
        .withColumn(PARTITION_COLUMN, yyyymmdd(F.to_date("landed_at")))
    )


def touched_partitions(batch: DataFrame) -> list[str]:
    """Partition values of a micro-batch (a few days at most), for pruning."""
    return [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]


def append_new_files(lake: Lake, table: str, batch: DataFrame) -> None:
    """Append a micro-batch, skipping files already present in their partition.

    Existing files are looked up only in the partitions the batch touches
    (static partition pruning on the table), so a replayed batch costs a scan
    of those partitions' file names, not of the whole table.
    """
    batch = batch.persist()
    days = touched_partitions(batch)
    present = (
        lake.read(table)
        .filter(F.col(PARTITION_COLUMN).isin(days))
        .select(PARTITION_COLUMN, "landing_path")
        .distinct()
    )
    lake.append(table, batch.join(present, [PARTITION_COLUMN, "landing_path"], "left_anti"))
    batch.unpersist()


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    checkpoint: str,
    table: str = "bronze",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest every landed file not yet processed into the Bronze table, then stop."""
    rows = bronze_stream_rows(read_landing(spark, landing_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_files(lake, table, batch)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


DAILY_QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
    ]
)


def start_quality_daily(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    checkpoint: str,
    as_of,
    table: str = "quality_daily",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running record and valid-record counts per landing day.

    The aggregate state lives in the checkpoint's state store, so a restart
    continues the counts; every micro-batch replaces the small result table
    with the complete, updated counts.
    """
    flagged = quality_flags(read_landing(spark, landing_dir, files_per_batch), as_of)
    counts = flagged.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valid").alias("valid_rows")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.overwrite(table, batch)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
