"""Streaming jobs over captured change events.

Events arrive as Parquet files, in any order. Redelivered copies share their
``change_id``, and every sink recognises the events that it already holds by
it, so neither a copy nor a replayed micro-batch doubles an event. There is no
watermark: an event counts however late it is captured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from custlake.functions.customer import PARTITION_COLUMN
from custlake.functions.parse import yyyymmdd
from custlake.operators.changelog import CHANGE_FIELDS, IMAGE_FIELDS, value_returns
from custlake.operators.merge import BUCKET_COLUMN, BUCKETS_PROPERTY, create_bucketed, key_bucket, merge_latest, merge_rows
from custlake.sources.catalog import Lake, fresh_dir, staged
from custlake.streaming.feed import touched_partitions

IMAGE_SCHEMA = T.StructType(
    [
        T.StructField("nm_cliente", T.StringType()),
        T.StructField("nm_pais_cliente", T.StringType()),
        T.StructField("nm_cidade_cliente", T.StringType()),
        T.StructField("nm_rua_cliente", T.StringType()),
        T.StructField("num_casa_cliente", T.IntegerType()),
        T.StructField("telefone_cliente", T.StringType()),
        T.StructField("dt_nascimento_cliente", T.DateType()),
        T.StructField("dt_atualizacao", T.TimestampNTZType()),
        T.StructField("tp_pessoa", T.StringType()),
        T.StructField("vl_renda", T.DecimalType(12, 2)),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("cod_cliente", T.LongType()),
        T.StructField("commit_ts", T.TimestampNTZType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("before", IMAGE_SCHEMA),
        T.StructField("after", IMAGE_SCHEMA),
    ]
)
BRONZE_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields[:5] + list(IMAGE_SCHEMA.fields) + [T.StructField(PARTITION_COLUMN, T.StringType())]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("cod_cliente", T.LongType())]
    + list(IMAGE_SCHEMA.fields)
    + [
        T.StructField("last_change_id", T.LongType()),
        T.StructField("commit_ts", T.TimestampNTZType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)
VALUES_SCHEMA = T.StructType(
    [EVENT_SCHEMA[c] for c in ("change_id", "cod_cliente", "commit_ts")] + [IMAGE_SCHEMA[f] for f in CHANGE_FIELDS]
)
RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("cod_cliente", T.LongType()),
        T.StructField("lost_at", T.TimestampNTZType()),
        T.StructField("returned_at", T.TimestampNTZType()),
    ]
)
DAILY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("op", T.StringType()), T.StructField("events", T.LongType())]
)


def read_events(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def flatten(events: DataFrame) -> DataFrame:
    """Event header, the after image's fields and the commit-day partition."""
    return events.select(
        "change_id",
        "op",
        "cod_cliente",
        "commit_ts",
        "captured_at",
        *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS],
        yyyymmdd(F.to_date("commit_ts")).alias(PARTITION_COLUMN),
    )


def _run(frame: DataFrame, write, checkpoint: str) -> StreamingQuery:
    return (
        frame.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def append_changes(lake: Lake, table: str, batch: DataFrame) -> list[str]:
    """Append the events that ``table`` lacks; return the commit days of the batch."""
    batch = batch.dropDuplicates(["change_id"]).persist()
    days = touched_partitions(batch)
    present = lake.read(table).filter(F.col(PARTITION_COLUMN).isin(days)).select(PARTITION_COLUMN, "change_id")
    lake.append(table, batch.join(present, [PARTITION_COLUMN, "change_id"], "left_anti"))
    batch.unpersist()
    return days


def start_bronze_changes(
    spark: SparkSession, landing_dir: str, lake: Lake, checkpoint: str, table: str = "bronze_changes",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each distinct event once to the Bronze change table (partition: commit day)."""
    events = flatten(read_events(spark, landing_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(lake, table, batch)

    return _run(events, write, checkpoint)


def create_state_table(lake: Lake, table: str = "customer_current", buckets: int | None = None) -> str:
    """The current-state table of the change stream, bucketed by key."""
    return create_bucketed(lake, table, STATE_SCHEMA, buckets)


def start_current_state(
    spark: SparkSession, landing_dir: str, lake: Lake, checkpoint: str, table: str = "customer_current",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep a current customer table: upsert by greatest change_id, deletes as tombstones.

    A delete is kept as a tombstone row (``is_deleted``) so that an older
    event arriving later can never resurrect the customer; readers filter
    tombstones out. Each micro-batch rewrites only the key buckets it touches.
    """
    events = read_events(spark, landing_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "cod_cliente",
            *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS],
            F.col("change_id").alias("last_change_id"),
            "commit_ts",
            (F.col("op") == "d").alias("is_deleted"),
        )
        merge_latest(lake, table, rows, "cod_cliente", [F.desc("last_change_id")])

    return _run(events, write, checkpoint)


def current_state(lake: Lake, table: str = "customer_current") -> DataFrame:
    """Live customers of the current-state table (tombstones removed)."""
    return lake.read(table).filter(~F.col("is_deleted")).drop("is_deleted", BUCKET_COLUMN)


def start_daily_counts(
    spark: SparkSession, landing_dir: str, lake: Lake, checkpoint: str, table: str = "changes_daily",
    files_per_batch: int | None = None, events_table: str = "daily_changes",
) -> StreamingQuery:
    """Distinct events per commit day and operation, updated as late events arrive.

    Events are kept in ``events_table``, partitioned by commit day. Every
    micro-batch recounts the days it touches from there, so an event counts
    once, whenever and however often it is delivered.
    """
    lake.create(events_table, BRONZE_EVENT_SCHEMA, [PARTITION_COLUMN])
    lake.create(table, DAILY_COUNTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = append_changes(lake, events_table, batch)
        recounted = (
            lake.read(events_table)
            .filter(F.col(PARTITION_COLUMN).isin(days))
            .groupBy(F.to_date("commit_ts").alias("day"), "op")
            .agg(F.count(F.lit(1)).alias("events"))
        )
        others = lake.read(table).filter(~yyyymmdd("day").isin(days))
        staging = fresh_dir(lake.spark, f"{table}-staging")
        recounted.unionByName(others).write.parquet(staging)
        lake.overwrite(table, lake.spark.read.parquet(staging))

    return _run(flatten(read_events(spark, landing_dir, files_per_batch)), write, checkpoint)


def create_return_tables(lake: Lake, table: str = "value_returns", buckets: int | None = None) -> None:
    """The table of returned values, and that of the field values seen so far, bucketed alike by customer."""
    create_bucketed(lake, f"{table}_seen", VALUES_SCHEMA, buckets)
    create_bucketed(lake, table, RETURNS_SCHEMA, buckets)


def start_value_returns(
    spark: SparkSession, landing_dir: str, lake: Lake, checkpoint: str, table: str = "value_returns",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """List customer fields that return to a value they lost within a week.

    Every micro-batch adds its events to those seen and lists the returns of
    the key buckets it touches anew. An event that arrives late can so add a
    return, or show that a listed one was none, and a batch that runs again changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        values = batch.filter("after IS NOT NULL").select(
            "change_id", "cod_cliente", "commit_ts", *[F.col(f"after.{f}").alias(f) for f in CHANGE_FIELDS]
        )
        touched = merge_rows(lake, f"{table}_seen", values, "cod_cliente", lambda rows: rows.dropDuplicates(["change_id"]))
        seen = lake.read(f"{table}_seen")
        buckets = int(lake.property(table, BUCKETS_PROPERTY))
        found = value_returns(seen.filter(F.col(BUCKET_COLUMN).isin(touched)).drop(BUCKET_COLUMN))
        found = staged(found.withColumn(BUCKET_COLUMN, key_bucket("cod_cliente", buckets)), f"{table}-staging")
        lake.replace_listed(table, found.repartition(BUCKET_COLUMN), BUCKET_COLUMN, touched)

    return _run(read_events(spark, landing_dir, files_per_batch), write, checkpoint)
