import os
import shutil
import tempfile

from pyspark.sql import functions as F

from custlake.sources.catalog import Lake
from custlake.streaming import changes, feed


def _land(spark, df, group_col, landing, groups):
    """Write each group of rows as one Parquet file in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, g in enumerate(groups):
        staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        df.filter(F.col(group_col) == g).coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
        part = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"file-{i:04d}.parquet")
        shutil.copyfile(f"{staging}/out/{part}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_feed_stream_survives_restart_without_doubling(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    files = [r.source_file for r in records.select("source_file").distinct().orderBy("source_file").collect()]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark)
    lake.create("bronze", feed.BRONZE_STREAM_SCHEMA, ["anomesdia"])
    landing = f"{work}/landing"
    _land(spark, records, "source_file", landing, files[:2])
    feed.start_feed_ingest(spark, landing, lake, f"{work}/ck", "bronze", 1).awaitTermination()
    _land(spark, records, "source_file", landing, files)
    feed.start_feed_ingest(spark, landing, lake, f"{work}/ck", "bronze", 1).awaitTermination()
    feed.start_feed_ingest(spark, landing, lake, f"{work}/ck", "bronze", 1).awaitTermination()
    bronze = lake.read("bronze")
    assert bronze.count() == records.count()
    # A replayed batch (same files again under a new checkpoint) adds nothing.
    feed.start_feed_ingest(spark, landing, lake, f"{work}/ck2", "bronze", 2).awaitTermination()
    assert lake.read("bronze").count() == records.count()


def test_change_streams_drop_redeliveries_and_keep_latest(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/customer_changelog.parquet").withColumn(
        "_week", F.date_format(F.date_trunc("week", "captured_at"), "yyyyMMdd")
    )
    weeks = [r._week for r in events.select("_week").distinct().orderBy("_week").collect()]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    _land(spark, events, "_week", landing, weeks)
    lake = Lake(spark)
    lake.create("bronze_changes", changes.BRONZE_EVENT_SCHEMA, ["anomesdia"])
    changes.start_bronze_changes(spark, landing, lake, f"{work}/ck1", "bronze_changes", 3).awaitTermination()
    distinct = events.select("change_id").distinct().count()
    assert lake.read("bronze_changes").count() == distinct
    changes.create_state_table(lake, "customer_current", buckets=8)
    changes.start_current_state(spark, landing, lake, f"{work}/ck2", "customer_current", 3).awaitTermination()
    latest = events.groupBy("cod_cliente").agg(F.max(F.struct("change_id", "op")).alias("l"))
    want = {r.cod_cliente: r.l.change_id for r in latest.collect() if r.l.op != "d"}
    got = {r.cod_cliente: r.last_change_id for r in changes.current_state(lake, "customer_current").collect()}
    assert got == want


def test_file_in_two_parts_is_loaded_whole(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    name = records.first().source_file
    parts = records.filter(F.col("source_file") == name).withColumn("_part", F.col("line_no") % 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark)
    lake.create("bronze", feed.BRONZE_STREAM_SCHEMA, ["anomesdia"])
    _land(spark, parts, "_part", f"{work}/landing", [0, 1])
    feed.start_feed_ingest(spark, f"{work}/landing", lake, f"{work}/ck", "bronze", 1).awaitTermination()
    assert lake.read("bronze").count() == parts.count()


def test_events_captured_long_before_the_newest_are_kept(spark):
    # Made-up events: the last file holds one captured hours before the others.
    fields = "change_id, 'u' AS op, change_id AS cod_cliente, commit_ts, captured_at, {0} AS before, {0} AS after"
    image = "CAST(NULL AS " + changes.IMAGE_SCHEMA.simpleString() + ")"
    events = spark.createDataFrame([(1, 0, "12"), (2, 0, "13"), (3, 1, "09"), (2, 1, "13")], "change_id long, _file int, hour string")
    stamp = "CAST(concat('2026-01-01 ', hour, ':00:00') AS TIMESTAMP_NTZ)"
    events = events.selectExpr("*", f"{stamp} AS commit_ts", f"{stamp} AS captured_at")
    events = events.selectExpr("_file", *[f.strip() for f in fields.format(image).split(", ")[:5]], f"{image} AS before", f"{image} AS after")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, events, "_file", f"{work}/landing", [0, 1])
    lake = Lake(spark)
    lake.create("bronze_changes", changes.BRONZE_EVENT_SCHEMA, ["anomesdia"])
    changes.start_bronze_changes(spark, f"{work}/landing", lake, f"{work}/c1", "bronze_changes", 1).awaitTermination()
    assert sorted(r.change_id for r in lake.read("bronze_changes").collect()) == [1, 2, 3]
    changes.create_state_table(lake, "customer_current", buckets=2)
    changes.start_current_state(spark, f"{work}/landing", lake, f"{work}/c2", "customer_current", 1).awaitTermination()
    assert changes.current_state(lake, "customer_current").count() == 3
    changes.start_daily_counts(spark, f"{work}/landing", lake, f"{work}/c3", "changes_daily", 1).awaitTermination()
    assert [r.events for r in lake.read("changes_daily").collect()] == [3]
