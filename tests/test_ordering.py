import random

from pyspark.sql import functions as F

from custlake.operators.ordering import record_number
from custlake.operators.sequence import with_neighbours


def _rows(n=3000, hot_share=0.4, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rng.random() < hot_share else rng.randint(1, 60)
        rows.append((key, rng.randint(0, 10**6), f"v{i}"))
    return rows


def test_record_number_is_file_order_for_any_partitioning(spark):
    rows = [(f"f{rng % 5}", line) for rng, line in ((i * 7919 % 13, i % 97) for i in range(2000))]
    rows += rows[:50]  # repeated records
    want = sorted(rows)
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(parts)
        got = record_number(df, ["source_file", "line_no"], partitions=parts + 2).orderBy("record_number").collect()
        assert [r.record_number for r in got] == list(range(1, len(rows) + 1))
        assert [(r.source_file, r.line_no) for r in got] == want


def test_neighbours_match_a_sorted_scan_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = with_neighbours(df, "k", ["t", "v"], ["v"], partitions=6).collect()
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append(v)
    want = {}
    for k, vs in by_key.items():
        for i, v in enumerate(vs):
            want[v] = (vs[i - 1] if i else None, vs[i + 1] if i + 1 < len(vs) else None)
    assert {r.v: (r.prev_v, r.next_v) for r in got} == want


def test_hot_key_spreads_over_several_range_partitions(spark):
    df = spark.createDataFrame(_rows(), "k long, t long, v string")
    spread = (
        df.repartitionByRange(6, "k", "t")
        .withColumn("p", F.spark_partition_id())
        .filter(F.col("k") == 7)
        .select("p")
        .distinct()
        .count()
    )
    assert spread >= 2
