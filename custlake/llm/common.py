"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.sources.catalog import fresh_dir

#: Distinct words whose values a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000
#: Bytes of rows that a Python task is handed at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand their rows to Python in batches of a few MB.

    Spark and the Python worker hold every batch several times over, and by
    default one is as large as 10,000 whole texts or 64 MB. A limit that the
    session sets itself is left as it is.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(limit)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    The table is computed once, later jobs start from its files, and a lost
    executor costs no more than reading them again.
    """
    path = fresh_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column, for tasks that work on bytes."""
    return F.col(column).cast("binary").alias(column)


class Memo(dict):
    """Remembers ``compute(word)`` for a bounded number of words."""

    def __init__(self, compute: Callable, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, made a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, size).columns), strict=True)


def in_batches(found: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack tuples into Arrow batches of ``schema``."""

    def packed(block: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*block, strict=True), schema, strict=True)],
            schema=schema,
        )

    block: list[tuple] = []
    for row in found:
        block.append(row)
        if len(block) == size:
            yield packed(block)
            block = []
    if block:
        yield packed(block)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place so that all their bits look random."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


#: Flags of a key filter: 1 MB however many keys there are.
FILTER_SLOTS = 1 << 23


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Flags for the slots that hashed keys (a long column) take.

    Tasks use it to pass over rows that no key asks for. It has a fixed size,
    so with many keys it lets through more rows, never fewer. At most
    FILTER_SLOTS / 64 packed rows are collected.
    """
    slot = F.pmod(F.shiftrightunsigned(column, 20), F.lit(FILTER_SLOTS))
    packed = (
        keys.select(slot.alias("slot"))
        .groupBy(F.expr("slot div 64").alias("part"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits"))
        .collect()
    )
    parts = np.zeros(FILTER_SLOTS // 64, np.int64)
    parts[[r.part for r in packed]] = [r.bits for r in packed]
    return np.unpackbits(parts.view(np.uint8), bitorder="little").view(bool)


def slots(keys: np.ndarray) -> np.ndarray:
    """Slots of unsigned 64-bit keys in a key filter."""
    return (keys >> np.uint64(20)) % np.uint64(FILTER_SLOTS)
