"""Shards of near equal size, by histogram sort.

Rows are ordered by the hash of their text and then of their doc_id. The
boundaries between shards are found before any row moves: every round counts
the exact bytes below a number of candidate keys over all partitions, and the
next round's candidates divide the gaps that still hold a boundary. Once all
boundaries are near enough, the rows are exchanged once. Equal texts lie side
by side, so they share a shard unless their group is too large for one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.common import written

SHARDS = 16
#: How far a boundary may lie from its place, as a share of a shard.
TOLERANCE = 0.002
#: Candidate keys in each gap and round.
PROBES = 64
#: Rows that are numbered together.
ROWS_TOGETHER = 50_000
LAST_KEY = 2**128 - 1


def _keys(text_hash: np.ndarray, id_hash: np.ndarray) -> np.ndarray:
    """128-bit keys whose byte order is their order."""
    parts = np.empty(len(text_hash), [("text", ">u8"), ("id", ">u8")])
    parts["text"], parts["id"] = text_hash.view(np.uint64), id_hash.view(np.uint64)
    return parts.view("S16")


def _as_key(number: int) -> bytes:
    return number.to_bytes(16, "big")


def _histogram(sized: DataFrame, probes: list[int]) -> dict[int, tuple]:
    """Per gap between sorted probes: its bytes, and the first and last key in it."""
    edges = np.array([_as_key(p) for p in probes], "S16")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch["text_hash"].to_numpy(), batch["id_hash"].to_numpy())
            gaps = np.searchsorted(edges, keys, "right")
            order = np.lexsort((keys, gaps))
            gaps, keys = gaps[order], keys[order]
            found, first = np.unique(gaps, return_index=True)
            last = np.append(first[1:], len(gaps)) - 1
            pad = [[bytes(k).ljust(16, b"\0") for k in keys[at].tolist()] for at in (first, last)]
            sizes = np.add.reduceat(batch["size"].to_numpy()[order], first) if len(first) else np.empty(0, np.int64)
            yield pa.record_batch(
                [pa.array(found), pa.array(sizes), *(pa.array(p, pa.binary()) for p in pad)],
                names=["gap", "bytes", "low", "high"],
            )

    rows = (
        sized.mapInArrow(counted, "gap long, bytes long, low binary, high binary")
        .groupBy("gap").agg(F.sum("bytes"), F.min("low"), F.max("high")).collect()
    )  # at most one row per probe
    return {r[0]: (r[1], int.from_bytes(r[2], "big"), int.from_bytes(r[3], "big")) for r in rows}


def splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that divide ``sized`` (text_hash, id_hash, size) into shards of equal bytes.

    A boundary is final when the bytes below it are within ``tolerance``
    shards of their share, or when only rows of one key are left to divide.
    What a round brings to the driver depends on the number of shards alone.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    probes = [i << 122 for i in range(1, PROBES)]
    chosen: dict[int, int] = {}
    while len(chosen) < shards - 1:
        gaps = _histogram(sized, probes)
        below = np.cumsum([gaps[g][0] if g in gaps else 0 for g in range(len(probes))]).tolist()
        following: set[int] = set()
        for i in set(range(1, shards)) - set(chosen):
            target = total * i / shards
            at = bisect_left(below, target)
            distance, nearest = min((abs(below[p] - target), probes[p]) for p in (at - 1, at) if 0 <= p < len(probes))
            if distance <= tolerance * total / shards:
                chosen[i] = nearest
                continue
            held, low, high = gaps[at]
            if low == high:  # a single key: take the nearer of its two sides
                before = below[at - 1] if at else 0
                chosen[i] = low if target - before <= before + held - target else min(low + 1, LAST_KEY)
                continue
            following.update(range(low, high + 1, max(1, (high - low) // PROBES)), [min(high + 1, LAST_KEY)])
        probes = sorted(following)
    return sorted(chosen.values())


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, ...) into one of ``shards`` shards of near equal bytes.

    A row counts its text's UTF-8 bytes and one more; a null text has none.
    Adds size, shard (from 0) and slot (the row's number in its shard, from
    0, without gaps, in an order unrelated to the texts). Rows that repeat both
    doc_id and text stay together. Columns of ``docs`` with these names, or
    named _bin, _earlier, text_hash or id_hash, are left out.
    """
    keyed = docs.drop("shard", "slot", "_bin", "_earlier").withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
            "text_hash": F.xxhash64("text"),
            "id_hash": F.xxhash64("doc_id"),
        }
    )
    sized = written(keyed.select("text_hash", "id_hash", "size"), "sizes")
    edges = np.array([_as_key(k) for k in splitters(sized, shards)], "S16")

    @F.pandas_udf("int")
    def shard_of(text_hash: pd.Series, id_hash: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, _keys(text_hash.to_numpy(), id_hash.to_numpy()), "right"))

    # A shard is numbered in bins, so that no task holds a whole one; a bin's numbers follow those of earlier bins.
    bins = 1 + sized.count() // (shards * ROWS_TOGETHER)
    place = {
        "shard": shard_of("text_hash", "id_hash"),
        "_bin": F.pmod(F.xxhash64("text_hash", "id_hash"), F.lit(bins)),
    }
    counts = sized.withColumns(place).groupBy("shard", "_bin").agg(F.count(F.lit(1)).alias("_rows"))
    in_shard = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("shard", "_bin", F.coalesce(F.sum("_rows").over(in_shard), F.lit(0)).alias("_earlier"))
    in_bin = Window.partitionBy("shard", "_bin").orderBy("id_hash", "text_hash")
    return (
        keyed.withColumns(place)
        .withColumn("slot", F.row_number().over(in_bin) - 1)
        .join(earlier, ["shard", "_bin"])
        .withColumn("slot", F.col("slot") + F.col("_earlier"))
        .select(*keyed.drop("text_hash", "id_hash").columns, "shard", "slot")
    )


def shard_places(docs: DataFrame) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    The shards hold near equal bytes, so law is ``bytes`` and grown_shard,
    the place after adding a shard, is null. A null text has the checksum 0.
    """
    placed = shard(docs.select("doc_id", "text").withColumn("text_crc32", F.coalesce(F.crc32("text"), F.lit(0))))
    return placed.select(
        "doc_id",
        "size",
        F.col("text_crc32").cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
