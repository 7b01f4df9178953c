"""Removal of passages that occur more than once in a corpus.

A window is a run of 35 words. Equal windows hold the same words, so the
eight-word run with the smallest hash in them, their anchor, is the same too.
Anchors are few, about one in fifteen words, and are counted first; only
windows whose anchor occurs again are then counted themselves, by hash. The
words of windows that occur more than once are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, key_filter, mixed, rows, slots, text_bytes, word_hashes, written

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Words that a task hashes together.
BLOCK_WORDS = 1 << 15

_FACTORS = np.random.Generator(np.random.PCG64(77)).integers(1, 2**63, 6, np.uint64) * 2 + 1
_PLACE = np.uint64(0xFFFFF)


def _runs(values: np.ndarray, parts: tuple[int, ...], factors: np.ndarray) -> np.ndarray:
    """Hashes of all runs of words, made by joining shorter runs of the given lengths."""
    total, width = values, 1
    for part, factor in zip(parts, factors, strict=True):
        # A run of width + part words is the run of width words and the one that ends part words later.
        total = mixed(total[: len(total) - part] * factor + total[part:])
        width += part
    return total


def _anchored(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of several texts, given the hashes of all their words and the number of words of each.

    Returns the short runs that windows are hashed from, the anchor of the
    window at every place, whether it moved since the place before, and whether a text has a window there.
    """
    places = max(0, len(values) - WINDOW_WORDS + 1)
    if not places:
        empty = np.empty(0, np.uint64)
        return empty, empty, np.empty(0, bool), np.empty(0, bool)
    short = _runs(values, (1, 2, 4), _FACTORS[:3])
    # Low bits hold the position, so that the first of equal runs counts and moves are seen.
    least = short & ~_PLACE | np.arange(len(short), dtype=np.uint64) & _PLACE
    width, wanted = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.cumsum(lengths)
    moved = np.diff(least, prepend=~least[:1]) != 0
    starts = ends - lengths
    moved[starts[starts < places]] = True
    inside = np.arange(WINDOW_WORDS, places + WINDOW_WORDS) <= np.repeat(ends, lengths)[:places]
    return short, least & ~_PLACE, moved, inside


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, numbers of words, and the hashes of all words, for some texts at a time."""
    hashes, ids, lengths, words = word_hashes(), [], [], []
    for row_id, text in rows(batches):
        found = text.split() if text else []
        ids.append(row_id)
        lengths.append(len(found))
        words += found
        if len(words) >= BLOCK_WORDS:
            yield ids, np.array(lengths), np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            ids, lengths, words = [], [], []
    if ids:
        yield ids, np.array(lengths), np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, lengths, values in _blocks(batches):
        _, anchor, moved, inside = _anchored(values, lengths)
        yield pa.record_batch([pa.array(anchor[moved & inside].view(np.int64))], names=["anchor"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Places (row_id, start) of all windows whose words also start elsewhere in ``texts`` (row_id, text)."""
    texts = texts.select("row_id", "text")
    anchors = texts.mapInArrow(_anchors, "anchor long").groupBy("anchor").count()
    flags = texts.sparkSession.sparkContext.broadcast(
        key_filter(anchors.filter(F.col("count") > 1), "anchor")
    )  # of a fixed size

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, values in _blocks(batches):
            short, anchor, _, inside = _anchored(values, lengths)
            at = np.flatnonzero(flags.value[slots(anchor)] & inside)
            if not len(at):
                continue
            window = _runs(short, (8, 16, 3), _FACTORS[3:])[at]
            ends = np.cumsum(lengths)
            owner = np.searchsorted(ends, at, "right")
            yield pa.record_batch(
                [
                    pa.array(window.view(np.int64)),
                    pa.array(ids, pa.int64()).take(pa.array(owner)),
                    pa.array((at - (ends - lengths)[owner]).astype(np.int32)),
                ],
                names=["window", "row_id", "start"],
            )

    places = texts.mapInArrow(candidates, "window long, row_id long, start int")
    again = places.groupBy("window").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("window")
    return places.join(again, "window", "left_semi").select("row_id", "start")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def each() -> Iterator[tuple]:
        for doc_id, text, starts in rows(batches):
            words = text.split() if text else []
            gone = np.zeros(len(words) + 1, np.int32)
            if starts:
                at = np.array(sorted(set(starts)))
                gone[at] += 1
                np.subtract.at(gone, np.minimum(at + WINDOW_WORDS, len(words)), 1)
                words_left = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            else:
                words_left = words
            yield doc_id, len(words), len(words) - len(words_left), b" ".join(words_left)

    kinds = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]
    return in_batches(each(), pa.schema(kinds), 128)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _kept(batches):
        digests = pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in batch["kept"]])
        yield pa.record_batch([*batch.columns[:3], digests], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def without_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Remove every word that lies in a window of 35 words found more than once.

    Words end at ASCII white space and are compared as they are; windows are
    judged on the input. Returns one row per row of ``docs``: doc_id, n_words,
    n_removed and kept (the other words, joined by blanks, as UTF-8), or with
    ``digest`` kept_sha256 in its place. A null text has no words. Rows may
    repeat a doc_id or lack one.
    """
    # Rows are told apart by id and text; copies in both have the same repeated windows.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes(), F.xxhash64("doc_id", "text").alias("row_id")
    )
    starts = repeated_windows(texts).groupBy(F.col("row_id").alias("_id")).agg(F.collect_set("start").alias("starts"))
    starts = written(starts, "repeated-windows")
    ids = starts.select(F.xxhash64("_id").alias("key"))
    flags = docs.sparkSession.sparkContext.broadcast(key_filter(ids, "key"))  # of a fixed size

    @F.pandas_udf("boolean")
    def touched(key: pd.Series) -> pd.Series:
        return pd.Series(flags.value[slots(key.to_numpy().view(np.uint64))])

    # Documents without such windows stay where they are.
    texts = texts.withColumn("_touched", touched(F.xxhash64("row_id")))
    joined = (
        texts.filter("_touched")
        .join(starts, F.col("row_id") == F.col("_id"), "left")
        .select("doc_id", "text", "starts")
        .unionByName(texts.filter("NOT _touched").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts")))
    )
    if digest:
        return joined.mapInArrow(_digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    return joined.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept binary")
