"""Draw the documents that look most like a target collection.

A document's features are its words, or runs of consecutive words, hashed
into buckets by CRC-32. How often each bucket occurs in the corpus and in the
target tells what a feature speaks for; a document's weight sums that up, and
adding a random number per document to it makes the highest scores an
importance-weighted sample without replacement.

Tasks recognise words with an Aho-Corasick automaton. It holds distinct words
between their delimiters, each with its CRC and length, so one scan of a text
emits the payloads of its words in order. The CRC of a run follows from those
of its words and their lengths, without the run's text. The dictionary learns
from the texts it meets, up to a limit; words outside it are hashed on the
spot, so it changes the speed and never the result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, rows, text_bytes, written
from custlake.operators.ordering import record_number

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
DRAWN_PCT = 10
SEED = 2024
#: Words of one task's dictionary, and their bytes, at most.
DICTIONARY_WORDS = 50_000
DICTIONARY_BYTES = 4_000_000
#: Longer words are hashed on the spot.
DICTIONARY_WORD_BYTES = 64

#: A-Z become lower case; all other ASCII characters but letters and digits become blanks.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


class WordDictionary:
    """Finds the words of a text with their CRC-32 and length in bytes."""

    def __init__(self, limit: int = DICTIONARY_WORDS):
        self.limit, self.bytes = limit, 0
        self.automaton = None
        self.known = np.empty((0, 2), np.int64)
        self.words: dict[bytes, tuple[int, int]] = {}

    def _learn(self, word: bytes) -> tuple[int, int]:
        """The payload of a word that the automaton lacks; kept for its next version."""
        payload = self.words.get(word)
        if payload is None:
            payload = zlib.crc32(word), len(word)
            if (
                len(word) <= DICTIONARY_WORD_BYTES
                and len(self.words) < self.limit
                and self.bytes + len(word) <= DICTIONARY_BYTES
            ):
                self.words[word] = payload
                self.bytes += len(word)
        return payload

    def _rebuild(self) -> None:
        """Build the automaton anew once the words have doubled, so that all builds cost as much as two last ones."""
        if len(self.words) < max(256, 2 * len(self.known)):
            return
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(self.words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        self.known = np.array(list(self.words.values()), np.int64)

    def scan(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """CRCs and lengths of the words of a UTF-8 text, in order."""
        if not text:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        folded = b" " + text.translate(_FOLD) + b" "
        hits = self.automaton.iter(folded.decode("latin-1")) if self.automaton else ()
        ends, entries = np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        found = self.known[entries]
        filled = np.frombuffer(folded, np.uint8) != 32
        if int(found[:, 1].sum()) < np.count_nonzero(filled):
            # Words that the automaton lacks lie between the delimiters of those it found.
            before = np.append(0, ends)
            after = np.append(ends - found[:, 1] - 1, len(folded) - 1)
            letters = np.append(0, np.cumsum(filled))
            missed = [
                (gap, *self._learn(word))
                for gap in np.flatnonzero(letters[after + 1] > letters[before]).tolist()
                for word in folded[before[gap] : after[gap] + 1].split()
            ]
            places = np.array(missed, np.int64)
            found = np.insert(found, places[:, 0], places[:, 1:], axis=0)
            self._rebuild()
        return found[:, 0].astype(np.uint32), found[:, 1]


def joined_crcs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRCs of texts made of a left part and a right part of so many bytes, from the CRCs of both.

    Appending bytes changes a CRC linearly, so it is enough to know what zero
    bytes make of each of its 32 bits.
    """
    lengths, at = np.unique(sizes, return_inverse=True)
    moved = np.array(
        [[zlib.crc32(bytes(n), 1 << bit) ^ zlib.crc32(bytes(n)) for bit in range(32)] for n in lengths.tolist()], np.uint32
    ).reshape(-1, 32)
    total = right.copy()
    for bit in range(32):
        total ^= moved[at, bit] * (left >> np.uint32(bit) & np.uint32(1))
    return total


def feature_crcs(crcs: np.ndarray, sizes: np.ndarray, run_words: int = RUN_WORDS) -> np.ndarray:
    """CRCs of all runs of one to ``run_words`` words joined by blanks."""
    found, runs = [crcs], crcs
    for width in range(2, min(run_words, len(crcs)) + 1):
        blank = np.full(len(runs) - 1, zlib.crc32(b" "), np.uint32)
        runs = joined_crcs(runs[:-1], blank, np.ones(len(blank), np.int64))
        runs = joined_crcs(runs, crcs[width - 1 :], sizes[width - 1 :])
        found.append(runs)
    return np.concatenate(found)


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``texts`` (text) fall into each bucket; one row per bucket reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, totals = WordDictionary(), np.zeros(buckets, np.int64)
        for (text,) in rows(batches):
            totals += np.bincount(feature_crcs(*dictionary.scan(text), run_words) % buckets, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])

    found = texts.select(text_bytes()).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of its smoothed share in the target over that in the corpus."""
    corpus_total, target_total = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def resampled_documents(
    docs: DataFrame,
    target: DataFrame,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    drawn_pct: int = DRAWN_PCT,
    seed: int = SEED,
) -> DataFrame:
    """Draw a share of ``docs`` (doc_id, text) that resembles ``target`` (text).

    Returns one row per row of ``docs``: doc_id, n_features, weight, score and
    rank, which counts the drawn documents from 1 by falling score and then by
    doc_id, and is null for the others. Only documents of ``min_words`` words
    take part in the draw, of which ``drawn_pct`` percent are drawn. A null text has no
    features and weight 0; a null doc_id draws its random number like an empty one and ranks first
    among equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    known = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary()

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                crcs, sizes = dictionary.scan(text)
                features = feature_crcs(crcs, sizes, run_words)
                yield doc_id, len(crcs), len(features), int(known.value[features % buckets].sum())

        names = ("doc_id", "n_words", "n_features", "weight")
        return in_batches(each(), pa.schema([(n, pa.int64()) for n in names]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    score = F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = written(
        texts.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long").select(
            "doc_id",
            "n_features",
            "weight",
            score.cast("long").alias("score"),
            (F.col("n_words") < min_words).alias("_short"),
        ),
        "scores",
    )
    drawn = scored.filter(~F.col("_short")).count() * drawn_pct // 100
    ordered = record_number(scored.withColumn("_falling", -F.col("score")), ["_short", "_falling", "doc_id"], "_place")
    return ordered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank")
    )
