"""Language identification by sparse multinomial logistic regression.

Features are the one- to three-character n-grams of a text's letters, hashed
into a fixed number of buckets and weighted by relative frequency times
inverse document frequency. Document frequencies come from every labelled
text; the weights are fitted on a bounded sample of them with
follow-the-regularised-leader steps under an elastic-net penalty, and a
temperature fitted on sampled texts left out of training calibrates the
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.llm.common import in_batches, rows, small_batches

UNDETERMINED = "und"
BUCKETS = 1 << 17
#: Most labelled texts of one language that the weights are fitted on.
SAMPLE_PER_LANGUAGE = 600
#: One in so many sampled texts fits the temperature instead of the weights.
CALIBRATION_SHARE = 5
#: A document is given up as no known language below this calibrated score.
MIN_SCORE = 0.5
#: Brings the weighted frequencies of common n-grams near 1, where the learning rates suit them.
SCALE = 100.0

_IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
_FACTORS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35), np.uint32(0x27D4EB2F))


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text; runs without letters count as blanks, and without any there are none."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _IS_LETTER[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    codes = np.where(letters, codes, np.uint32(32))[keep]
    found, total = [np.empty(0, np.uint32)], np.zeros(len(codes), np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(codes) <= n:
            break
        total = total[: len(codes) - n] * factor + codes[n:]
        found.append((total * np.uint32(0x9E3779B1) >> np.uint32(15)))
    return np.concatenate(found).astype(np.int64) % BUCKETS


@dataclass
class LanguageModel:
    """Languages and, per bucket, what an occurrence adds to each one's score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        buckets = ngram_buckets(text) if text and any(map(str.isalpha, text)) else ()
        if not len(buckets):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(buckets), 1 << 16):
            total += self.weights[buckets[start : start + (1 << 16)]].sum(axis=0, dtype=np.float64)
        chances = _softmax(total / len(buckets) + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many texts each bucket occurs; bucket -1 counts the texts."""
    counts, seen, texts = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool), 0
    for (text,) in rows(batches):
        buckets = ngram_buckets(text)
        seen[buckets] = True
        counts += seen
        seen[buckets] = False
        texts += 1
    present = np.flatnonzero(counts)
    yield pa.record_batch(
        [pa.array(np.append(present, -1)), pa.array(np.append(counts[present], texts))], names=["bucket", "texts"]
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def each() -> Iterator[tuple]:
        for lang, order, text in rows(batches):
            buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
            yield lang, order, buckets.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()

    schema = pa.schema([("lang", pa.string()), ("rank", pa.int32()), ("buckets", pa.binary()), ("counts", pa.binary())])
    return in_batches(each(), schema, 64)


def _ftrl(
    texts: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    epochs: int = 5,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> np.ndarray:
    """Follow-the-regularised-leader with per-weight rates; the last row is the bias."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for label, at, values in texts:
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are likeliest."""

    def loss(t: float) -> float:
        return -float(np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean())

    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on the columns text and lang of ``labelled``.

    Rows with a null label or without a letter teach nothing; with none left
    the result is None. At most ``sample_per_language`` different texts of a
    language, those of the lowest hashes, fit the weights; document frequencies cover all.
    """
    known = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    frequencies = known.select("text").mapInArrow(_document_frequencies, "bucket long, texts long")
    with small_batches(labelled.sparkSession):
        totals = dict(frequencies.groupBy("bucket").agg(F.sum("texts")).collect())  # at most one row per bucket
    if not totals.get(-1):
        return None
    frequency = np.zeros(BUCKETS)
    frequency[[b for b in totals if b >= 0]] = [n for b, n in totals.items() if b >= 0]
    idf = np.log((1 + totals[-1]) / (1 + frequency)) + 1

    # Copies of a text are drawn as one, and only drawn texts are shuffled.
    hashed = known.withColumn("order", F.xxhash64("text"))
    chosen = (
        hashed.select("lang", "order")
        .distinct()
        .selectExpr("lang", "order", "row_number() OVER (PARTITION BY lang ORDER BY order) AS rank")
        .filter(F.col("rank") <= sample_per_language)
    )
    drawn = (
        hashed.join(F.broadcast(chosen), ["lang", "order"])  # a bounded sample of each language
        .groupBy("lang", "rank")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_counted, "lang string, rank int, buckets binary, counts binary")
    )
    with small_batches(labelled.sparkSession):
        drawn = drawn.collect()
    languages = sorted({r.lang for r in drawn})
    training, held = [], []
    for r in sorted(drawn, key=lambda r: (r["rank"], r.lang)):
        at, counts = np.frombuffer(r.buckets, np.int32), np.frombuffer(r.counts, np.int32)
        values = np.append(SCALE * counts * idf[at] / max(1, counts.sum()), 1.0)
        row = (languages.index(r.lang), np.append(at, BUCKETS), values)
        (held if r["rank"] % CALIBRATION_SHARE == 0 else training).append(row)
    weights = _ftrl(training, len(languages))
    scores = np.array([values @ weights[at] for _, at, values in held]).reshape(len(held), len(languages))
    temperature = _temperature(scores, np.array([label for label, _, _ in held], int))
    table = (SCALE * weights[:-1] * idf[:, None] / temperature).astype(np.float32)
    return LanguageModel(languages, table, weights[-1] / temperature)


def predict(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """Columns ``keep`` of every row, with lang_pred and score of its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is no model.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages at most

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.score(t) if known.value else (UNDETERMINED, 0.0) for (t,) in rows([batch.select(["text"])])]
            columns = [*batch.select(list(keep)).columns, pa.array([f[0] for f in found], pa.string())]
            yield pa.record_batch(
                [*columns, pa.array([f[1] for f in found], pa.float64())], names=[*keep, "lang_pred", "score"]
            )

    asked = docs.select(*keep) if "text" in keep else docs.select(*keep, F.col("text").alias("text"))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return asked.mapInArrow(predicted, T.StructType([*asked.schema.fields[: len(keep)], *added]))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict each document's language with a model that has not seen a fifth of them.

    Documents whose crc32(doc_id) is divisible by 5, or whose doc_id is null,
    are held out: the model learns from the others. Returns doc_id, held_out,
    lang_pred and score for every row.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    marked = docs.select("doc_id", "text", "lang", held.alias("held_out"))
    return predict(marked, fit(marked.filter(~F.col("held_out"))), "doc_id", "held_out")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """Documents of a language the labelled ones teach, labelled with it.

    Drops documents without a letter and those whose calibrated score stays
    under a half; of the rest, lang becomes the predicted language.
    """
    # The other columns travel as one, so that none of theirs meets a name given here.
    others = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col("text").alias("text"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_SCORE)
    kept = predict(others, fit(docs), "row", "text").filter(known)
    row = F.col("row").withField("lang", F.col("lang_pred"))
    return kept.select(row.alias("row"), "text").select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )
