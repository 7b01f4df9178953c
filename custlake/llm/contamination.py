"""Benchmark passages in documents, found through a positional inverted index.

A passage of a benchmark item is a run of ten words. Counting how often the
benchmark's words occur in the corpus names each passage's rarest words. The
index then stores the postings (word, document, position) that can matter:
benchmark words within reach of a passage's rarest word. A lookup starts from
that word's list, shifts positions by the word's place in the passage,
intersects with the second rarest word's list, and only what is left with the
lists of all other words. Matches are exact phrases, or, with some slack,
words that all lie near their places.

Tasks recognise benchmark words by a filter of fixed size. A false hit there
only adds postings that no lookup asks for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.common import REMEMBERED_WORDS, in_batches, key_filter, rows, slots, text_bytes, word_hashes, written

PASSAGE_WORDS = 10
#: Texts that a task looks at together.
BLOCK_TEXTS = 128

#: A-Z become lower case, other ASCII characters but digits and a-z become blanks.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: ASCII letters and digits, and all other scripts."""
    return text.translate(_FOLD).split() if text else []


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, words per document, and the hashes of all words, for some texts at a time."""
    hashes, ids, lengths, words = word_hashes(), [], [], []
    for doc_id, text in rows(batches):
        found = split_words(text)
        ids.append(doc_id)
        lengths.append(len(found))
        words += found
        if len(ids) == BLOCK_TEXTS:
            yield ids, np.array(lengths), np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            ids, lengths, words = [], [], []
    if ids:
        yield ids, np.array(lengths), np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hashes()

    def each() -> Iterator[tuple]:
        for item_id, text in rows(batches):
            terms = np.array([hashes[w] for w in split_words(text)], np.uint64).view(np.int64)
            width = min(len(terms), PASSAGE_WORDS)
            for start in range(len(terms) - width + 1 if width else 0):
                yield item_id, terms[start : start + width]

    return in_batches(each(), pa.schema([("item_id", pa.string()), ("terms", pa.list_(pa.int64()))]))


def _word_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Rows (doc_id, n, null) with each document's words and (null, n, term) with a task's count of a term."""
    flags = docs.sparkSession.sparkContext.broadcast(words)  # of a fixed size

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def known() -> Iterator[tuple]:
            terms = np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen))
            ours = flags.value[slots(terms)]
            numbers = np.fromiter(seen.values(), np.int64, len(seen))[ours].tolist()
            yield from ((None, n, term) for n, term in zip(numbers, terms[ours].view(np.int64).tolist(), strict=True))
            seen.clear()

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                found = split_words(text)
                seen.update(found)
                yield doc_id, len(found), None
                if len(seen) > REMEMBERED_WORDS:
                    yield from known()
            yield from known()

        return in_batches(each(), pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("term", pa.int64())]))

    return docs.mapInArrow(counted, "doc_id long, n long, term long")


def _postings(docs: DataFrame, anchors: np.ndarray, vocabulary: np.ndarray, reach: int) -> DataFrame:
    """Postings of vocabulary words that lie within ``reach`` words of an anchor word."""
    flags = docs.sparkSession.sparkContext.broadcast((anchors, vocabulary))

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, terms in _blocks(batches):
            at_slots, starts = slots(terms), np.cumsum(lengths) - lengths
            at = np.flatnonzero(flags.value[0][at_slots])
            if not len(at):
                continue
            owner = np.searchsorted(starts, at, "right") - 1
            near = np.zeros(len(terms), bool)
            for shift in range(-reach, reach + 1):
                there = at + shift
                near[there[(there >= starts[owner]) & (there < (starts + lengths)[owner])]] = True
            near &= flags.value[1][at_slots]
            at = np.flatnonzero(near)
            owner = np.searchsorted(starts, at, "right") - 1
            doc_ids = pa.array(ids, pa.int64()).take(pa.array(owner))
            yield pa.record_batch(
                [pa.array(terms[at].view(np.int64)), doc_ids, pa.array((at - starts[owner]).astype(np.int32))],
                names=["term", "doc_id", "position"],
            )

    return docs.mapInArrow(posted, "term long, doc_id long, position int")


def find_passages(docs: DataFrame, items: DataFrame, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Find every passage of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Passages are runs of ten words; an item of fewer words is one passage, an
    item without words has none. Returns the matches (item_id, doc_id, start,
    length, exact), where exact phrases have their words in place and others
    have all of them within ``slack`` words of it, and the number of words of
    every document (doc_id, n_words). Rows whose doc_id is null match nothing;
    rows that repeat a doc_id are taken for copies of one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    found = items.select(F.col("item_id").cast("string").alias("item_id"), text_bytes())
    passages = written(found.mapInArrow(_passages, "item_id string, terms array<long>"), "passages")
    terms = passages.select(F.explode("terms").alias("term")).distinct()
    vocabulary = key_filter(terms, "term")

    counts = written(_word_counts(texts, vocabulary), "word-counts")
    lengths = counts.filter(F.col("term").isNull()).select("doc_id", F.col("n").alias("n_words"))
    totals = counts.filter(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n").alias("n"))

    # Words of a passage from the rarest on; a passage with a word that never occurs is dropped.
    by_rarity = Window.partitionBy("terms").orderBy("n", "place")
    places = (
        passages.select("terms").distinct()
        .select("terms", F.posexplode("terms").alias("place", "term"))
        .join(totals, "term", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .withColumn("passage", F.xxhash64("terms"))
        .withColumn("length", F.size("terms"))
        .withColumn("_missing", F.count_if(F.col("n").isNull()).over(Window.partitionBy("terms")))
        .filter(F.col("_missing") == 0)
        .select("passage", "length", "rank", "place", "term")
    )
    places = written(places, "passage-words")
    anchors = places.filter(F.col("rank") == 1)
    anchor_words = key_filter(anchors, "term")

    def posted(of: DataFrame) -> DataFrame:
        return _postings(of, anchor_words, vocabulary, PASSAGE_WORDS - 1 + slack)

    # Only documents that share a doc_id can give a posting twice.
    counted = lengths.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated = written(counted.filter(F.col("count") > 1).select("doc_id"), "repeated-ids")
    once = texts.filter(F.col("doc_id").isNotNull()).join(repeated, "doc_id", "left_anti")
    again = texts.join(repeated, "doc_id", "left_semi")
    index = written(posted(once).unionByName(posted(again).distinct()), "postings")

    starts = anchors.join(index, "term").select(
        "passage", "length", "doc_id", (F.col("position") - F.col("place")).alias("start")
    )
    starts = starts.filter((F.col("start") >= 0) | F.lit(slack > 0))

    def intersect(starts: DataFrame, words: DataFrame) -> DataFrame:
        """Keep the starts that have each of ``words`` in or near its place; exact tells which."""
        wanted = starts.join(words.select("passage", "place", "term"), "passage").withColumn(
            "shift", F.explode(F.array(*(F.lit(s) for s in range(-slack, slack + 1))))
        )
        hits = wanted.withColumn("position", F.col("start") + F.col("place") + F.col("shift")).join(
            index, ["term", "doc_id", "position"]
        )
        needed = words.groupBy("passage").agg(F.count(F.lit(1)).alias("_needed"))
        in_place = F.count_if(F.col("shift") == 0)
        return (
            hits.groupBy("passage", "length", "doc_id", "start")
            .agg(F.count_distinct("place").alias("_near") if slack else in_place.alias("_near"), in_place.alias("_in"))
            .join(needed, "passage")
            .filter(F.col("_near") == F.col("_needed"))
            .select("passage", "length", "doc_id", "start", (F.col("_in") == F.col("_needed")).alias("exact"))
        )

    pairs = intersect(starts, places.filter(F.col("rank") <= 2)).drop("exact")
    matches = intersect(pairs, places)
    named = passages.select("item_id", F.xxhash64("terms").alias("passage")).distinct()
    return matches.join(named, "passage").select("item_id", "doc_id", "start", "length", "exact"), lengths


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``, how much of it repeats passages of ``items`` word by word.

    Returns doc_id, n_words, n_hit (words inside any matched passage),
    n_items, items_sha256 (of the items' ids, sorted and joined by commas)
    and contaminated. Texts without words have zeros.
    """
    matches, lengths = find_passages(docs, items)
    matches = written(matches.filter("exact"), "matches")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        matches.select("doc_id", "start", "length").distinct()
        .withColumn("_from", F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(end - F.col("_from"), F.lit(0))).alias("n_hit"))
    )
    named = matches.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    named_items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        lengths.join(hit.join(named, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(named_items).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", named_items), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that repeat no passage of ``items``."""
    gone = contaminated_documents(docs, items).filter("contaminated").select("doc_id").distinct()
    gone = written(gone, "contaminated-ids")  # broadcast while they are few, so that no text is moved
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
