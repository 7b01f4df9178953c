"""Repeated and nearly repeated lines, by a segment-partition edit join.

Two lines are near when at most two edits turn one into the other. Cut a line
into three segments: two edits leave one of them untouched, so a near line
holds that segment, at almost the same place. Every line is therefore indexed
by its three segments, and looked up by the few substrings of its own that
can be a segment of a line of its length or up to two characters less.

The segments of short lines are too common for that. These lines meet in what
is left of them instead: the longer line without any two of its characters
equals the other one without two, one or none.

Segments meet as hashes in one join. A 64-bit parity of the pairs of adjacent
characters, of which an edit changes four bits at most, drops most chance
meetings inside that join, and the remaining pairs are confirmed on their texts by an edit
distance whose band of diagonals is held in the bits of one byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, key_filter, mixed, rows, slots, word_hashes, written
from custlake.llm.near_duplicates import shingle_set, similar

MAX_EDITS = 2
#: Shorter lines are looked up by what is left of them after deletions, not by segments.
MIN_SEGMENTED_CHARS = 24
#: Shorter lines stay in their documents. Numbers, brackets and labels recur
#: by chance, and two edits are more than a tenth of their characters.
MIN_REMOVED_CHARS = 20
#: Documents repeated for more than this share of their characters may be copies of one other.
MIN_COPIED_SHARE = 0.5
#: Line keys that a task remembers so as not to index a line again.
REMEMBERED_LINES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _filled_lines(batches: Iterator[pa.RecordBatch], block_chars: int = 1 << 19) -> Iterator[tuple[list[str], np.ndarray]]:
    """Lines that are not blank, some at a time, with the keys that Spark's xxhash64 gives them."""
    lines, keys, chars = [], [], 0
    for (text,) in rows(batches):
        for line in text.split("\n"):
            if line.strip(" "):
                lines.append(line)
                keys.append(xxhash.xxh64_intdigest(line.encode(), 42))
                chars += len(line)
        if chars >= block_chars:
            yield lines, np.array(keys, np.uint64)
            lines, keys, chars = [], [], 0
    if lines:
        yield lines, np.array(keys, np.uint64)


def _lookups() -> Iterator[tuple[int, int, int]]:
    """(characters the other line lacks, segment, shift of its place): what can match after the edits."""
    for fewer in range(MAX_EDITS + 1):
        for segment in range(MAX_EDITS + 1):
            after = MAX_EDITS - segment
            for shift in range(max(-segment, fewer - after), min(segment, fewer + after) + 1):
                yield fewer, segment, shift


def segment_rows(lines: list[str], keys: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """(whether for the index, segment hashes, line keys, parities) for all lines at once."""
    lengths = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    codes = mixed((codes + np.uint64(1)) * _BASE)
    couples = mixed(codes * _INVERSE + np.append(codes[1:], np.uint64(0))) >> np.uint64(58)
    bits = np.uint64(1) << couples
    bits[starts + lengths - 1] = 0
    parity = np.bitwise_xor.reduceat(bits, starts).view(np.int64)
    powers = np.full(len(codes) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    back = np.full(len(codes) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)

    def hashed(segment: int, fewer: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the part that is this segment in a line of ``fewer`` characters less, where it fits."""
        size = lengths - fewer
        part, longer = size // (MAX_EDITS + 1), size % (MAX_EDITS + 1)
        first_longer = MAX_EDITS + 1 - longer
        place = segment * part + np.maximum(0, segment - first_longer) + shift
        width = part + (segment >= first_longer)
        fits = np.flatnonzero((place >= 0) & (place + width <= lengths) & (size >= MIN_SEGMENTED_CHARS))
        begin = (starts + place)[fits]
        value = (sums[begin + width[fits]] - sums[begin]) * back[begin]
        salt = (size[fits] * (MAX_EDITS + 1) + segment).astype(np.uint64)
        return mixed(value ^ mixed((salt + np.uint64(1)) * _INVERSE)).view(np.int64), fits

    signed = keys.view(np.int64)
    for segment in range(MAX_EDITS + 1):
        value, at = hashed(segment, 0, 0)
        yield True, value, signed[at], parity[at]
    for fewer, segment, shift in _lookups():
        value, at = hashed(segment, fewer, shift)
        yield False, value, signed[at], parity[at]
    # Lines of up to two characters more can be near a short one.
    short = np.flatnonzero(lengths < MIN_SEGMENTED_CHARS + MAX_EDITS).tolist()
    for index in (True, False):
        left = [(xxhash.xxh64_intdigest(rest.encode()), i) for i in short for rest in remainders(lines[i], index)]
        if left:
            at = [i for _, i in left]
            yield index, np.array([value for value, _ in left], np.uint64).view(np.int64), signed[at], parity[at]


def remainders(line: str, index: bool) -> set[str]:
    """What is left of a line without any two characters; for the index, without one or none too.

    An empty rest is left out: it joins all lines of up to two characters, which are counted instead.
    """
    most = min(MAX_EDITS, len(line))
    found = {"".join(kept) for n in range(0 if index else most, most + 1) for kept in combinations(line, len(line) - n)}
    return found - {""}


def _segments(index: bool):
    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for lines, keys in _filled_lines(batches):
            new = []
            for i, key in enumerate(keys.tolist()):
                if key not in seen:
                    seen.add(key)
                    new.append(i)
            if len(seen) > REMEMBERED_LINES:
                seen.clear()
            if new:
                for indexed, *columns in segment_rows([lines[i] for i in new], keys[new]):
                    if indexed == index:
                        yield pa.record_batch([pa.array(c) for c in columns], names=["segment", "line", "parity"])

    return segmented


def within_edits(pairs: list[tuple[str, str]], edits: int = MAX_EDITS) -> np.ndarray:
    """Whether at most ``edits`` edits (3 at most) turn the first text of each pair into the second.

    All pairs advance together, a character of the second text at a time. Bit
    ``d`` of ``state[e]`` tells that ``e`` edits reach the place ``d - edits``
    characters ahead in the first text.
    """
    result = np.zeros(len(pairs), bool)
    sizes = np.array([(len(a), len(b)) for a, b in pairs]).reshape(-1, 2)
    order = np.argsort(sizes[:, 1], kind="stable")[::-1]
    order = order[np.abs(sizes[order, 0] - sizes[order, 1]) <= edits]
    start, band = 0, 2 * edits + 1
    while start < len(order):
        height = int(sizes[order[start], 1]) + band + edits
        chosen = order[start : start + max(1, (1 << 21) // height)]
        start += len(chosen)
        first = np.full((len(chosen), height), 0xFFFFFFFF, np.uint32)
        second = np.full((len(chosen), height), 0xFFFFFFFE, np.uint32)
        for row, i in enumerate(chosen):
            first[row, edits : edits + sizes[i, 0]] = np.frombuffer(pairs[i][0].encode("utf-32-le"), np.uint32)
            second[row, : sizes[i, 1]] = np.frombuffer(pairs[i][1].encode("utf-32-le"), np.uint32)
        first, second = np.ascontiguousarray(first.T), np.ascontiguousarray(second.T)
        last = sizes[chosen, 1]
        final = (1 << (sizes[chosen, 0] - last + edits)).astype(np.uint8)
        mask = np.uint8((1 << band) - 1)
        state = [np.full(len(chosen), ((2 << e) - 1) << edits & mask, np.uint8) for e in range(edits + 1)]
        open_pairs = len(chosen)
        for at in range(int(last[0]) + 1):
            while open_pairs and last[open_pairs - 1] == at:
                open_pairs -= 1
                result[chosen[open_pairs]] = bool(state[edits][open_pairs] & final[open_pairs])
            if not open_pairs:
                break
            same = np.zeros(len(chosen), np.uint8)
            for d in range(band):
                same |= (first[at + d] == second[at]).view(np.uint8) << np.uint8(d)
            after = [state[0] & same]
            for e in range(1, edits + 1):
                moved = state[e] & same | state[e - 1] | state[e - 1] >> np.uint8(1) | after[e - 1] << np.uint8(1)
                after.append(moved & mask)
            state = after
            if at % 16 == 0 and not state[edits].any():
                break
    return result


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            near = within_edits(list(zip(part["_left"].to_pylist(), part["_right"].to_pylist(), strict=True)))
            yield part.select(["a", "b"]).filter(pa.array(near))


def near_lines(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different lines within two edits of each other, as keys, each pair once.

    Two lines of at most two characters are always that near, so their pairs are not listed.
    ``texts`` holds whole texts in its column text. A line's key is its xxhash64.
    """
    texts = texts.select("text").filter(F.col("text").isNotNull())
    kind = "segment long, line long, parity long"
    index = texts.mapInArrow(_segments(True), kind).dropDuplicates(["segment", "line"])
    lookups = texts.mapInArrow(_segments(False), kind)
    pairs = (
        lookups.alias("x").join(index.alias("y"), "segment")
        .filter(
            (F.col("x.line") != F.col("y.line"))
            & (F.bit_count(F.col("x.parity").bitwiseXOR(F.col("y.parity"))) <= 4 * MAX_EDITS)
        )
        .select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b"))
        .distinct()
    )
    pairs = written(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    flags = texts.sparkSession.sparkContext.broadcast(key_filter(wanted, "line"))  # of a fixed size

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for lines, keys in _filled_lines(batches):
                found: dict[int, str] = {}
                for i in np.flatnonzero(flags.value[slots(keys)]).tolist():
                    found[int(keys[i : i + 1].view(np.int64)[0])] = lines[i]
                yield from found.items()

        return in_batches(each(), pa.schema([("line", pa.int64()), ("content", pa.string())]))

    content = texts.mapInArrow(asked, "line long, content string").join(wanted, "line", "left_semi")
    content = written(content.dropDuplicates(["line"]), "line-texts")
    left = content.select(F.col("line").alias("a"), F.col("content").alias("_left"))
    right = content.select(F.col("line").alias("b"), F.col("content").alias("_right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "_left", "_right").mapInArrow(
        _confirmed, "a long, b long"
    )


def _classified(docs: DataFrame) -> DataFrame:
    """The rows of ``line_duplicates``, and source: the document where an equal or near line comes first."""
    lines = written(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "_line")).select(
            "doc_id",
            "line_no",
            F.length("_line").alias("n_chars"),
            F.when(F.trim("_line") != "", F.xxhash64("_line")).alias("line"),
        ),
        "lines",
    )
    place = F.struct("doc_id", "line_no")
    firsts = written(
        lines.filter("line IS NOT NULL").groupBy("line").agg(F.min(place).alias("first"), (F.min("n_chars") <= MAX_EDITS).alias("_tiny")),
        "first-lines",
    )
    all_tiny = firsts.filter("_tiny").groupBy("_tiny").agg(
        (F.count(F.lit(1)) - 1).alias("_others"), F.min("first").alias("_first_tiny")
    )  # one row
    links = written(near_lines(docs), "line-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    earlier = (
        both.join(firsts.withColumnRenamed("line", "b"), "b")
        .groupBy(F.col("a").alias("line"))
        .agg(F.count(F.lit(1)).alias("n_links"), F.min("first").alias("_near"))
    )
    classes = (
        firsts.join(earlier, "line", "left")
        .join(F.broadcast(all_tiny), "_tiny", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.coalesce("_others", F.lit(0)))
        .withColumn("_near", F.least("_near", "_first_tiny"))
        .drop("_tiny", "_others", "_first_tiny")
    )
    return lines.join(classes, "line", "left").select(
        "doc_id",
        "line_no",
        "n_chars",
        F.coalesce("first.doc_id", "doc_id").alias("first_doc_id"),
        F.coalesce("first.line_no", "line_no").alias("first_line_no"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(place > F.least("first", "_near"), F.lit(False)).alias("repeated"),
        F.least("first", "_near")["doc_id"].alias("source"),
    )


def line_duplicates(docs: DataFrame) -> DataFrame:
    """Classify every line of ``docs`` (doc_id, text).

    Lines end at line feeds. Returns one row per line: doc_id, line_no (from
    0), n_chars, first_doc_id and first_line_no (the first place of an equal
    line, which names its class), n_links (how many different lines, blank ones
    left out, are within two edits) and repeated (whether an equal or near line comes earlier, by
    doc_id and line number). Lines without characters other than blanks are
    never repeated and have no links. Null texts have no lines. Rows that repeat a doc_id count
    as one document, and a null doc_id comes before all others.
    """
    return _classified(docs).drop("source")


def _without(numbers: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")


def _near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hashes()
    for batch in batches:
        near = []
        for left, right in rows([batch.select(["_left", "_right"])]):
            same = left == right and bool(left.split())
            near.append(same or similar(shingle_set(left, hashes), shingle_set(right, hashes)))
        yield batch.select(["doc_id", "origin"]).filter(pa.array(near, pa.bool_()))


def _copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents (doc_id) that are near duplicates of one earlier document (origin).

    ``found`` lists the repeated lines of each document. Both sides are
    compared without the lines that come from elsewhere, which is how they
    leave ``without_repeated_lines``. An origin is never a copy itself.
    """
    mostly = found.filter(F.col("_repeated") > F.col("_all") * MIN_COPIED_SHARE)
    origins = (
        mostly.select("doc_id", F.inline("_lines"))
        .filter(F.col("source") < F.col("doc_id"))
        .groupBy("doc_id", "source")
        .agg(F.sum("n_chars").alias("_chars"))
        .groupBy("doc_id")
        .agg(F.min_by("source", F.struct(-F.col("_chars"), "source")).alias("origin"))
    )
    pairs = written(mostly.join(origins, "doc_id").select("doc_id", "origin", _elsewhere().alias("_removed")), "origins")
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    left = texts.join(pairs, "doc_id").select("doc_id", "origin", _without(F.col("_removed")).cast("binary").alias("_left"))
    stripped = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(_without(F.col("_lines.line_no")))
    right = (
        texts.join(pairs.select(F.col("origin").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .join(found, "doc_id", "left")
        .select(F.col("doc_id").alias("origin"), stripped.cast("binary").alias("_right"))
        .dropDuplicates(["origin"])
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    near = left.join(right, "origin").select("doc_id", "origin", "_left", "_right")
    copies = written(near.mapInArrow(_near_copies, f"doc_id {kind}, origin {kind}").distinct(), "copies")
    return copies.join(copies.select(F.col("doc_id").alias("origin")), "origin", "left_anti")


def _elsewhere() -> Column:
    """Numbers of the repeated lines that do not come from the origin."""
    return F.transform(
        F.filter("_lines", lambda line: ~line["source"].eqNullSafe(F.col("origin"))), lambda line: line["line_no"]
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated lines from the texts of ``docs``; all documents and columns stay.

    Lines of fewer than 20 characters are never removed.
    Only a document that is a near duplicate of one earlier document keeps the
    lines it has from there. Without them, its edited lines would be left as
    fragments; with them, the removal of near duplicates finds and drops it.
    """
    line = F.struct("line_no", "n_chars", "source")
    found = written(
        _classified(docs.select("doc_id", "text"))
        .withColumn("repeated", F.col("repeated") & (F.col("n_chars") >= MIN_REMOVED_CHARS))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("repeated"), line)).alias("_lines"),
            F.sum(F.when(F.col("repeated"), F.col("n_chars")).otherwise(0)).alias("_repeated"),
            F.sum("n_chars").alias("_all"),
        )
        .filter(F.size("_lines") > 0),
        "repeated-lines",
    )
    numbers = F.when(F.col("origin").isNull(), F.col("_lines.line_no")).otherwise(_elsewhere())
    removed = found.join(_copies(docs, found), "doc_id", "left").select(
        F.struct(F.col("doc_id").alias("id"), numbers.alias("lines")).alias("removed_lines")
    )
    # The struct is told from the documents' own columns by where it comes from, whatever they are called.
    gone = removed["removed_lines"]
    text = F.when(gone.isNotNull(), _without(gone["lines"])).otherwise(docs["text"]).alias("text")
    return docs.join(removed, docs["doc_id"] == gone["id"], "left").select(
        *(text if c == "text" else docs[c] for c in docs.columns)
    )
