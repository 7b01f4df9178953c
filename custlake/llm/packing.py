"""Packing of tokenized documents into sequences of fixed length.

Only the number of pieces per length decides the packing, and there are at
most as many lengths as tokens in a sequence. So tasks tokenize the
documents, a histogram of lengths is planned in one place, and every piece
then finds its slot by its length and its rank within that length.

The plan follows linear grouping. Long pieces are divided into groups of
about equal numbers, and each group counts as its longest member. With so few
sizes, the fullest combination of sizes is found exactly and repeated as long
as its groups last. The real pieces then take the places of their groups, and
the short pieces fill the room left over, each in the fullest sequence that
still takes it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.common import Memo, in_batches, rows, written

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Groups that the long pieces are divided into.
SIZE_GROUPS = 96
#: Pieces longer than this share of a sequence are planned in groups.
LONG_SHARE = 1 / 6
#: Runs of characters whose tokens a task remembers.
REMEMBERED_RUNS = 1_500_000
#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 200_000


def _token_bytes(path: str) -> Memo:
    """Token ids of a run of characters without blanks, as little-endian 32-bit integers.

    The tokenizer ignores case and never joins a letter with the comma or stop
    after it, so runs that differ in these only are tokenized once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges = tokenizer.model

    def encoded(run: str) -> bytes:
        if len(run) > 1 and run[-1] in ",." and run[-2].isalpha():
            return memo[run[:-1]] + memo[run[-1]]
        if run.isascii() and (lower := run.lower()) != run and "<|" not in run:
            return memo[lower]
        if run.isascii() and run.isalpha():
            # Nothing to normalise or to split: the merges alone give the tokens.
            return np.array([token.id for token in merges.tokenize(run)], "<u4").tobytes()
        return np.array(tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes()

    memo = Memo(encoded, REMEMBERED_RUNS)
    return memo


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than a sequence.

    The tokenizer must drop white space and not join words across it; texts
    are tokenized word by word. Every document ends with id 0. Returns
    doc_id, piece, start, length and ids_crc32 (of the ids as little-endian
    32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _token_bytes(tokenizer_file), END_OF_DOCUMENT.to_bytes(4, "little")

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                runs = text.replace("\n", " ").split(" ") if text else []
                ids = b"".join(map(tokens.__getitem__, runs)) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    yield doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)

        kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        return in_batches(each(), pa.schema([*kinds, ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class Plan:
    """Sequences under construction, as runs of sequences with equal room.

    ``slots`` gets a row (length, first rank, pieces, first sequence, offset)
    for every run of equal pieces placed at the same offset in consecutive
    sequences. Pieces lie back to back, so the offset is the room taken.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        self.given = dict.fromkeys(counts, 0)
        self.rooms: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []
        self.slots: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, count: int, first: int, room: int) -> None:
        """Place ``count`` pieces of one length in sequences from ``first`` on, one in each."""
        self.slots.append((length, self.given[length], count, first, self.capacity - room))
        self.given[length] += count
        self.left[length] -= count

    def leave(self, first: int, count: int, room: int) -> None:
        """Keep the room of ``count`` sequences for later pieces."""
        if count and room:
            if room not in self.rooms:
                self.rooms[room] = []
                insort(self.sizes, room)
            self.rooms[room].append((first, count))

    def take(self, length: int) -> tuple[int, int, int]:
        """The fullest sequences with room for ``length``, or new ones."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            count = -(-self.left[length] // (self.capacity // length))
            first, self.sequences = self.sequences, self.sequences + count
            return first, count, self.capacity
        room = self.sizes[at]
        first, count = self.rooms[room].pop()
        if not self.rooms[room]:
            del self.rooms[room], self.sizes[at]
        return first, count, room

    def best_fit(self) -> None:
        """Place what is left, longest first."""
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                first, count, room = self.take(length)
                n = min(count, self.left[length])
                self.leave(first + n, count - n, room)
                while room >= length and self.left[length] >= n:
                    self.put(length, n, first, room)
                    room -= length
                self.leave(first, n, room)


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Groups whose sizes fill a sequence best, the largest size that is left among them."""
    largest = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[largest]
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for g, (size, n) in enumerate(zip(sizes, left, strict=True)):
        copies = min(n - (g == largest), room // size)
        for _ in range(copies):
            new = {s + size: used + (g,) for s, used in reached.items() if s + size <= room and s + size not in reached}
            if not new:
                break
            reached.update(new)
    return [largest, *reached[max(reached)]]


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Plan the sequences for ``counts`` pieces of each length."""
    out = Plan(counts, capacity)
    long = sorted((n for n in counts if n > capacity * LONG_SHARE), reverse=True)
    share = max(1, -(-sum(counts[n] for n in long) // SIZE_GROUPS))
    groups: list[list[int]] = []
    held = share
    for length in long:
        if held >= share:
            groups.append([])
            held = 0
        groups[-1].append(length)
        held += counts[length]
    sizes, left = [g[0] for g in groups], [sum(counts[n] for n in g) for g in groups]
    while any(left):
        used = _fullest(sizes, left, capacity)
        times = min(left[g] // used.count(g) for g in set(used))
        runs = [(out.sequences, times, capacity)]
        out.sequences += times
        for g in used:
            left[g] -= times
            after = []
            for first, count, room in runs:
                while count:
                    length = next(n for n in groups[g] if out.left[n])
                    n = min(count, out.left[length])
                    out.put(length, n, first, room)
                    after.append((first, n, room - length))
                    first, count = first + n, count - n
            runs = after
        for first, count, room in runs:
            out.leave(first, count, room)
    out.best_fit()
    return out


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) a sequence_id and an offset in it.

    Sequences hold at most ``capacity`` tokens, back to back from offset 0.
    Equal rows are packed as often as they occur.
    """
    counts = dict(cut.groupBy("length").count().collect())  # at most one row per length
    bins = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    dealt = written(
        cut.withColumn("_bin", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(bins))), "pieces-in-bins"
    )
    before = Window.partitionBy("length").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "_bin").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")
    )
    own = Window.partitionBy("length", "_bin").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(earlier, ["length", "_bin"])
        .withColumn("_rank", F.col("_earlier") + F.col("_own"))
        .drop("_bin", "_own", "_earlier")
    )

    slots = np.array(sorted(plan(counts, capacity).slots), np.int64).reshape(-1, 5)
    known = cut.sparkSession.sparkContext.broadcast(slots)  # bounded by the number of lengths, not of pieces

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, sequence, offset = known.value.T
        keys = (length << 44) + rank
        for batch in batches:
            ranks = batch["_rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + ranks, "right") - 1
            out = batch.drop_columns(["_rank"])
            yield pa.record_batch(
                [*out.columns, pa.array(sequence[at] + ranks - rank[at]), pa.array(offset[at])],
                names=[*out.schema.names, "sequence_id", "offset"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields if f.name != "_rank"]
    return ranked.mapInArrow(placed, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of 2048 tokens as the plan finds.

    Every row is a document of its own, also where ids or texts repeat; a null
    text is empty and takes one token. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(written(pieces(docs, path), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
