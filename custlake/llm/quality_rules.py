"""Quality rules for documents, above all on how much of a text repeats itself.

Every run of five to ten words gets a rolling hash. A run whose hash occurred
before in the text is a repetition, and its characters count once however many
runs cover them. A text that repeats too large a share of its characters, in
runs of any of these lengths or in whole lines, is rejected. Two plain rules come first:
a text must have twenty words, and eight-word runs found twice or more, first
places included, may cover at most 30 % of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, mixed, rows, text_bytes, word_hashes

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_WORDS_PCT = 30
#: Most characters, in percent, that repetitions of so many words may cover.
MAX_REPEATED_PCT = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: Most characters, in percent, that lines equal to an earlier one may hold.
MAX_LINE_PCT = 20
SYMBOLS = b"#*$%&|<>"

_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Measures:
    """What the rules look at in one text."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    line_chars: int = 0
    repeated_chars: tuple[int, ...] = (0,) * len(MAX_REPEATED_PCT)

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEAT_WORDS_PCT * self.n_words

    @property
    def repetitive(self) -> bool:
        """Whether repetitions cover too much of the text."""
        limits = zip(self.repeated_chars, MAX_REPEATED_PCT.values(), strict=True)
        return 100 * self.line_chars > MAX_LINE_PCT * self.word_chars or any(
            100 * chars > most * self.word_chars for chars, most in limits
        )


def _covered(found: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in any run of ``width`` words that is flagged at its first word."""
    edges = np.zeros(len(found) + width, np.int32)
    edges[: len(found)] += found
    edges[width:] -= found
    return np.cumsum(edges[:-1]) > 0


def _repeats(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Which runs occur more than once, and which of them did before; None if all differ."""
    ordered = np.sort(runs)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(several):
        return None
    at = np.flatnonzero(several[np.minimum(np.searchsorted(several, runs), len(several) - 1)] == runs)
    _, first = np.unique(runs[at], return_index=True)
    all_places, later = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
    all_places[at] = later[at] = True
    later[at[first]] = False
    return all_places, later


def measure(text: bytes | None, hashes: dict) -> Measures:
    """Measure a UTF-8 text; words end at ASCII white space and are compared as they are."""
    words = text.split() if text else []
    if not words:
        return Measures()
    codes = np.frombuffer(text, np.uint8)
    blank = _BLANK[codes]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    # Continuation bytes do not begin a character.
    sizes = np.add.reduceat(~blank & (codes & 0xC0 != 0x80), starts, dtype=np.int64)
    found = Measures(len(words), int(sizes.sum()), int(np.count_nonzero(_SYMBOL[codes])))

    seen: set[bytes] = set()
    for line in text.split(b"\n"):
        if line in seen:
            found.n_dup_lines += 1
            found.line_chars += sum(len(word.decode("utf-8", "replace")) for word in line.split())
        elif line.strip():
            seen.add(line)

    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs, chars = values, dict.fromkeys(MAX_REPEATED_PCT, 0)
    for width in range(2, min(max(MAX_REPEATED_PCT), len(words) - 1) + 1):
        runs = mixed(runs[:-1] * _FACTOR + values[width - 1 :])
        if width not in chars:
            continue
        repeats = _repeats(runs)
        if repeats is None:
            break  # longer runs differ as well
        all_places, later = repeats
        chars[width] = int(sizes[_covered(later, width)].sum())
        if width == REPEAT_WORDS:
            found.n_repeat_words = int(np.count_nonzero(_covered(all_places, width)))
    found.repeated_chars = tuple(chars.values())
    return found


def rated_documents(docs: DataFrame) -> DataFrame:
    """Rate every row of ``docs`` (doc_id, text) by the quality rules.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of
    ``# * $ % & | < >``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in eight-word runs found twice or more), base_failed
    (too few words, or too many of these), kept, and what decides that:
    line_chars and repeated_5_chars to repeated_10_chars, the characters inside
    repeated lines and runs of so many words. A null text, and one without words, counts as empty and fails.
    """
    repeated = [f"repeated_{width}_chars" for width in MAX_REPEATED_PCT]
    numbers = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = pa.schema(
        [(n, pa.int64()) for n in numbers]
        + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
        + [(n, pa.int64()) for n in ["line_chars", *repeated]]
    )

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                m = measure(text, hashes)
                counts = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
                kept = not m.base_failed and not m.repetitive
                yield (doc_id, *counts, m.base_failed, kept, m.line_chars, *m.repeated_chars)

        return in_batches(each(), schema)

    kinds = ", ".join(f"{f.name} {'boolean' if f.type == pa.bool_() else 'long'}" for f in schema)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes()).mapInArrow(rated, kinds)
