"""Personal data in texts: patterns, and a semi-Markov random field that adds to them.

Four kinds of spans are found by pattern: e-mail addresses, IP addresses,
payment card numbers and phone numbers. What the patterns find in a bounded
sample of texts trains a semi-Markov conditional random field. It scores
whole candidate spans by their shape, digits, checksums and surroundings, and
one dynamic program chooses boundaries and kinds together. The field then
adds spans that look like the known ones but break a pattern's letter.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, rows

KINDS = ("email", "ip", "card", "phone")
#: Texts with an @ or a digit that the field is trained on, at most.
TRAINING_TEXTS = 1500
#: Stretches of those texts, at most.
TRAINING_AREAS = 2500
#: Most pieces (runs of letters or digits, single signs) in a candidate span.
SPAN_PIECES = 15
#: How sure the field must be of a span that no pattern finds.
MIN_CHANCE = 0.95

# Every search takes time in proportion to a text's length: a pattern starts where a
# run of its characters does, and an e-mail address is looked for around its @.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = re.compile(r"[0-9]")
_AREA = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_PIECE = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)

Span = tuple[str, int, int]


def luhn_holds(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in found.split(".")))
    digits = "".join(_DIGIT.findall(found))
    return 12 <= len(digits) <= 19 and luhn_holds(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) found by pattern, by start and then by kind."""
    found = [("email", start, end) for start, end in _emails(text)]
    kinds = KINDS[1:] if _DIGIT.search(text) else ()
    found += [
        (kind, m.start(), m.end())
        for kind in kinds
        if kind != "phone" or "+" in text
        for m in _PATTERNS[kind].finditer(text)
        if _valid(kind, m.group())
    ]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _plausible(area: str) -> bool:
    return "@" in area or len(_DIGIT.findall(area)) >= 7 or area.count(".") >= 3


def _candidates(area: str) -> tuple[list[int], list[tuple[int, int, tuple[str, ...]]]]:
    """Ends of an area's pieces, and its candidate spans as (first piece, piece after, features)."""
    edges = [0, *(m.end() for m in _PIECE.finditer(area))]
    found = []
    # How telling the pieces up to each edge are: a span needs an @ or four digits.
    telling = [0, *accumulate(4 if p == "@" else len(p) if p.isascii() and p.isdigit() else 0 for p in _PIECE.findall(area))]
    for i in range(len(edges) - 1):
        if telling[min(len(edges) - 1, i + SPAN_PIECES)] - telling[i] < 4:
            continue
        if not (area[edges[i]].isalnum() or area[edges[i]] in "+("):
            continue
        for j in range(i + 1, min(len(edges), i + 1 + SPAN_PIECES)):
            if telling[j] - telling[i] < 4:
                continue
            span = area[edges[i] : edges[j]]
            if not span[-1].isalnum():
                continue
            digits = "".join(_DIGIT.findall(span))
            before = area[edges[i] - 1] if edges[i] else " "
            after = area[edges[j]] if edges[j] < len(area) else " "
            parts = span.split(".")
            octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
            features = (
                "bias",
                "signs " + "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", span)))),
                "shape " + re.sub(r"[0-9]+", "9", re.sub(r"[A-Za-z]+", "a", span))[:24],
                f"digits {len(digits)}",
                f"at {span.count('@')} letters {bool(re.search('[A-Za-z]', span))}",
                f"octets {octets}",
                f"card {12 <= len(digits) <= 19 and luhn_holds(digits)}",
                f"first {span[0] if span[0] in '+(' else before.isalnum()}",
                "before " + ("a" if before.isalnum() else before),
                "after " + ("a" if after.isalnum() else after),
            )
            found.append((i, j, features))
    return edges, found


def _add(a: float, b: float) -> float:
    a, b = max(a, b), min(a, b)
    return a + log1p(exp(b - a)) if b > a - 40 else a


class SpanField:
    """Weights of (kind, feature) for whole spans; pieces outside spans score 0."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def scored(self, candidates: list) -> list[tuple[int, int, str, float, tuple]]:
        w = self.weights
        return [(i, j, k, sum(w.get((k, f), 0.0) for f in fs), fs) for i, j, fs in candidates for k in KINDS]

    def chances(self, pieces: int, spans: list) -> list[float]:
        """The probability of each scored span over all ways to divide the area."""
        starting, ending = defaultdict(list), defaultdict(list)
        for i, j, _, score, _ in spans:
            starting[i].append((j, score))
            ending[j].append((i, score))
        left, right = [0.0] * (pieces + 1), [0.0] * (pieces + 1)
        for j in range(1, pieces + 1):
            left[j] = left[j - 1]
            for i, score in ending[j]:
                left[j] = _add(left[j], left[i] + score)
        for i in range(pieces - 1, -1, -1):
            right[i] = right[i + 1]
            for j, score in starting[i]:
                right[i] = _add(right[i], right[j] + score)
        return [exp(min(0.0, left[i] + score + right[j] - left[-1])) for i, j, _, score, _ in spans]

    def learn(self, areas: list[tuple[str, list[Span]]], epochs: int = 4, rate: float = 0.3) -> None:
        """Raise the likelihood of the known spans of each area, one area at a time."""
        prepared = [(*_candidates(area), set(spans)) for area, spans in areas]
        for epoch in range(epochs):
            for edges, candidates, known in prepared:
                spans = self.scored(candidates)
                for (i, j, kind, _, features), chance in zip(spans, self.chances(len(edges) - 1, spans), strict=True):
                    error = ((kind, edges[i], edges[j]) in known) - chance
                    if abs(error) > 1e-3:
                        for feature in features:
                            self.weights[kind, feature] += rate / (1 + epoch) * error

    def spans(self, area: str) -> list[Span]:
        """The best division of an area into spans, of which the sure ones are returned."""
        edges, candidates = _candidates(area)
        scored = self.scored(candidates)
        ending = defaultdict(list)
        for n, (_, j, _, score, _) in enumerate(scored):
            if score > 0:
                ending[j].append(n)
        if not ending:
            return []
        best, chosen = [0.0] * len(edges), [-1] * len(edges)
        for j in range(1, len(edges)):
            best[j] = best[j - 1]
            for n in ending[j]:
                if best[scored[n][0]] + scored[n][3] > best[j]:
                    best[j], chosen[j] = best[scored[n][0]] + scored[n][3], n
        chances, found, j = self.chances(len(edges) - 1, scored), [], len(edges) - 1
        while j > 0:
            n = chosen[j]
            if n < 0:
                j -= 1
                continue
            i, _, kind, _, _ = scored[n]
            if chances[n] >= MIN_CHANCE:
                found.append((kind, edges[i], edges[j]))
            j = i
        return found


def fit(docs: DataFrame) -> SpanField:
    """Train a field on what the patterns find in a bounded sample of ``docs``, drawn by hash."""
    telling = docs.select("text").filter(F.col("text").rlike("[0-9@]"))

    def areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for (text,) in rows(batches):
                known = pattern_spans(text)
                for m in _AREA.finditer(text):
                    inside = [s for s in known if m.start() <= s[1] and s[2] <= m.end()]
                    if _plausible(m.group()) and m.end() - m.start() <= 200:
                        yield m.group(), [f"{k}:{a - m.start()}:{b - m.start()}" for k, a, b in inside]

        return in_batches(each(), pa.schema([("area", pa.string()), ("spans", pa.list_(pa.string()))]))

    # Hashes are drawn first, so that only the drawn texts are moved, each once.
    hashed = telling.withColumn("order", F.xxhash64("text"))
    chosen = hashed.select("order").distinct().orderBy("order").limit(TRAINING_TEXTS)
    texts = hashed.join(F.broadcast(chosen), "order").groupBy("order").agg(F.min("text").alias("text"))
    drawn = texts.select("text").mapInArrow(areas, "area string, spans array<string>").distinct()
    examples = []
    for r in drawn.orderBy(F.xxhash64("area"), "area").limit(TRAINING_AREAS).collect():
        parts = [s.split(":") for s in r.spans]
        examples.append((r.area, [(k, int(a), int(b)) for k, a, b in parts]))
    field = SpanField()
    field.learn(examples)
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and these together with what the field adds beside them."""
    known = pattern_spans(text)
    if "@" not in text and not _DIGIT.search(text):
        return known, known
    added = []
    for m in _AREA.finditer(text):
        if not _plausible(m.group()):
            continue
        for kind, a, b in field.spans(m.group()):
            a, b = a + m.start(), b + m.start()
            if all(b <= start or end <= a for _, start, end in known):
                added.append((kind, a, b))
    return known, sorted(known + added, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of spans of each kind that patterns find
    (n_email, n_ip, n_card, n_phone), base_sha256 (of their list) and spans
    (the list with those that the field adds). A list holds kind:start:end,
    in code points with the end exclusive, joined by commas. A null text is
    empty.
    """
    field = fit(docs)
    known = docs.sparkSession.sparkContext.broadcast(dict(field.weights))  # bounded by the training sample

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpanField()
        model.weights.update(known.value)

        def each() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                base, spans = all_spans(text or "", model)
                counts = Counter(kind for kind, _, _ in base)
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                yield (doc_id, *(counts[k] for k in KINDS), digest, _listed(spans))

        numbers = [(n, pa.int64()) for n in ("doc_id", *(f"n_{k}" for k in KINDS))]
        return in_batches(each(), pa.schema([*numbers, ("base_sha256", pa.string()), ("spans", pa.string())]))

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, f"doc_id long, {counts}, base_sha256 string, spans string"
    )
