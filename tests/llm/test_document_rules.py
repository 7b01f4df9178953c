"""Fill-in-middle, importance resampling and quality rules against plain-Python versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from custlake.llm import fill_in_middle, importance_sampling, quality_rules

LETTERS = "the of and model token corpus shard filter ratio sample".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    found = {
        0: None,
        1: "",
        2: " \n\t ",
        3: "one",
        4: "Ünï 😀 côde $1 \\2 <b> and #tags",
        5: "holds a mark <P> of its own",
        6: "x" * 3000,
        7: "word " * 500,
        8: "12,5 % & more\r\n12,5 % & more\n\n12,5 % & more",
    }
    line = " ".join(rng.choices(LETTERS, k=12))
    for i in range(10, 90):
        words = [rng.choice(LETTERS) + rng.choice(["", "s", "ed", ", ", ".\n", "é", "<", "_a"]) for _ in range(rng.randint(1, 90))]
        found[i] = " ".join(words) + ("\n" + line) * (i % 3)
    found[90] = found[91] = found[20]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents, with columns whose names the operators use themselves."""
    kinds = "doc_id long, text string, n string, output string, score string, rank string, weight string"
    return spark.createDataFrame([(i, t, "n", "o", "s", "r", "w") for i, t in texts.items()], kinds).repartition(3)


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_cut_lists(docs, texts):
    expected = {i: rearranged(i, t) for i, t in texts.items()}
    assert {form for _, _, form, *_ in expected.values()} == {"plain", "spm", "psm"}
    assert {r.doc_id: tuple(r) for r in fill_in_middle.fill_in_middle(docs).collect()} == expected
    for r in fill_in_middle.fill_in_middle_digests(docs).collect():
        assert r.output_sha256 == hashlib.sha256(expected[r.doc_id][-1].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_fill_in_middle_of_a_text_of_a_million_units(spark):
    text = "ab <" * 333_333
    row = fill_in_middle.fill_in_middle(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row) == rearranged(1, text)


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded)


def features_of(text, run_words, buckets):
    words = words_of(text)
    runs = (words[i : i + n] for n in range(1, run_words + 1) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(run).encode()) % buckets for run in runs]


@pytest.mark.parametrize("run_words", [1, 3])
def test_resampled_documents_match_plain_counts(spark, docs, texts, run_words):
    buckets, target = 500, ["Filter the corpus, filter", "token ratio\nmodels", None, ""]
    corpus = Counter(b for t in texts.values() for b in features_of(t, run_words, buckets))
    wanted = Counter(b for t in target for b in features_of(t, run_words, buckets))

    def gain(b):
        odds = (wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))
        return math.floor(1000 * math.log(odds))

    expected = {}
    for i, text in texts.items():
        features = features_of(text, run_words, buckets)
        weight = sum(map(gain, features))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in texts if len(words_of(texts[i])) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(order[: 10 * len(order) // 100], 1):
        expected[i][3] = rank
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sampling.resampled_documents(docs, items, run_words, buckets)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == expected


def test_a_full_dictionary_loses_no_word():
    rng = random.Random(3)
    dictionary = importance_sampling.WordDictionary(limit=300)
    for _ in range(60):
        text = " ".join(f"w{rng.randrange(2000)}{rng.choice(['', ',', ' . '])}" for _ in range(rng.randrange(60)))
        crcs, sizes = dictionary.scan(text.encode())
        assert crcs.tolist() == [zlib.crc32(w.encode()) for w in words_of(text)]
        assert sizes.tolist() == [len(w) for w in words_of(text)]
    assert len(dictionary.words) == 300 and len(dictionary.known)


def repeated(units, width, first_included):
    """Indexes of units inside runs of this width that occur again."""
    runs = [tuple(units[i : i + width]) for i in range(len(units) - width + 1)]
    counts, seen, inside = Counter(runs), set(), set()
    for i, run in enumerate(runs):
        if counts[run] > 1 and (first_included or run in seen):
            inside.update(range(i, i + width))
        seen.add(run)
    return inside


def test_quality_measures_match_plain_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.rated_documents(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        again = [line for n, line in enumerate(lines) if line in lines[:n]]
        chars = sum(map(len, words))
        n_repeat = len(repeated(words, 8, True))
        covered = [sum(len(words[w]) for w in repeated(words, n, False)) for n in range(5, 11)]
        in_lines = sum(len(w) for line in again for w in re.findall("[^\x20\x09-\x0d]+", line))
        failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
        repetitive = 100 * in_lines > 20 * chars or any(
            100 * c > most * chars for c, most in zip(covered, (15, 14, 13, 12, 11, 10), strict=True)
        )
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        measured = (i, len(words), chars, symbols, len(again), n_repeat, failed, not failed and not repetitive)
        assert tuple(got[i]) == (*measured, in_lines, *covered)
    assert {r.kept for r in got.values()} == {True, False}


@pytest.mark.parametrize(
    "operator",
    [
        fill_in_middle.fill_in_middle_digests,
        lambda docs: importance_sampling.resampled_documents(docs, docs.select("text")),
        quality_rules.rated_documents,
    ],
)
def test_no_rows_and_no_ids(spark, operator):
    rows = spark.createDataFrame([(None, None), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert operator(rows.limit(0)).count() == 0
    assert operator(rows).count() == 4
