"""The corpus operators against brute-force versions on small invented rows.

All texts, addresses and numbers here are made up for the tests.
"""

import gzip
import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from custlake.llm import (
    archives,
    contamination,
    language,
    line_duplicates,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, band string, _line string, term long, component string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "bdklmnrst"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, edited copies, shared lines, and odd rows."""
    rng = random.Random(5)
    common, passage = prose(rng, 8), prose(rng, 45)
    found = {0: None, 1: "", 2: "  \n\t ", 3: "one", 4: "one two", 5: "One  TWO", 6: "ünï côde ÀB"}
    base = prose(rng, 120)
    for i in range(10, 60):
        kind = i % 5
        lines = [prose(rng, rng.randint(6, 30)) for _ in range(rng.randint(1, 5))]
        if kind == 0:
            words = base.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            lines = [" ".join(words)]
        elif kind == 1:
            lines.insert(1, common if i % 2 else common[:9] + "x" + common[10:])
        elif kind == 2:
            lines.append(passage)
        found[i] = "\n".join(lines)
    found[60] = found[61] = found[13]
    found[62] = prose(rng, 6000)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "b", "l", 1, "c") for i, t in texts.items()], SCHEMA).repartition(3)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    expected = sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())
    assert found(near_duplicates.near_duplicates(docs)) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_near_duplicates_without_ids_or_rows(spark, docs):
    odd = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(near_duplicates.near_duplicates(odd).collect(), key=str) == [(1, 2, 1, True)] * 2 + [(None, 2, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    kept = near_duplicates.without_near_duplicates(odd.unionByName(odd.selectExpr("doc_id", "'other words' AS text")))
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (i, text) for i in (1, None) for text in ("a b c d e f", "other words")
    ]


def test_last_linking_step_compares_with_the_hub(spark):
    # Documents 1 to 3 are linked; of them, only the hub is near enough to document 4.
    words = prose(random.Random(10), 104).split()

    def edited(*places):
        return " ".join(f"x{i}" if i in places else w for i, w in enumerate(words))

    texts = {1: edited(), 2: edited(10, 20), 3: edited(12, 22), 4: edited(50, 70)}
    near = {i: near_duplicates.shingle_set(t.encode(), near_duplicates.word_hashes()) for i, t in texts.items()}
    assert [near_duplicates.similar(near[i], near[4]) for i in (1, 2, 3)] == [True, False, False]
    docs = spark.createDataFrame([(i, t.encode()) for i, t in texts.items()], "doc_id long, text binary")
    rest = spark.createDataFrame(
        [(7, i, 1, 4 if i == 4 else 1, i == 4) for i in texts],
        "band long, doc_id long, hub long, component long, outside boolean",
    )
    assert found(near_duplicates._links_in_blocks(rest, docs)) == [(4, 1)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        after = [i]
        for j, y in enumerate(b, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (x != y)))
        row = after
    return row[-1]


def test_banded_edit_distance():
    rng = random.Random(2)
    pairs = []
    for _ in range(400):
        a = [rng.choice("ab") for _ in range(rng.randint(0, 20))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        pairs.append(("".join(a), "".join(b)))
    assert line_duplicates.within_edits(pairs).tolist() == [edit_distance(a, b) <= 2 for a, b in pairs]


def test_near_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(80):
        line = prose(rng, 9)[: rng.choice([1, 2, 3, 4, 6, 9, 15, 22, 23, 24, 25, 26, 30, 50])]
        lines.append(line)
        for _ in range(3):
            other = list(line)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choice(["", "é", "z"])
            lines.append("".join(other))
    lines = sorted({x for x in lines if x.strip(" ")})
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    expected = {x: sum(0 < edit_distance(x, y) <= 2 for y in lines) for x in lines}
    got = {lines[r.doc_id]: r.n_links for r in line_duplicates.line_duplicates(df).collect()}
    assert got == expected and max(expected.values()) > 1


def test_repeated_lines_go(spark):
    line, near = "the quick brown fox jumps over it 17", "the quick brown fox jumps over it 18"
    rows = [(1, f"{line}\nfirst of all texts in this table"), (2, f"{near}\nanother one that is long enough to stay"),
            (3, line), (4, None), (5, ""), (6, "\n\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(line_duplicates.without_repeated_lines(df)) == sorted(
        [rows[0], (2, "another one that is long enough to stay"), (3, ""), *rows[3:]]
    )
    assert line_duplicates.line_duplicates(df.limit(0)).count() == 0


def test_only_copies_of_one_document_keep_repeated_lines(spark):
    rng = random.Random(8)
    common = [prose(rng, 20) for _ in range(6)]
    own = {i: prose(rng, 30) for i in range(20)}
    rows = [(i, f"{common[i]}\n{own[i]}") for i in range(6)]
    rows.append((6, "\n".join([*common, own[6]])))  # made of common lines
    original = [prose(rng, 20) for _ in range(10)]
    rows.append((7, "\n".join([*common, *original])))
    edited = [*original[:9], prose(rng, 3) + original[9]]
    rows.append((8, "\n".join([*common, *edited])))  # a copy that has common lines too
    rows.append((9, "\n".join(original[:4])))  # a part, not a copy
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = line_duplicates.without_repeated_lines(df)
    expected = [*rows[:6], (6, own[6]), (7, "\n".join(original)), (8, "\n".join(edited)), (9, "")]
    assert found(kept) == expected
    assert {r.doc_id for r in near_duplicates.without_near_duplicates(kept).collect()} == {*range(8), 9}


def test_passages_are_found_word_by_word(spark, docs, texts):
    long = [i for i, t in texts.items() if t and len(t.split()) > 40]
    words = texts[long[3]].split()
    items = {"a": " ".join(words[5:25]).upper(), "b": "One, two!", "c": None, "d": "", "e": " ".join(words[30:39] + ["zz"])}
    fold = {i: contamination.split_words((t or "").encode()) for i, t in texts.items()}
    expected = []
    for i, have in fold.items():
        hit, names = set(), set()
        for name, text in items.items():
            wanted = contamination.split_words((text or "").encode())
            width = min(10, len(wanted))
            for s in range(len(wanted) - width + 1 if wanted else 0):
                for at in range(len(have) - width + 1):
                    if have[at : at + width] == wanted[s : s + width]:
                        hit.update(range(at, at + width))
                        names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((i, len(have), len(hit), len(names), digest, bool(hit)))
    df = spark.createDataFrame(list(items.items()), "item_id string, text string")
    assert found(contamination.contaminated_documents(docs, df)) == sorted(expected)
    assert sum(e[-1] for e in expected) >= 3
    assert contamination.contaminated_documents(docs, df.limit(0)).filter("contaminated").count() == 0
    moved = spark.createDataFrame([("m", " ".join(words[5:9] + words[10:16]))], "item_id string, text string")
    matches, _ = contamination.find_passages(docs, moved, slack=1)
    assert {(r.doc_id, r.exact) for r in matches.collect()} >= {(long[3], False)}


def test_passages_in_rows_that_repeat_an_id(spark):
    """Two equal rows and two different ones of one doc_id; null ids match nothing."""
    passage = " ".join(WORDS[:10])
    rows = [(1, f"x {passage}"), (1, f"x {passage}"), (2, "nothing"), (2, passage), (None, passage), (3, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    matches, lengths = contamination.find_passages(df, items)
    assert found(matches.select("item_id", "doc_id", "start", "length", "exact")) == [("a", 1, 1, 10, True), ("a", 2, 0, 10, True)]
    assert lengths.count() == len(rows)


def test_shards_are_even_and_slots_gapless(docs, texts):
    got = sharding.shard_places(docs).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()
    )
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard(docs).count() == len(texts) and sharding.shard(docs.limit(0)).count() == 0


def test_even_shards_with_one_large_group(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "IF(id < 1000, 'same text', concat('text ', id)) AS text")
    sizes = Counter()
    for r in sharding.shard_places(df).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) < 40


def test_shards_numbered_in_many_bins(spark, monkeypatch):
    """Slots have no gaps when a shard spans many bins, with repeated rows and clashing names."""
    monkeypatch.setattr(sharding, "ROWS_TOGETHER", 20)
    df = spark.range(2000).selectExpr(
        "IF(id < 300, 7, id) AS doc_id", "IF(id < 900, 'same', concat('text ', id)) AS text", "'x' AS slot", "id AS _rows"
    )
    got = sharding.shard(df, 4).collect()
    assert sorted(r["_rows"] for r in got) == list(range(2000))
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_repeated_passages_match_all_windows(docs, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    counts = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    expected = []
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if counts[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(a, b, c, bytes(d)) for a, b, c, d in found(repeated_passages.without_repeated_passages(docs))]
    assert got == sorted(expected) and sum(e[2] for e in expected) > 100
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_archives_give_pages_back(spark):
    body = "<p>é</p>" * 20
    rows = [(3, "http://a.example/\r\nx", body), (1, None, body), (2, "u", None), (4, "u", "hi"), (5, "u", "hi")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    full, hi, none = (hashlib.sha256(x.encode()).hexdigest() for x in (body, "hi", ""))
    n = len(body.encode())
    assert sorted(archives.archived_pages(pages).collect(), key=lambda r: r.page_id) == [
        (1, n, full, "response", None), (2, 0, none, "response", None), (3, n, full, "revisit", 1),
        (4, 2, hi, "response", None), (5, 2, hi, "response", None),
    ]


def record(name, body):
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    digest = hashlib.sha256(body).hexdigest().encode()
    return (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: " + name + b"\r\nWARC-Payload-Digest: sha256:" + digest
        + b"\r\nContent-Length: " + str(len(head + body)).encode() + b"\r\n\r\n" + head + body + b"\r\n\r\n"
    )


def test_reader_salvages_damaged_archives():
    # Deliberately corrupted archives, made up for this test.
    parts = [record(b"a", b"x" * 50), record(b"b", b"y" * 50), record(b"c", b"z" * 50)]
    broken = parts[0] + parts[1].replace(b"yy", b"y!", 1) + parts[2]
    names = [(f or {}).get("warc-record-id") for _, _, f, _ in archives.records(broken)]
    assert names == ["a", None, "c"]
    gaps = [(a, b) for a, b, f, _ in archives.records(broken) if f is None]
    assert gaps == [(len(parts[0]), len(parts[0]) + len(parts[1]))]
    packed = [gzip.compress(p, mtime=0) for p in parts]
    damaged = packed[0] + packed[1][:20] + b"\xff" * 9 + packed[1][29:] + packed[2]
    data = [(a, b, d) for a, b, d in archives.members(damaged)]
    whole = b"".join(d for _, _, d in data if d)
    assert whole.startswith(parts[0]) and whole.endswith(parts[2]) and any(d is None for *_, d in data)
    assert list(archives.records(b"")) == [] and list(archives.members(b"")) == []


def test_reader_tells_compressed_from_plain_archives():
    # Deliberately corrupted archives, made up for this test.
    def names(content):
        parts = [content[a:b] if d is None else d for a, b, d in archives.members(content)]
        return [f["warc-record-id"] for part in parts for *_, f, _ in archives.records(part) if f]

    noise = random.Random(11).randbytes(100_000)
    packed = [gzip.compress(record(n, body), mtime=0) for n, body in ((b"a", noise), (b"b", b"y"), (b"c", b"z"))]
    assert names(b"\0\0\0" + b"".join(packed)[3:]) == ["b", "c"]
    plain = [record(b"a", b"x"), record(b"b", gzip.compress(record(b"inner", b"y"))), record(b"c", b"z")]
    assert names(b"".join(plain)) == ["a", "b", "c"]
    assert names(b"?" + b"".join(plain)[1:]) == ["b", "c"]


def test_every_record_is_a_member(spark, tmp_path):
    rows = [(i, "u", f"page {i}") for i in range(5)] + [(5, "u", "z" * (1 << 24))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives.write_archives(pages, str(tmp_path / "a"))
    content = b"".join(f.read_bytes() for f in (tmp_path / "a").glob("part-*"))
    assert [len(list(archives.records(d))) for *_, d in archives.members(content) if d] == [1] * 6
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 6
    read = archives.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted(bytes(r.payload).decode() for r in read) == sorted(html for *_, html in rows)


def test_personal_data_by_pattern_and_beside_it(spark):
    # Invented addresses and numbers.
    card = next(f"41111111111111{n:02}" for n in range(100) if personal_data.luhn_holds(f"41111111111111{n:02}"))
    text = f"mail jo.x@mail.example.com or 10.0.0.256 and 10.0.0.25, card {card}, phone +1 (555) 555-0100 now"
    spans = personal_data.pattern_spans(text)
    assert [text[a:b] for _, a, b in spans] == ["jo.x@mail.example.com", "10.0.0.25", card, "+1 (555) 555-0100"]
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 5)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 4)} {i}") for i in range(300)]
    rows += [(900, "call +1 (333) 555-1234 63.51.200.17 12"), (901, None), (902, "nothing here")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].n_phone == 1 and got[900].n_phone == 0 and "phone:5:22" in got[900].spans
    assert got[901].spans == "" and got[902].spans == ""


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    makers = {"aa": "abcde ", "bb": "cdefg ", "cc": "стуфх "}
    rows = [(i, "".join(rng.choice(makers[k]) for _ in range(80)), k) for i in range(400) for k in [rng.choice(list(makers))]]
    rows += [(1000, None, "aa"), (1001, "123 !", "bb"), (1002, rows[0][1], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    truth = {i: lang for i, _, lang in rows}
    got = {r.doc_id: r for r in language.document_languages(df).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 1000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got.values())
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and got[1002].lang_pred == truth[0]
    kept = language.in_known_languages(df)
    assert kept.columns == df.columns and kept.count() >= 400
    assert language.in_known_languages(df.limit(0)).count() == 0


def test_languages_of_few_texts_are_learnt(spark):
    rows = [(f"abcab bca {i % 3}", "aa") for i in range(300)] + [(f"xyzzy yxz {i % 3}", "bb") for i in range(300)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=2)
    assert model.languages == ["aa", "bb"]
    assert [model.score(text)[0] for text in ("bcab abc", "zyx xyzzy")] == ["aa", "bb"]


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 8)).round(2)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (700, None), (750, [None] * 8), (800, [float("nan")] * 8)], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)]
    assert found(vector_search.nearest_embeddings(df)) == sorted(expected)
    assert vector_search.nearest_embeddings(df.limit(0)).count() == 0


def test_vectors_in_many_balls(spark, monkeypatch):
    """Clusters, two lengths, large values, ties and repeated rows; queries skip balls that cannot matter."""
    monkeypatch.setattr(vector_search, "BLOCK_CANDIDATES", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    searched = []
    search_balls = vector_search._search_balls
    monkeypatch.setattr(
        vector_search, "_search_balls", lambda asking, *rest: searched.append(asking.count()) or search_balls(asking, *rest)
    )
    rng = np.random.default_rng(8)
    towards = np.eye(12) * 20_000_000
    vectors = [np.rint(towards[i % 12] + rng.normal(size=12) * 1000).tolist() for i in range(900)]
    vectors[200:260] = [vectors[200]] * 60
    vectors += [[float(i % 7), 1.0] for i in range(60)] + [[], []]
    rows = [*enumerate(vectors), (0, vectors[0]), (3, vectors[3]), (None, vectors[0]), (5000, None)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    expected = []
    for q in range(0, len(vectors), 10):
        scores = [
            (-sum(int(x) * int(y) for x, y in zip(vectors[q], v, strict=True)), i)
            for i, v in rows
            if i not in (None, q) and v is not None and len(v) == len(vectors[q])
        ]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(sorted(scores)[:3])]
    assert found(vector_search.top_products(df, df.vec_id % 10 == 0, 3)) == sorted(expected)
    assert searched[0] == 97 and searched[1] < 97 * 6


def test_packing_gives_every_token_one_place(spark, docs, texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, expected = Tokenizer.from_file(path), []
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected.append((i, n, at, len(part), zlib.crc32(part.tobytes())))
    got = packing.packed_documents(docs).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = random.Random(9)
    counts = Counter(min(2048, int(rng.expovariate(1 / 700)) + 1) for _ in range(50_000))
    made = packing.plan(counts)
    assert made.sequences <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_texts_of_numerals_and_clashing_columns_in_language_stage(spark):
    rng = random.Random(8)
    words = {"aa": "the of and with house river".split(), "bb": "der und mit haus fluss ist".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k, 0.5, "x") for i, k in enumerate(["aa", "bb"] * 20)]
    signs = [(100 + i, t, "aa", 0.5, "x") for i, t in enumerate(["10²", "½", "①", "", None, "12 _ 3", "😀"])]
    docs = spark.createDataFrame(rows + signs, "doc_id long, text string, lang string, score double, row string")
    got = {r.doc_id: r.lang_pred for r in language.document_languages(docs).collect()}
    assert all(got[r[0]] == "und" for r in signs)
    kept = language.in_known_languages(docs)
    assert kept.columns == docs.columns
    assert found(kept) == sorted(rows)


def test_short_lines_stay_in_their_documents(spark):
    numbers = "10\n20\n35\n48"
    code = "def f(x):\n{\n}\nno\n  return x"
    long_line = "a line that is long enough to count as a repetition"
    rows = [(1, numbers, "r"), (2, code, "r"), (3, code + "\n}\n" + long_line, "r"), (4, numbers + "\n" + long_line, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _removed string")
    got = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs).collect()}
    assert got == {1: numbers, 2: code, 3: code + "\n}\n" + long_line, 4: numbers}


def test_repeated_flags_match_all_pairs(spark):
    rng = random.Random(12)
    lines = ["".join(rng.choices("ab1", k=rng.choice([1, 2, 2, 3, 9, 30]))) for _ in range(60)] + ["", "  "]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    for r in line_duplicates.line_duplicates(df).collect():
        line, before = lines[r.doc_id], lines[: r.doc_id]
        assert r.repeated == (bool(line.strip()) and any(x.strip() and edit_distance(line, x) <= 2 for x in before))
        assert r.first_doc_id == (lines.index(line) if line.strip() else r.doc_id)


def test_repeated_passages_of_rows_that_share_an_id(spark):
    rng = random.Random(2)
    passage = prose(rng, 40)
    rows = [(1, passage), (1, prose(rng, 3)), (1, "x " + passage), (None, passage + " y"), (None, "z"), (2, None), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in repeated_passages.without_repeated_passages(df).select("n_words", "n_removed").collect()]
    assert sorted(got) == [(0, 0), (0, 0), (1, 0), (3, 0), (40, 40), (41, 40), (41, 40)]


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN_PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_columns_match_plain_patterns(spark):
    rng = random.Random(21)
    parts = ["a@b.co", "@", "x.y@", "10.0.0.1", "256.1.1.1", "1.2.3", "4111 1111 1111 1111", "+55 (11) 91234-5678", "+", "é", ".", "-", " ", "\n"]
    texts = ["".join(rng.choices([*parts, "7", "00", "word"], k=rng.randint(0, 40))) for _ in range(400)] + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        counts = Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in PLAIN_PATTERNS)
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_personal_data_in_long_texts_without_blanks():
    field = personal_data.SpanField()
    for text in ("a" * 200_000 + "@", "7" * 200_000, "文字" * 100_000 + "1", "+" + "(" * 200_000, "1." * 10_000, "@a" * 10_000):
        started = time.monotonic()
        personal_data.all_spans(text, field)
        assert time.monotonic() - started < 10
    zeros = "0" * 5000 + "1"
    assert personal_data.pattern_spans(f"{zeros}.2.3.4") == [("ip", 0, len(zeros) + 6)]
