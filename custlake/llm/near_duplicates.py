"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct five-word shingles. One pass over the
texts hashes every set under 64 permutations and keeps the minimum and the
maximum of each: 128 signature values for 64 hash evaluations per shingle.
Minima and maxima are banded apart, four values to a band, which gives 32
band keys; two sets of similarity 0.75 miss each other in all of them with a
chance of about five in a million.

Equal sets collapse to their smallest document first, so copies cost nothing
afterwards. Sets that meet in a band are then linked in three steps, none of
which lists the pairs of a band:

1. every set is compared with one document of its band, which each band draws
   for itself, so that a member of a large group meets many others;
2. where a band still holds several components, the others are compared with
   its best linked document, which in a group of edited copies is the original;
3. what is then still outside the best linked document's component is compared
   with all members of its bands, in blocks that give back nothing but links.
   That document may be another one than in step 2, so it is among them.

A 512-bit sketch of the signature discards most unlike pairs inside the join
of the first two steps, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, key_filter, mixed, rows, slots, text_bytes, word_hashes, written
from custlake.operators.graph import linked_components

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
PERMUTATIONS = 64
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
SKETCH_WORDS = 8
#: Two sets of similarity 0.75 differ in 64 of the 512 sketch bits on average,
#: with a standard deviation of 11; 122 lies more than five deviations above.
MAX_SKETCH_DISTANCE = 122
#: Sets that are held on either side when all pairs between two blocks are compared.
BLOCK_SETS = 1000

_RANDOM = np.random.Generator(np.random.PCG64(20_240_501))
_WORD_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * 2 + 1
_WIDTH_SALTS = _RANDOM.integers(0, 2**63, SHINGLE_WORDS + 1, np.uint64)
_FACTORS = (_RANDOM.integers(1, 2**31, (PERMUTATIONS, 1), np.uint32) * 2 + 1).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 2**63, BAND_VALUES, np.uint64) * 2 + 1
_BAND_SALTS = _RANDOM.integers(0, 2**63, BANDS, np.uint64)

_SIGNATURES = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))]
    + [(f"s{i}", pa.int64()) for i in range(SKETCH_WORDS)]
)
_SIGNATURES_DDL = "doc_id long, n_shingles long, set_key binary, bands array<long>, " + ", ".join(
    f"s{i} long" for i in range(SKETCH_WORDS)
)


def shingle_set(text: bytes | None, hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A-Z count as lower case and words end at ASCII white space. A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
    width = min(n, SHINGLE_WORDS)
    total = np.full(n - width + 1, _WIDTH_SALTS[width], np.uint64)
    for i in range(width):
        total += values[i : n - width + 1 + i] * _WORD_FACTORS[i]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of a shingle set under every permutation."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(keys), 2048):
        ranks = keys[start : start + 2048] * _FACTORS
        ranks += _SHIFTS
        np.minimum(low, ranks.min(axis=1), out=low)
        np.maximum(high, ranks.max(axis=1), out=high)
    return np.concatenate([low, high])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hashes()

    def each() -> Iterator[tuple]:
        for doc_id, text in rows(batches):
            shingles = shingle_set(text, hashes)
            if not len(shingles):
                yield (doc_id, 0, None, None, *[None] * SKETCH_WORDS)
                continue
            values = signature(shingles)
            bands = (values.reshape(BANDS, BAND_VALUES).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
            half_bytes = (values * np.uint32(0x9E3779B1) >> np.uint32(28)).astype(np.uint8)
            sketch = (half_bytes[::2] << 4 | half_bytes[1::2]).view(np.int64)
            key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            yield (doc_id, len(shingles), key, mixed(bands ^ _BAND_SALTS).view(np.int64), *sketch.tolist())

    return in_batches(each(), _SIGNATURES, 1024)


def _sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (doc_id); the texts of others are not moved."""
    flags = texts.sparkSession.sparkContext.broadcast(
        key_filter(wanted.select(F.xxhash64("doc_id").alias("key")), "key")
    )  # of a fixed size

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()

        def each() -> Iterator[tuple]:
            for batch in batches:
                asked = flags.value[slots(batch["key"].to_numpy().view(np.uint64))]
                for doc_id, text in rows([batch.select(["doc_id", "text"]).filter(pa.array(asked))]):
                    yield doc_id, shingle_set(text, hashes).tobytes()

        return in_batches(each(), pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())]), 256)

    keyed = texts.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
    found = keyed.mapInArrow(sets, "doc_id long, shingles binary")
    return written(found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle sets have the similarity of near duplicates."""
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common > 0 and 100 * common >= MIN_SIMILARITY_PCT * (len(both) - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def each() -> Iterator[tuple]:
        for a, b, left, right in rows(batches):
            if similar(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)):
                yield a, b

    return in_batches(each(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _alike(left: str, right: str) -> Column:
    """Whether the sketches allow the similarity; sizes must allow it too."""
    apart = sum(
        (F.bit_count(F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    small, large = (f(f"{left}.n_shingles", f"{right}.n_shingles") for f in (F.least, F.greatest))
    return (small * 100 >= large * MIN_SIMILARITY_PCT) & (apart <= MAX_SKETCH_DISTANCE)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirm candidate pairs (a, b) on the full shingle sets of their documents."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets_of(texts, wanted)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "_left", "_right").mapInArrow(
        _confirmed, "a long, b long"
    )


def _open_bands(members: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold several components.

    hub becomes the band's best linked document, and outside tells whether a
    member is in another component than that one.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_links")
    )
    labelled = (
        members.select("band", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    order = F.struct(F.coalesce("_links", F.lit(0)), "doc_id")
    bands = labelled.groupBy("band").agg(
        F.max(F.struct(order.alias("order"), "component")).alias("_best"),
        F.min("component").alias("_first"),
        F.max("component").alias("_last"),
    )
    several = bands.filter(F.col("_first") < F.col("_last")).select(
        "band", F.col("_best.order.doc_id").alias("hub"), F.col("_best.component").alias("_hub_component")
    )
    return written(
        labelled.join(several, "band")
        .withColumn("outside", F.col("component") != F.col("_hub_component"))
        .select("band", "doc_id", "hub", "component", "outside"),
        "open-bands",
    )


def _compared(block: pa.Table) -> pa.Table:
    """Links between the documents of a block that are outside and those it holds to compare with them."""
    ids, component = block["doc_id"].to_numpy(), block["component"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
    asks = block["asks"].to_numpy(zero_copy_only=False).astype(bool)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several documents add to an intersection.
    several = count > 1
    place = np.cumsum(several) - 1
    shared = several[term]
    owner, term = owner[shared], place[term[shared]]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    row = np.where(asks, np.cumsum(asks) - 1, np.cumsum(~asks) - 1)
    left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
    common = np.zeros((len(left), len(right)), np.float32)
    step = 4096
    for start in range(0, int(several.sum()), step):
        at = slice(*np.searchsorted(term, [start, start + step]))
        present = [np.zeros((len(side), step), np.float32) for side in (left, right)]
        for side, mine in ((0, asks[owner[at]]), (1, ~asks[owner[at]])):
            present[side][row[owner[at][mine]], term[at][mine] - start] = 1
        common += present[0] @ present[1].T
    total = sizes[left][:, None] + sizes[right][None, :] - common
    linked = (100 * common.astype(np.float64) >= MIN_SIMILARITY_PCT * total) & (
        component[left][:, None] != component[right][None, :]
    )
    x, y = np.nonzero(linked)
    return pa.table({"a": ids[left[x]], "b": ids[right[y]]})


def _links_in_blocks(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare what is outside its hub's component with all that shares a band with the hub."""
    near = rest.groupBy("hub", "doc_id").agg(
        F.first("component").alias("component"), F.first("outside").alias("outside")
    )
    near = written(near, "near-hubs")
    sizes = (
        near.groupBy("hub")
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if("outside").alias("_outside"))
        .filter((F.col("_all") > 1) & (F.col("_outside") > 0))
        .select(
            "hub",
            F.ceil(F.col("_outside") / BLOCK_SETS).alias("_ask_blocks"),
            F.ceil(F.col("_all") / BLOCK_SETS).alias("_all_blocks"),
        )
    )
    near = near.join(sizes, "hub")
    sets = _sets_of(texts, near.select("doc_id").distinct())
    drawn = F.abs(F.xxhash64("doc_id", "hub") % (1 << 40))

    def side(rows_of: DataFrame, asks: bool) -> DataFrame:
        own, other = ("_ask_blocks", "_all_blocks") if asks else ("_all_blocks", "_ask_blocks")
        own_block, other_block = ("x", "y") if asks else ("y", "x")
        return rows_of.select(
            "hub",
            "doc_id",
            "component",
            F.lit(asks).alias("asks"),
            (drawn % F.col(own)).alias(own_block),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other_block),
        )

    blocks = side(near.filter("outside"), True).unionByName(side(near, False)).join(sets, "doc_id")
    return blocks.groupBy("hub", "x", "y").applyInArrow(_compared, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are linked by a similarity of 0.75 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether the document is
    that one). Documents without words are linked with nothing. Rows that
    repeat a doc_id share its component. A document whose doc_id is null
    takes part in no link: its component_id is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    signed = written(texts.mapInArrow(_signed, _SIGNATURES_DDL), "signatures")
    known = signed.filter(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    copies = written(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "copies")
    firsts = known.join(
        copies.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi"
    ).dropDuplicates(["doc_id", "set_key"])
    firsts = written(firsts.drop("set_key"), "first-signatures")
    sketches = firsts.drop("bands")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("hub"),
        F.min("doc_id").alias("_first"),
        F.max("doc_id").alias("_last"),
    )
    shared = shared.filter(F.col("_first") < F.col("_last")).select("band", "hub")
    members = written(banded.join(shared, "band"), "bands")

    def with_hub(pairs: DataFrame) -> DataFrame:
        """Links between documents and the hubs of their bands (hub, doc_id)."""
        alike = (
            pairs.select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
            .join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
            .filter(_alike("x", "y"))
            .select("a", "b")
        )
        return written(_links(written(alike, "pairs"), texts), "links")

    def merged(groups: DataFrame, more: DataFrame) -> DataFrame:
        """Components after more links; the known ones count as links to their first document."""
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return linked_components(known.unionByName(more), "a", "b")

    links = with_hub(members)
    groups = linked_components(links, "a", "b")
    bands = _open_bands(members, links, groups)
    more = with_hub(bands.filter("outside"))
    links = links.unionByName(more)
    groups = merged(groups, more)

    rest = _open_bands(members, links, groups)
    more = written(_links_in_blocks(rest, texts), "links")
    groups = merged(groups, more)

    classes = copies.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document, the one of the smallest doc_id, of every group of near duplicates.

    Of rows that repeat both doc_id and text, one stays.
    """
    # Written ids have a known size: Spark broadcasts them while they are few, and no text is moved.
    gone = written(near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct(), "near-duplicate-ids")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    # Only the texts of repeated doc_ids are moved to find equal rows.
    counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated = written(counts.filter(F.col("count") > 1).select("doc_id"), "repeated-ids")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))
