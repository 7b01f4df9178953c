"""The whole corpus preparation over a few made-up documents."""

import random

import pyarrow as pa

import corpus_pipeline
from custlake.llm.common import BATCH_BYTES, written

WORDS = {
    "en": "the of and with house river stone under light water many small open green".split(),
    "de": "der und mit haus fluss stein unter licht wasser viele kleine offen ist grün".split(),
}


def test_every_stage_takes_its_documents_out(spark, tmp_path):
    rng = random.Random(7)

    def prose(lang, n=90):
        return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(50)) * (i % 3 == 0) for i in range(n))

    texts = {i: prose("en" if i % 2 else "de") for i in range(60)}
    shared, passage = "a line that several documents have in common", prose("en", 12)
    texts[10] += "\n" + shared
    texts[12] += "\n" + shared
    texts[60] = "1234 5678"  # no language
    texts[61] = texts[5] + " end"  # a near copy
    texts[62] = prose("en") + " " + passage  # holds a benchmark passage
    rows = [(i, t, "en" if i % 2 else "de", "made up", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "line_dedup", "near_dedup", "decontamination", "packing"]
    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns == docs.columns
        left[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) - set(left["language"]) == {60}
    assert left["line_dedup"][10] == texts[10] and left["line_dedup"][12] == texts[12].split("\n")[0]
    assert set(left["line_dedup"]) - set(left["near_dedup"]) == {61}
    assert set(left["near_dedup"]) - set(left["decontamination"]) == {62}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(60))


def test_long_texts_reach_python_a_few_at_a_time(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 300, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["texts", "bytes"])

    def handed():
        return written(texts.mapInArrow(sizes, "texts long, bytes long"), "batch-sizes").collect()

    before = spark.conf.get(limit)
    found = handed()
    assert sum(r.texts for r in found) == 300
    assert max(r.bytes for r in found) < BATCH_BYTES + 200_000
    assert spark.conf.get(limit) == before
    spark.conf.set(limit, 1 << 20)
    try:
        assert max(r.bytes for r in handed()) < (1 << 20) + 200_000
        assert spark.conf.get(limit) == str(1 << 20)
    finally:
        spark.conf.unset(limit)
