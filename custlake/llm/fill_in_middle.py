"""Fill-in-middle training texts, cut by one regular expression per document.

A text is a sequence of units: runs of letters and single other characters.
How many there are is counted first. Two places among them, drawn from a hash
of the document's id, then go into a pattern of the document's own. Its
counted groups are possessive: they take their units and never give one
back, so matching neither backtracks nor recurses, however long the text is.
One match captures prefix, middle and suffix and writes them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "[A-Za-z]++|[^A-Za-z]"
SEED = 1
#: Of a hundred texts, how many stay as they are, and how many of the others put the suffix first.
PLAIN_PCT = 10
SUFFIX_FIRST_PCT = 20


def _drawn(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that a document's id decides."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange every text of ``docs`` (doc_id, text) for fill-in-middle training.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    and output. The form is ``psm`` (prefix, suffix, middle, each behind its
    mark), ``spm`` (suffix first) or ``plain`` (the text itself, without
    lengths). Empty texts and texts that hold a mark are always plain. A null
    text counts as empty. Rows that repeat a doc_id are cut at the same draws.
    """
    first, second, plain, order = _drawn(seed)
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", text.alias("text")).withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    placed = counted.select(
        "doc_id",
        "text",
        "n",
        F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - PLAIN_PCT), "plain")
        .when(order % 100 < SUFFIX_FIRST_PCT, "spm")
        .otherwise("psm")
        .alias("form"),
        (first % (F.col("n") + 1)).alias("_first"),
        (second % (F.col("n") + 1)).alias("_second"),
    )
    start, end = F.least("_first", "_second"), F.greatest("_first", "_second")
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", start, end - start)
    parts = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    cut = placed.withColumn(
        "output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, parts))
    )
    # A mark occurs once in an output, so its place tells the lengths.
    at = {mark: F.locate(mark, F.col("output")) for mark in (PREFIX, SUFFIX, MIDDLE)}
    width = len(PREFIX)
    prefix = F.when(F.col("form") == "psm", at[SUFFIX] - 1 - width).when(
        F.col("form") == "spm", at[MIDDLE] - at[PREFIX] - width
    )
    middle = F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - width + 1)
    return cut.select(
        "doc_id", "n", "form", prefix.cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars"), "output"
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    psm = rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z"
    spm = rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z"
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )


def fill_in_middle_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``fill_in_middle`` with the SHA-256 of each output, and of the text rebuilt from it, in the output's place."""
    restored = original_text(F.col("output"), F.col("form"))
    return fill_in_middle(docs, seed).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
