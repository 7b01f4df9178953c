"""Discover which columns determine others, and the records that break such a rule.

One or two columns determine another when records that agree on them nearly
always agree on it too. For each column in turn, records with the same value in it come
together in one task, which then counts every candidate that this column takes part in.
So a record moves once per column, not once per combination of columns.

A value that very many records share would fill one task. Where a column has such values,
records are first counted where they are: what breaks a candidate within one task also
breaks it among all records, which disproves most candidates. For the others, records
with such a value are counted by Spark's grouping, which sums them up in every task first.

Values are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.text import text_hash
from custlake.sources.catalog import staged

#: Most records, in percent, that may break a rule.
MAX_BREAKING_PCT = 5
#: Records that one task holds in memory, about 100 bytes each.
TASK_RECORDS = 400_000

Rule = tuple[tuple[str, ...], str]


def _holds(records: int, breaking: int) -> bool:
    return 100 * breaking <= MAX_BREAKING_PCT * records


def _codes(column: pa.ChunkedArray | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 in place of values, -1 for NULL, and the values numbered so."""
    array = pa.array(column) if isinstance(column, np.ndarray) else column.combine_chunks()
    array = array.dictionary_encode()
    return array.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), array.dictionary.to_numpy()


def _groups(codes: dict[str, tuple[np.ndarray, np.ndarray]], determining: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose determining values are filled, and the number of each one's group."""
    filled = np.flatnonzero(np.logical_and.reduce([codes[c][0] >= 0 for c in determining]))
    groups = codes[determining[0]][0][filled]
    for seen, known in [codes[c] for c in determining[1:]]:
        groups = _codes(groups * len(known) + seen[filled])[0]
    return filled, groups


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _count(groups: np.ndarray, values: np.ndarray, size: int) -> tuple[int, int]:
    """Records in groups of several, and those that differ from their group's most frequent value."""
    pairs = np.sort((groups * size + values)[values >= 0])
    if not len(pairs):
        return 0, 0
    starts = _runs(pairs)
    counts = np.diff(starts, append=len(pairs))
    at = _runs(pairs[starts] // size)
    total, most = np.add.reduceat(counts, at), np.maximum.reduceat(counts, at)
    return int(total[total > 1].sum()), int((total - most).sum())


def _common_values(values: DataFrame, columns: list[str], tasks: int) -> dict[str, list[int]]:
    """Values of each column that more records share than one task should hold."""

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(batch.columns):
                found = column.drop_null().value_counts()
                counts = found.field("counts").to_numpy()
                often = np.flatnonzero(counts * tasks > batch.num_rows)
                each = [pa.array([i] * len(often), pa.int32()), found.field("values").take(pa.array(often)), pa.array(counts[often])]
                yield pa.record_batch(each, ["i", "value", "n"])

    often = values.select(*columns).mapInArrow(local, "i int, value long, n long").groupBy("i", "value").agg(F.sum("n").alias("n"))
    rows = often.filter(F.col("n") * tasks > values.count()).collect()
    return {c: sorted(r["value"] for r in rows if r.i == i) for i, c in enumerate(columns)}


def _together(values: DataFrame, column: str, tasks: int) -> DataFrame:
    """Records with equal ``column`` in one task."""
    return values.filter(F.col(column).isNotNull()).repartition(tasks, column)


def _tally(rows: DataFrame, rules: list[Rule], whole: bool) -> dict[Rule, tuple[int, int]]:
    """(records, breaking) of each candidate, counted within tasks.

    Both are exact if every group is ``whole`` in one task. If not, records are all that are filled
    and breaking ones are those found so far: there can't be more of the former or fewer of the latter.
    """
    columns = sorted({c for a, b in rules for c in (*a, b)})
    by_determining: dict[tuple[str, ...], list[tuple[int, str]]] = {}
    for number, (determining, determined) in enumerate(rules):
        by_determining.setdefault(determining, []).append((number, determined))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held) if held else None
        size = table.num_rows if whole and held else TASK_RECORDS
        out = []
        for start in range(0, table.num_rows, size) if held else ():
            part = table.slice(start, size)
            codes = {c: _codes(part[c]) for c in columns}
            for determining, numbered in by_determining.items():
                filled, groups = _groups(codes, determining)
                several = np.bincount(groups)[groups] > 1
                rows, groups = filled[several], groups[several]
                for number, determined in numbered:
                    seen, known = codes[determined]
                    records, breaking = _count(groups, seen[rows], len(known))
                    out.append((number, records if whole else int((seen[filled] >= 0).sum()), breaking))
        if out:
            yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], ["rule", "records", "breaking"])

    found = rows.select(*columns).mapInArrow(count, "rule long, records long, breaking long")
    sums = found.groupBy("rule").agg(F.sum("records"), F.sum("breaking")).collect()
    return dict.fromkeys(rules, (0, 0)) | {rules[rule]: (records, breaking) for rule, records, breaking in sums}


def _grouped(values: DataFrame, rules: list[Rule]) -> DataFrame:
    """A row per rule, group and determined value, with its records ``n``; common groups are summed up in every task first."""
    each = [
        F.struct(F.lit(i).alias("rule"), F.col(a[0]).alias("k0"), F.col(a[-1]).alias("k1"), F.col(b).alias("value"))
        for i, (a, b) in enumerate(rules)
    ]
    rows = values.select(F.inline(F.array(*each))).dropna()
    return rows.groupBy("rule", "k0", "k1", "value").agg(F.count(F.lit(1)).alias("n"))


def _tally_common(rows: DataFrame, rules: list[Rule]) -> dict[Rule, tuple[int, int]]:
    """(records, breaking) of each candidate where groups can be too large for one task."""
    groups = _grouped(rows, rules).groupBy("rule", "k0", "k1").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    sums = groups.filter("n > 1").groupBy("rule").agg(F.sum("n"), F.sum(F.col("n") - F.col("most"))).collect()
    return dict.fromkeys(rules, (0, 0)) | {rules[rule]: (records, breaking) for rule, records, breaking in sums}


def _added(a: dict[Rule, tuple[int, int]], b: dict[Rule, tuple[int, int]]) -> dict[Rule, tuple[int, int]]:
    """Sums for the candidates of ``b`` that can still be rules."""
    sums = {rule: (a[rule][0] + records, a[rule][1] + breaking) for rule, (records, breaking) in b.items()}
    return {rule: x for rule, x in sums.items() if _holds(*x)}


def find_rules(values: DataFrame, columns: list[str], common: dict[str, list[int]], tasks: int) -> dict[Rule, tuple[int, int, str]]:
    """Rules among hashed ``columns``: records, breaking records, and the column whose values were brought together."""
    order = sorted(columns, key=lambda c: len(common[c]))
    found: dict[Rule, tuple[int, int, str]] = {}
    for at, column in enumerate(order):
        pairs = [tuple(c for c in columns if c in (column, other)) for other in order[at + 1 :]]
        rules = [(a, c) for a in [(column,), *pairs] for c in columns if c not in a]
        if common[column]:
            rules = [rule for rule, x in _tally(values, rules, whole=False).items() if _holds(*x)]
            if not rules:
                continue
        is_common = F.col(column).isin(common[column])
        needed = sorted({column, *(c for a, b in rules for c in (*a, b))})
        rest = values.select(*needed).filter(~is_common) if common[column] else values.select(*needed)
        counts = _tally(_together(rest, column, tasks), rules, whole=True)
        if common[column]:
            shared = values.filter(is_common)
            rules = list(_added(counts, _tally(shared, rules, whole=False)))
            counts = _added(counts, _tally_common(shared, rules)) if rules else {}
        found |= {rule: (*x, column) for rule, x in counts.items() if x[0] and _holds(*x)}
    return {(a, b): x for (a, b), x in found.items() if len(a) == 1 or not any(((c,), b) in found for c in a)}


def _breaking_in_tasks(rows: DataFrame, rules: list[Rule], schema: T.StructType) -> DataFrame:
    """Breaking records where all of a group are in one task."""
    columns = sorted({c for a, b in rules for c in (*a, b)})

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        part = pa.Table.from_batches(held)
        codes = {c: _codes(part[c]) for c in columns}
        for determining, determined in rules:
            filled, groups = _groups(codes, determining)
            seen, known = codes[determined]
            there = seen[filled] >= 0
            filled, groups = filled[there], groups[there]
            if not len(filled):
                continue
            pairs, counts = np.unique(groups * len(known) + seen[filled], return_counts=True)
            group, value = np.divmod(pairs, len(known))
            rising = np.lexsort((known[value], counts, group))
            usual = np.zeros(groups.max() + 1, np.int64)
            usual[group[rising]] = value[rising]  # the last one of each group stays
            breaking = part.select(schema.names[2:]).take(pa.array(filled[seen[filled] != usual[groups]]))
            names = [pa.array([name] * breaking.num_rows, pa.string()) for name in (",".join(determining), determined)]
            yield from pa.table([*names, *breaking.columns], schema.names).to_batches()

    return rows.mapInArrow(find, schema)


def _breaking_anywhere(values: DataFrame, rules: list[Rule], schema: T.StructType) -> DataFrame:
    """Breaking records of groups that are spread over all tasks."""
    identity = schema.names[2:]
    each = [
        F.struct(
            F.lit(i).alias("rule"),
            F.lit(",".join(a)).alias("determining"),
            F.lit(b).alias("determined"),
            F.col(a[0]).alias("k0"),
            F.col(a[-1]).alias("k1"),
            F.col(b).alias("value"),
        )
        for i, (a, b) in enumerate(rules)
    ]
    group = ["rule", "k0", "k1"]
    usual = (
        _grouped(values, rules)
        .groupBy(group)
        .agg(F.max_by("value", F.struct("n", "value")).alias("usual"), F.count(F.lit(1)).alias("several"))
        .filter("several > 1")  # only groups that hold a breaking record
    )
    rows = values.select(*identity, F.inline(F.array(*each)))
    return rows.join(usual, group).filter("value != usual").select(*schema.names)


def column_rules(records: DataFrame, columns: list[str], identity: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rules among ``columns``, and the records that break them, named by ``identity``.

    Records with equal ``identity`` are copies and count once. A candidate
    looks at records whose columns are all filled and that share the determining
    values with another one. It is a rule if at most five percent of these differ from the most frequent
    value of their group; of equally frequent values, the one with the greatest hash is taken for the right one.
    Returns (determining, determined, records, breaking) and (determining, determined, identity...).
    """
    spark = records.sparkSession
    hashed = records.select(*identity, *[text_hash(c).alias(c) for c in columns])
    values = staged(hashed.dropDuplicates(identity), "column-values")
    tasks = max(spark.sparkContext.defaultParallelism, -(-values.count() // TASK_RECORDS))
    common = _common_values(values, columns, tasks)
    found = find_rules(values, columns, common, tasks)
    rows = [(",".join(a), b, n, breaking) for (a, b), (n, breaking, _) in found.items()]
    table = spark.createDataFrame(rows, "determining string, determined string, records long, breaking long")

    names = [T.StructField("determining", T.StringType()), T.StructField("determined", T.StringType())]
    schema = T.StructType(names + [values.schema[c] for c in identity])
    breaks = values.select(F.lit("").alias("determining"), F.lit("").alias("determined"), *identity).limit(0)
    for together in columns:
        rules = [rule for rule, (_, breaking, c) in found.items() if c == together and breaking]
        if not rules:
            continue
        is_common = F.col(together).isin(common[together]) if common[together] else F.lit(False)
        needed = sorted({c for a, b in rules for c in (*a, b)})
        rows = _together(values.filter(~is_common).select(*needed, *identity), together, tasks)
        breaks = breaks.unionByName(_breaking_in_tasks(rows, rules, schema))
        if common[together]:
            breaks = breaks.unionByName(_breaking_anywhere(values.filter(is_common), rules, schema))
    return table, breaks
