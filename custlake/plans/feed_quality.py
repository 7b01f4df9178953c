"""Quality checks of landed update records, one job per question.

Every job reads the landed feed under ``base_dir`` and evaluates the checks
through ``quality_flags``; Catalyst prunes the flags a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.customer import FEED_COLUMNS, PHONE_PATTERN, checked_phone
from custlake.functions.text import strip_ws
from custlake.functions.parse import iso_date
from custlake.operators import analytics, metrics, profiling
from custlake.operators.cleanse import inferred_partition, resolved_phone, to_typed
from custlake.operators.cleanse import trim_strings as strip_text_values
from custlake.operators.ordering import record_number as number_records
from custlake.operators.quality import RULE_FLAGS, quality_flags
from custlake.plans import sql_text
from custlake.plans.etl import RUN_DATE
from custlake.sources.tables import read_feed, read_silver

LINE = ["source_file", "line_no"]


def flagged_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_flags(read_feed(spark, base_dir), RUN_DATE)


def _counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.quality_counters(flagged_feed(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read, passing every check, and failing at least one."""
    return metrics.quality_summary(_counters(spark, base_dir))


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and share per required field."""
    return metrics.completeness(_counters(spark, base_dir))


def rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass and fail counts of the seven format checks."""
    return metrics.rule_counts(_counters(spark, base_dir))


def quality_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three report flags."""
    return metrics.quality_observations(_counters(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of trimmed-text keys seen in two or more records."""
    return metrics.duplicate_keys(read_feed(spark, base_dir))


def duplicate_key_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trimmed-text key seen in two or more records, with its count."""
    return metrics.duplicate_key_detail(read_feed(spark, base_dir))


def failure_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten failing records in file order, numbered."""
    return metrics.failure_samples(flagged_feed(spark, base_dir), LINE, 10)


def record_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check's outcome, missing fields and both verdicts per record."""
    return flagged_feed(spark, base_dir).select(
        *LINE,
        "missing_fields",
        "phone_ok",
        "name_ok",
        "type_ok",
        "update_ok",
        "birth_ok",
        "income_ok",
        "partition_ok",
        "valid",
        "strict_valid",
    )


def quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read and passing the verdict per landed file."""
    return metrics.quality_by_file(flagged_feed(spark, base_dir))


def _rule(spark: SparkSession, base_dir: str, flag: str) -> DataFrame:
    return flagged_feed(spark, base_dir).select(*LINE, F.col(flag).alias("passes"))


def rule_phone_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed phone has the exact shape (NN)NNNNN-NNNN."""
    return _rule(spark, base_dir, "phone_ok")


def rule_uppercase_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed name is non-empty and already upper case."""
    return _rule(spark, base_dir, "name_ok")


def rule_person_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person type is PF or PJ, ignoring case and padding."""
    return _rule(spark, base_dir, "type_ok")


def rule_update_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update date parses under the ISO grammar."""
    return _rule(spark, base_dir, "update_ok")


def rule_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income is a number at least zero, NaN failing."""
    return _rule(spark, base_dir, "income_ok")


def rule_partition_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Given or inferred partition is exactly eight digits."""
    return _rule(spark, base_dir, "partition_ok")


def rule_birth_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth date parses, and is not after the run date."""
    return flagged_feed(spark, base_dir).select(
        *LINE, F.col("birth_parses").alias("parses"), F.col("birth_ok").alias("passes")
    )


def missing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank required fields per record, in declared order."""
    return flagged_feed(spark, base_dir).select(*LINE, "missing_fields")


def trim_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed text value with Unicode whitespace stripped from both ends."""
    feed = read_feed(spark, base_dir).select(*LINE, *FEED_COLUMNS)
    return strip_text_values(feed, FEED_COLUMNS)


def coerce_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth and update dates parsed under the ISO grammar."""
    feed = read_feed(spark, base_dir)
    return feed.select(
        *LINE,
        iso_date("dt_nascimento_cliente").alias("dt_nascimento_cliente"),
        iso_date("dt_atualizacao").alias("dt_atualizacao"),
    )


def backfill_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """anomesdia inferred from the update date where absent or blank."""
    feed = read_feed(spark, base_dir)
    return feed.select(*LINE, inferred_partition(feed).alias("anomesdia"))


def resolve_phone_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phone each input would be checked on, chosen by its columns."""
    feed = read_feed(spark, base_dir)
    silver = read_silver(spark, base_dir)
    from_feed = feed.select(
        F.lit("feed").alias("source"),
        *LINE,
        F.lit(None).cast("int").alias("cod_cliente"),
        F.lit(None).cast("string").alias("anomesdia"),
        resolved_phone(feed).alias("phone"),
    )
    from_silver = silver.select(
        F.lit("silver").alias("source"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        "cod_cliente",
        "anomesdia",
        resolved_phone(silver).alias("phone"),
    )
    return from_feed.unionByName(from_silver)


def record_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record numbered from 1 in file order."""
    feed = read_feed(spark, base_dir).select(*LINE)
    return number_records(feed, LINE).select("record_number", *LINE)


def null_invalid_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phone kept only when it has the exact good shape, else NULL."""
    feed = read_feed(spark, base_dir)
    return feed.select(*LINE, checked_phone("telefone_cliente").alias("num_telefone_cliente"))


def csv_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records under the fixed typed schema; bad cells become NULL."""
    feed = read_feed(spark, base_dir)
    return to_typed(feed, empty_as_null=True).select(*LINE, *FEED_COLUMNS)


def typed_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per typed column: non-blank texts the typed load turns into NULL."""
    return profiling.typed_cast_failures(read_feed(spark, base_dir))


def key_format_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct texts per way of writing the customer key."""
    return profiling.key_format_anomalies(read_feed(spark, base_dir))


def invalid_phone_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing phones grouped by digit-masked shape."""
    return profiling.invalid_phone_shapes(read_feed(spark, base_dir))


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct trimmed-text customer keys."""
    return analytics.approx_distinct_keys(read_feed(spark, base_dir))



# Reference SQL (DuckDB, tables as views named after them) for the jobs above.
_FLAGGED = sql_text.flagged_feed()
_LINE_ORDER = "source_file, line_no"

QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE valid) AS valid_rows,
       count(*) FILTER (WHERE NOT valid) AS failed_rows
FROM ({_FLAGGED})
"""

COMPLETENESS_SQL = f"""
WITH f AS ({_FLAGGED}), fields(position, field) AS (
  VALUES (1, 'cod_cliente'), (2, 'nm_cliente'), (3, 'dt_nascimento_cliente'), (4, 'dt_atualizacao'),
         (5, 'tp_pessoa'), (6, 'vl_renda'), (7, 'num_telefone_cliente'), (8, 'anomesdia')
)
SELECT CAST(position AS INTEGER) AS position, field,
       (SELECT count(*) FROM f WHERE list_contains(f.missing_fields, fields.field)) AS missing_rows,
       coalesce(100.0 * (SELECT count(*) FROM f WHERE list_contains(f.missing_fields, fields.field))
                / nullif((SELECT count(*) FROM f), 0), 0.0) AS missing_pct
FROM fields
"""

RULE_COUNTS_SQL = f"""
WITH f AS ({_FLAGGED})
SELECT rule, passed, total - passed AS failed FROM (
  SELECT 'phone_format' AS rule, count(*) FILTER (WHERE phone_ok) AS passed, count(*) AS total FROM f
  UNION ALL SELECT 'uppercase_name', count(*) FILTER (WHERE name_ok), count(*) FROM f
  UNION ALL SELECT 'person_type', count(*) FILTER (WHERE type_ok), count(*) FROM f
  UNION ALL SELECT 'update_date', count(*) FILTER (WHERE update_ok), count(*) FROM f
  UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE birth_ok), count(*) FROM f
  UNION ALL SELECT 'income', count(*) FILTER (WHERE income_ok), count(*) FROM f
  UNION ALL SELECT 'partition_format', count(*) FILTER (WHERE partition_ok), count(*) FROM f
)
"""

QUALITY_OBSERVATIONS_SQL = f"""
SELECT coalesce(bool_or(part = ''), false) AS partition_missing,
       coalesce(bool_or(ph <> ''), false) AS source_phone_present,
       count(*) FILTER (WHERE valid) = count(*) AS all_passed
FROM ({_FLAGGED})
"""

RECORD_VERDICT_SQL = f"""
SELECT source_file, line_no, missing_fields, phone_ok, name_ok, type_ok, update_ok, birth_ok, income_ok,
       partition_ok, valid, valid AND birth_ok AS strict_valid
FROM ({_FLAGGED})
"""

MISSING_FIELDS_SQL = f"SELECT source_file, line_no, missing_fields FROM ({_FLAGGED})"

QUALITY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows,
       100.0 * count(*) FILTER (WHERE valid) / count(*) AS valid_pct
FROM ({_FLAGGED}) GROUP BY source_file
"""

RULE_PHONE_FORMAT_SQL = f"SELECT source_file, line_no, phone_ok AS passes FROM ({_FLAGGED})"
RULE_UPPERCASE_NAME_SQL = f"SELECT source_file, line_no, name_ok AS passes FROM ({_FLAGGED})"
RULE_PERSON_TYPE_SQL = f"SELECT source_file, line_no, type_ok AS passes FROM ({_FLAGGED})"
RULE_UPDATE_DATE_SQL = f"SELECT source_file, line_no, update_ok AS passes FROM ({_FLAGGED})"
RULE_INCOME_SQL = f"SELECT source_file, line_no, income_ok AS passes FROM ({_FLAGGED})"
RULE_PARTITION_FORMAT_SQL = f"SELECT source_file, line_no, partition_ok AS passes FROM ({_FLAGGED})"
RULE_BIRTH_DATE_SQL = f"SELECT source_file, line_no, birth_parses AS parses, birth_ok AS passes FROM ({_FLAGGED})"

COERCE_DATES_SQL = f"""
SELECT source_file, line_no, bd AS dt_nascimento_cliente, ud AS dt_atualizacao FROM ({_FLAGGED})
"""

BACKFILL_PARTITION_SQL = f"SELECT source_file, line_no, nullif(part, '') AS anomesdia FROM ({_FLAGGED})"

FAILURE_SAMPLES_SQL = f"""
SELECT record_number, missing_fields, ph AS phone, n AS name, tp AS person_type, u AS dt_atualizacao,
       b AS dt_nascimento_cliente, r AS vl_renda, part AS anomesdia
FROM (SELECT *, row_number() OVER (ORDER BY {_LINE_ORDER}) AS record_number FROM ({_FLAGGED}))
WHERE NOT valid ORDER BY record_number LIMIT 10
"""

RECORD_NUMBER_SQL = f"""
SELECT row_number() OVER (ORDER BY {_LINE_ORDER}) AS record_number, source_file, line_no FROM customer_feed
"""

TRIM_STRINGS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{sql_text.stripped(c)} AS {c}" for c in FEED_COLUMNS
) + " FROM customer_feed"

NULL_INVALID_PHONE_SQL = f"""
SELECT source_file, line_no, {sql_text.good_phone("telefone_cliente")} AS num_telefone_cliente FROM customer_feed
"""

CSV_TYPED_SCAN_SQL = f"""
SELECT source_file, line_no, {sql_text.typed_int("cod_cliente")} AS cod_cliente, nullif(nm_cliente, '') AS nm_cliente,
       nullif(nm_pais_cliente, '') AS nm_pais_cliente, nullif(nm_cidade_cliente, '') AS nm_cidade_cliente,
       nullif(nm_rua_cliente, '') AS nm_rua_cliente, {sql_text.typed_int("num_casa_cliente")} AS num_casa_cliente,
       nullif(telefone_cliente, '') AS telefone_cliente,
       {sql_text.typed_date("dt_nascimento_cliente")} AS dt_nascimento_cliente,
       {sql_text.typed_date("dt_atualizacao")} AS dt_atualizacao, nullif(tp_pessoa, '') AS tp_pessoa,
       {sql_text.typed_double("vl_renda")} AS vl_renda
FROM customer_feed
"""

TYPED_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS non_blank,
       count(*) FILTER (WHERE {c} <> '' AND ({conv}) IS NULL) AS failures FROM customer_feed"""
    for c, conv in [
        ("cod_cliente", sql_text.typed_int("cod_cliente")),
        ("num_casa_cliente", sql_text.typed_int("num_casa_cliente")),
        ("dt_nascimento_cliente", sql_text.typed_date("dt_nascimento_cliente")),
        ("dt_atualizacao", sql_text.typed_date("dt_atualizacao")),
        ("vl_renda", sql_text.typed_double("vl_renda")),
    ]
)

_TRIMMED_KEY = f"coalesce({sql_text.stripped('cod_cliente')}, '')"

DUPLICATE_KEY_DETAIL_SQL = f"""
SELECT {_TRIMMED_KEY} AS cod_cliente, count(*) AS rows FROM customer_feed GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_KEYS_SQL = f"SELECT count(*) AS duplicated_keys FROM ({DUPLICATE_KEY_DETAIL_SQL})"

KEY_FORMAT_ANOMALIES_SQL = f"""
SELECT class, count(*) AS rows,
       count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM (
  SELECT cod_cliente AS raw, CASE
    WHEN cod_cliente IS NULL OR {sql_text.stripped('cod_cliente')} = '' THEN 'blank'
    WHEN cod_cliente <> {sql_text.stripped('cod_cliente')} THEN 'padded'
    WHEN regexp_full_match(cod_cliente, '0[0-9]+') THEN 'leading_zero'
    WHEN regexp_full_match(cod_cliente, '[0-9]+') AND length(cod_cliente) <= 10
         AND TRY_CAST(cod_cliente AS BIGINT) BETWEEN 1 AND 2147483647 THEN 'digits'
    WHEN regexp_full_match(cod_cliente, '[0-9]+') THEN 'out_of_range'
    WHEN regexp_full_match(cod_cliente, '[0-9]+\\.[0-9]+') THEN 'decimal'
    ELSE 'other' END AS class
  FROM customer_feed
) GROUP BY class
"""

INVALID_PHONE_SHAPES_SQL = f"""
SELECT regexp_replace(phone, '[0-9]', 'N', 'g') AS shape, count(*) AS rows, min(phone) AS example
FROM (SELECT {sql_text.stripped('telefone_cliente')} AS phone FROM customer_feed)
WHERE phone <> '' AND NOT regexp_full_match(phone, '\\([0-9]{{2}}\\)[0-9]{{5}}-[0-9]{{4}}')
GROUP BY 1
"""


def quarantine_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records failing each check (a record counts once per failed check).

    Ranks which upstream fixes would unblock the most records. One aggregate
    counts every check's failures and the records read; the row is then
    unpivoted into one row per check that fails somewhere.
    """
    flagged = flagged_feed(spark, base_dir)
    checks = [("missing_fields", F.size("missing_fields") > 0)] + [
        (rule, ~F.col("birth_parses" if rule == "birth_date" else flag)) for rule, flag in RULE_FLAGS.items()
    ]
    row = flagged.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(checks)]
    )
    entries = F.array(
        *[F.struct(F.lit(name).alias("reason"), F.col(f"_n{i}").alias("rows")) for i, (name, _) in enumerate(checks)]
    )
    unpivoted = row.select("_total", F.inline(entries)).filter(F.col("rows") > 0)
    return unpivoted.select("reason", "rows", (F.col("rows") * F.lit(100.0) / F.col("_total")).alias("pct_of_records"))


QUARANTINE_REASON_COUNTS_SQL = f"""
WITH f AS ({_FLAGGED}), r AS (
  SELECT unnest(list_filter([CASE WHEN len(missing_fields) > 0 THEN 'missing_fields' END,
                CASE WHEN NOT phone_ok THEN 'phone_format' END, CASE WHEN NOT name_ok THEN 'uppercase_name' END,
                CASE WHEN NOT type_ok THEN 'person_type' END, CASE WHEN NOT update_ok THEN 'update_date' END,
                CASE WHEN NOT birth_parses THEN 'birth_date' END, CASE WHEN NOT income_ok THEN 'income' END,
                CASE WHEN NOT partition_ok THEN 'partition_format' END], lambda x: x IS NOT NULL)) AS reason
  FROM f
)
SELECT reason, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM f) AS pct_of_records
FROM r GROUP BY reason
"""


# A phone that is complete but for its separators: area code, then nine digits,
# with the country code only after a plus sign.
REPAIRABLE_PHONE = r"^(?:\+55[ .-]*)?\(?([0-9]{2})\)?[ .-]*([0-9]{5})[ .-]*([0-9]{4})$"


def phone_repair_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing phones that only need other separators.

    Lists every record whose trimmed phone fails the shape check but holds an
    area code and a nine-digit number and nothing else (+55 may lead), with
    the phone rewritten as (NN)NNNNN-NNNN, so that an upstream fix can be
    proposed. Rows are never changed in the lake by this query.
    """
    phone = strip_ws(F.col("telefone_cliente"))
    area, first, last = (F.regexp_extract("phone", REPAIRABLE_PHONE, i) for i in (1, 2, 3))
    repaired = F.concat(F.lit("("), area, F.lit(")"), first, F.lit("-"), last)
    failing = read_feed(spark, base_dir).select(*LINE, phone.alias("phone")).filter(
        F.col("phone").rlike(REPAIRABLE_PHONE) & ~F.col("phone").rlike(PHONE_PATTERN)
    )
    return failing.select(*LINE, "phone", repaired.alias("repaired_phone"))


PHONE_REPAIR_CANDIDATES_SQL = f"""
SELECT source_file, line_no, phone, regexp_replace(phone, '{REPAIRABLE_PHONE}', '(\\1)\\2-\\3') AS repaired_phone
FROM (SELECT source_file, line_no, {sql_text.stripped('telefone_cliente')} AS phone FROM customer_feed)
WHERE regexp_matches(phone, '{REPAIRABLE_PHONE}')
  AND NOT regexp_full_match(phone, '\\([0-9]{{2}}\\)[0-9]{{5}}-[0-9]{{4}}')
"""
