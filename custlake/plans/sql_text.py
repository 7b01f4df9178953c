"""DuckDB expression fragments for the reference SQL of the jobs.

The jobs' own logic is DataFrame code; these fragments only state the same
conversions in DuckDB SQL so that tests can compare a job with a plain SQL
formulation over the same tables.
"""

from __future__ import annotations


def typed_int(c: str) -> str:
    """Optional sign and ASCII digits within the 32-bit range, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def typed_double(c: str) -> str:
    """Decimal or scientific number, NaN, Infinity or -Infinity, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity') "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def typed_date(c: str) -> str:
    """Exactly yyyy-MM-dd naming a real day in years 1 to 9999, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({c}, 1, 4) <> '0000' "
        f"THEN TRY_CAST({c} AS DATE) END"
    )


def good_phone(c: str) -> str:
    """The phone when it is exactly (NN)NNNNN-NNNN in ASCII digits, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '\\([0-9]{{2}}\\)[0-9]{{5}}-[0-9]{{4}}') THEN {c} END"


def full_upper(c: str) -> str:
    """Upper case with the sharp s expanded to SS, as Java and Python do."""
    return f"replace(upper({c}), 'ẞ', 'SS')"


# Unicode whitespace stripped from both ends of checked values.
WHITESPACE_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' "
    "|| chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) "
    "|| chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) "
    "|| chr(8239) || chr(8287) || chr(12288)"
)


def stripped(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL})"


def silver_rows(feed: str = "customer_feed", day: str = "20260712") -> str:
    """This run's Silver rows from the landed feed, as a DuckDB query."""
    return f"""
SELECT cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       {good_phone("num_telefone_cliente")} AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao,
       tp_pessoa, vl_renda, anomesdia
FROM (
  SELECT {typed_int("cod_cliente")} AS cod_cliente, {full_upper("nm_cliente")} AS nm_cliente,
         nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, {typed_int("num_casa_cliente")} AS num_casa_cliente,
         telefone_cliente AS num_telefone_cliente, {typed_date("dt_nascimento_cliente")} AS dt_nascimento_cliente,
         {typed_date("dt_atualizacao")} AS dt_atualizacao, tp_pessoa, {typed_double("vl_renda")} AS vl_renda,
         '{day}' AS anomesdia, landed_at, source_file, line_no
  FROM {feed}
)
QUALIFY row_number() OVER (
  PARTITION BY cod_cliente
  ORDER BY dt_atualizacao DESC NULLS LAST, landed_at DESC, source_file DESC, line_no DESC
) = 1
"""


def iso_date(t: str) -> str:
    """The quality check's ISO date grammar over already-trimmed text ``t``."""
    year = f"TRY_CAST(substr({t}, 1, 4) AS INTEGER)"
    dashed = f"substr({t}, 5, 1) = '-'"
    week = f"TRY_CAST(CASE WHEN {dashed} THEN substr({t}, 7, 2) ELSE substr({t}, 6, 2) END AS INTEGER)"
    day = (
        f"TRY_CAST(CASE WHEN {dashed} AND length({t}) = 10 THEN substr({t}, 10, 1) "
        f"WHEN NOT {dashed} AND length({t}) = 8 THEN substr({t}, 8, 1) ELSE '1' END AS INTEGER)"
    )
    jan4 = f"make_date({year}, 1, 4)"
    week_day = f"(({jan4}) - CAST(isodow({jan4}) - 1 AS INTEGER) + CAST(({week} - 1) * 7 + {day} - 1 AS INTEGER))"
    return f"""(CASE
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({t}, 1, 4) <> '0000' THEN TRY_CAST({t} AS DATE)
  WHEN regexp_full_match({t}, '[0-9]{{8}}') AND substr({t}, 1, 4) <> '0000'
    THEN TRY_CAST(substr({t}, 1, 4) || '-' || substr({t}, 5, 2) || '-' || substr({t}, 7, 2) AS DATE)
  WHEN regexp_full_match({t}, '[0-9]{{4}}(-W[0-9]{{2}}(-[1-7])?|W[0-9]{{2}}[1-7]?)') AND substr({t}, 1, 4) <> '0000'
       AND {week} BETWEEN 1 AND 53 AND weekofyear({week_day}) = {week} AND year({week_day}) <= 9999
    THEN {week_day}
END)"""


_NUMBER_RE = "[+-]?(([0-9](_?[0-9])*)(\\.([0-9](_?[0-9])*)?)?|\\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?"


def flagged_feed(feed: str = "customer_feed", run_date: str = "2026-07-12") -> str:
    """Every quality check of each landed record, as a DuckDB query."""
    return f"""
WITH t AS (
  SELECT source_file, line_no, landed_at, telefone_cliente,
         coalesce({stripped("cod_cliente")}, '') AS k, coalesce({stripped("nm_cliente")}, '') AS n,
         upper(coalesce({stripped("tp_pessoa")}, '')) AS tp, coalesce({stripped("dt_atualizacao")}, '') AS u,
         coalesce({stripped("dt_nascimento_cliente")}, '') AS b, coalesce({stripped("vl_renda")}, '') AS r,
         coalesce({stripped("telefone_cliente")}, '') AS ph
  FROM {feed}
), p AS (
  SELECT *, {iso_date("u")} AS ud, {iso_date("b")} AS bd,
         CASE WHEN regexp_full_match(r, '{_NUMBER_RE}') OR regexp_full_match(lower(r), '[+-]?(inf|infinity|nan)')
              THEN TRY_CAST(replace(r, '_', '') AS DOUBLE) END AS rv
  FROM t
), q AS (
  SELECT *, coalesce(strftime(ud, '%Y%m%d'), '') AS part FROM p
), f AS (
  SELECT source_file, line_no, landed_at, telefone_cliente, k, n, tp, u, b, r, ph, part, ud, bd,
         list_filter([CASE WHEN k = '' THEN 'cod_cliente' END, CASE WHEN n = '' THEN 'nm_cliente' END,
                      CASE WHEN b = '' THEN 'dt_nascimento_cliente' END, CASE WHEN u = '' THEN 'dt_atualizacao' END,
                      CASE WHEN tp = '' THEN 'tp_pessoa' END, CASE WHEN r = '' THEN 'vl_renda' END,
                      CASE WHEN ph = '' THEN 'num_telefone_cliente' END, CASE WHEN part = '' THEN 'anomesdia' END],
                     lambda x: x IS NOT NULL) AS missing_fields,
         regexp_full_match(ph, '\\([0-9]{{2}}\\)[0-9]{{5}}-[0-9]{{4}}') AS phone_ok,
         (n <> '' AND n = upper(n)) AS name_ok,
         tp IN ('PF', 'PJ') AS type_ok,
         ud IS NOT NULL AS update_ok,
         bd IS NOT NULL AS birth_parses,
         coalesce(bd <= DATE '{run_date}', false) AS birth_ok,
         coalesce(rv >= 0 AND NOT isnan(rv), false) AS income_ok,
         regexp_full_match(part, '[0-9]{{8}}') AS partition_ok
  FROM q
)
SELECT *, (len(missing_fields) = 0 AND phone_ok AND name_ok AND type_ok AND update_ok AND birth_parses
           AND income_ok AND partition_ok) AS valid
FROM f
"""


def age(birth: str, run_date: str = "2026-07-12") -> str:
    """Completed years on the run date."""
    y, m, d = (int(x) for x in run_date.split("-"))
    return f"({y} - year({birth}) - CASE WHEN {m * 100 + d} < month({birth}) * 100 + day({birth}) THEN 1 ELSE 0 END)"


def rounded_mean(total: str, count: str) -> str:
    """Mean of non-negative integers rounded half up to two decimals."""
    return f"CASE WHEN {count} > 0 THEN ((200 * {total} + {count}) // (2 * {count})) / 100.0 END"
