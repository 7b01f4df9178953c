"""Plain-Python statements of the rules, used as brute-force references.

Each function handles one value or one small list of rows with the Python
standard library, independently of Spark, so tests can compare a Spark job's
output with a direct computation over the same small input.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

RUN_DATE = dt.date(2026, 7, 12)
WS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)
REQUIRED = [
    "cod_cliente",
    "nm_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
    "num_telefone_cliente",
    "anomesdia",
]
PHONE = re.compile(r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}")
WEEK = re.compile(r"[0-9]{4}(-W[0-9]{2}(-[1-7])?|W[0-9]{2}[1-7]?)")
_D = r"[0-9](_?[0-9])*"
NUMBER = re.compile(rf"[+-]?((({_D})(\.({_D})?)?|\.({_D}))([eE][+-]?({_D}))?|inf|infinity|nan)", re.IGNORECASE)


def strip(v):
    return None if v is None else v.strip(WS)


def iso_date(v):
    """Trimmed text as a date under the quality grammar, else None."""
    v = strip(v)
    if not v:
        return None
    if not (re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) or re.fullmatch(r"[0-9]{8}", v) or WEEK.fullmatch(v)):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def typed_int(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    x = int(v)
    return x if -(2**31) <= x < 2**31 else None


def typed_double(v):
    if v is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity", v):
        return float(v)
    return None


def typed_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def income_ok(v):
    v = strip(v)
    if not v or not NUMBER.fullmatch(v):
        return False
    x = float(v)
    return x == x and x >= 0


def completed_years(birth: dt.date, on: dt.date = RUN_DATE) -> int:
    return on.year - birth.year - (1 if (on.month, on.day) < (birth.month, birth.day) else 0)


def round_half_up(total: int, n: int):
    if n == 0:
        return None
    return ((200 * total + n) // (2 * n)) / 100.0


def verdict(row: dict, as_of: dt.date = RUN_DATE) -> dict:
    """Every check of one landed record (a dict of the feed's text columns)."""
    t = {k: (strip(v) if isinstance(v, str) else v) for k, v in row.items()}
    phone = t.get("num_telefone_cliente", t.get("telefone_cliente")) or ""
    update = iso_date(row.get("dt_atualizacao"))
    birth = iso_date(row.get("dt_nascimento_cliente"))
    given = t.get("anomesdia") or ""
    partition = given or (update.strftime("%Y%m%d") if update else "")
    values = dict(t, num_telefone_cliente=phone, anomesdia=partition)
    missing = [f for f in REQUIRED if not values.get(f)]
    name = t.get("nm_cliente") or ""
    flags = {
        "phone_ok": bool(PHONE.fullmatch(phone)),
        "name_ok": bool(name) and name == name.upper(),
        "type_ok": (t.get("tp_pessoa") or "").upper() in ("PF", "PJ"),
        "update_ok": update is not None,
        "birth_ok": birth is not None and birth <= as_of,
        "income_ok": income_ok(row.get("vl_renda")),
        "partition_ok": bool(re.fullmatch(r"[0-9]{8}", partition)),
    }
    valid = not missing and birth is not None and all(v for k, v in flags.items() if k != "birth_ok")
    return {
        "missing_fields": missing,
        **flags,
        "birth_parses": birth is not None,
        "valid": valid,
        "strict_valid": valid and flags["birth_ok"],
        "partition": partition,
    }


def duplicate_keys(rows: list[dict]) -> int:
    counts = Counter((strip(r["cod_cliente"]) or "") for r in rows)
    return sum(1 for n in counts.values() if n > 1)
