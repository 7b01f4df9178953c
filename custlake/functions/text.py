"""Text helpers: Unicode-aware trimming and blank tests.

Spark's ``trim`` only removes ASCII spaces, while landed files carry tabs,
line breaks, no-break spaces and other Unicode separators at the ends of
values. ``strip_ws`` removes every character listed in ``WHITESPACE`` from
both ends with ``btrim``, which runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace at the ends of a value: the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, the information
# separators U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. U+200B is deliberately absent.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; inner characters are kept."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming; never NULL."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def text_hash(c: Column | str) -> Column:
    """64-bit hash of the value in upper case without padding; NULL when it is blank."""
    text = F.upper(strip_ws(c))
    return F.when(text != "", F.xxhash64(text))


def names_where(pairs: list[tuple[Column, str]]) -> Column:
    """Array of the names whose condition is true, in the given order.

    Built with ``concat_ws`` and ``split`` (both code-generated) rather than
    ``array_compact``, which Spark evaluates as an interpreted higher-order
    function. Names must not contain commas.
    """
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
