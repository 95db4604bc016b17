"""White space, blank handling and exact rounding as Spark column expressions.

Postings mix ASCII spaces with NBSP and ideographic spaces (U+3000), so
"white space" here always means the full Unicode set, the same set that
Python's ``str.isspace`` accepts.  The class is written with ``\\x{..}``
escapes, which both Java regular expressions (Spark) and RE2 (DuckDB)
understand, so one pattern serves the jobs and their SQL checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as str.isspace() defines it: \t \n \v \f \r, the
# information separators U+001C-U+001F, space, NEL, NBSP, U+1680,
# U+2000-U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
WS_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_CHARS = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), rf"{WS_CLASS}+", " ")


def blank_as_null(c: str | Column) -> Column:
    """Strip white space; an empty result becomes NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c: str | Column) -> Column:
    """True when NULL or only white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: str | Column, den: str | Column, digits: int = 1,
                  scale: int = 100) -> Column:
    """``round(scale * num / den, digits)`` rounded half up from the exact ratio.

    Computed on integers so that 1.05 never becomes 1.0 through binary
    floating point; NULL when the denominator is 0 or NULL.
    """
    n = col_of(num).cast("long")
    d = col_of(den).cast("long")
    p = 10 ** digits
    q = int_div(n * (2 * scale * p) + d, d * 2)
    neg = int_div(-n * (2 * scale * p) + d, d * 2)
    value = F.when(n >= 0, q).otherwise(-neg)
    return F.when(d > 0, value / F.lit(float(p)))


def mean_half_up(total: str | Column, count: str | Column, digits: int = 1) -> Column:
    """Mean ``total / count`` rounded half up (away from zero) to ``digits``."""
    return ratio_half_up(total, count, digits, scale=1)


def domain_position(c: str | Column, domain: list[str]) -> Column:
    """1-based position in an ordered domain; values outside it sort after."""
    c = col_of(c)
    expr = F.lit(len(domain) + 1)
    for i, v in reversed(list(enumerate(domain, start=1))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr
