"""Lenient reading of cell text into typed values.

Every function here takes a string Column and returns a typed Column; a value
that does not have the expected shape becomes null and never raises, also
under ANSI mode. Shapes are checked with a regular expression first because
Spark's own casts accept more than plain numbers (``12d``, ``NaN``, ``inf``)
and read ``45000`` as a year when cast to a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tabs, newlines, spaces of any width, no-break spaces.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

_INT_SHAPE = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DOUBLE_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

TRUE_WORDS = ("true", "True", "1")
FALSE_WORDS = ("false", "False", "0")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends; inner spaces and newlines stay."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def as_int(c) -> Column:
    """Digits with an optional sign, or a decimal whose fraction is zero."""
    s = strip(c)
    return F.when(s.rlike(_INT_SHAPE),
                  F.regexp_replace(s, r"\.0*$", "").try_cast("int"))


def as_long(c) -> Column:
    s = strip(c)
    return F.when(s.rlike(_INT_SHAPE),
                  F.regexp_replace(s, r"\.0*$", "").try_cast("bigint"))


def as_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal notation, rounded half away from zero to ``scale``
    places; null when the integer part does not fit."""
    s = strip(c)
    return F.when(s.rlike(_DECIMAL_SHAPE),
                  s.try_cast(f"decimal({precision},{scale})"))


def as_double(c) -> Column:
    """Plain decimal or exponent notation only."""
    s = strip(c)
    return F.when(s.rlike(_DOUBLE_SHAPE), s.try_cast("double"))


def as_date(c) -> Column:
    """ISO when the text starts ``yyyy-MM-dd`` (any time part ignored), else a
    day-first ``d/M/yyyy`` optionally followed by a time; impossible dates
    give null."""
    s = strip(c)
    day_first = F.regexp_extract(s, _DAY_FIRST, 1)
    return (F.when(s.rlike(_ISO_DATE_PREFIX),
                   F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
            .when(day_first != "", F.try_to_date(day_first, "d/M/yyyy")))


def as_bool(c) -> Column:
    s = strip(c)
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))


def is_number(c) -> Column:
    """True when the text (after stripping) reads as a plain or exponent number."""
    return strip(c).rlike(_DOUBLE_SHAPE)


def zero_fill(c, precision: int = 18, scale: int = 2) -> Column:
    """A decimal amount where null or non-numeric text counts as zero."""
    return F.coalesce(as_decimal(c, precision, scale),
                      F.lit(0).cast(f"decimal({precision},{scale})"))


def parse_rate(c) -> Column:
    """Interest-rate text: drop ``%``, read ``,`` as the decimal point, parse.
    The value is not divided by 100 (``5,5%`` gives 5.5)."""
    t = strip(F.translate(F.regexp_replace(col_of(c), "%", ""), ",", "."))
    return F.when(t.rlike(_DECIMAL_SHAPE), t.try_cast("double"))


def cast_declared(c, declared: str) -> Column:
    """Cast text by a declared column type (``varchar(n)``, ``text``,
    ``integer``, ``bigint``, ``numeric(p,s)``, ``float``, ``date``,
    ``boolean``). Text stays as read, untrimmed."""
    t = declared.strip().lower()
    if t.startswith("varchar") or t.startswith("char") or t == "text":
        return col_of(c)
    if t in ("integer", "int", "int4"):
        return as_int(c)
    if t in ("bigint", "int8"):
        return as_long(c)
    if t.startswith("numeric") or t.startswith("decimal"):
        p, s = numeric_shape(t)
        return as_decimal(c, p, s)
    if t in ("float", "double precision", "double", "real"):
        return as_double(c)
    if t == "date":
        return as_date(c)
    if t == "boolean":
        return as_bool(c)
    raise ValueError(f"unknown declared type {declared!r}")


def numeric_shape(declared: str) -> tuple[int, int]:
    t = declared.strip().lower()
    if "(" not in t:
        return 38, 18
    inner = t[t.index("(") + 1:t.index(")")]
    parts = [int(x) for x in inner.split(",")]
    return parts[0], parts[1] if len(parts) > 1 else 0


def spark_type(declared: str) -> str:
    """The Spark SQL type name for a declared column type."""
    t = declared.strip().lower()
    if t.startswith("varchar") or t.startswith("char") or t == "text":
        return "string"
    if t in ("integer", "int", "int4"):
        return "int"
    if t in ("bigint", "int8"):
        return "bigint"
    if t.startswith("numeric") or t.startswith("decimal"):
        p, s = numeric_shape(t)
        return f"decimal({p},{s})"
    if t in ("float", "double precision", "double", "real"):
        return "double"
    if t == "date":
        return "date"
    if t == "boolean":
        return "boolean"
    if t == "timestamp":
        return "timestamp_ntz"
    raise ValueError(f"unknown declared type {declared!r}")
