"""Column-level helpers. All are built-in Spark expressions apart from the
Unicode NFC step of :func:`normalize_name`, which is a vectorised UDF."""

from ledgerlake.functions.cast import (
    as_bool, as_date, as_decimal, as_double, as_int, as_long, cast_declared, is_number,
    parse_rate, spark_type, strip, zero_fill,
)
from ledgerlake.functions.periods import indicator_code, parse_period_text, title_date
from ledgerlake.functions.text import (
    DEFAULT_BANK_ALIASES, LEGAL_FORM_WORDS, PRODUCT_CATEGORY_RULES, classify_keywords,
    clean_code, contains_any, embedded_number, heading_value, is_blank, map_alias,
    normalize_name,
)

__all__ = [
    "as_bool", "as_date", "as_decimal", "as_double", "as_int", "as_long", "cast_declared",
    "is_number", "parse_rate", "spark_type", "strip", "zero_fill", "indicator_code",
    "parse_period_text", "title_date", "DEFAULT_BANK_ALIASES", "LEGAL_FORM_WORDS",
    "PRODUCT_CATEGORY_RULES", "classify_keywords", "clean_code", "contains_any",
    "embedded_number", "heading_value", "is_blank", "map_alias", "normalize_name",
]
