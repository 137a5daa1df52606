"""Column functions over codes and names: cleaning, aliasing, matching keys,
keyword categories and values read out of heading text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.cast import col_of, strip

# Default bank aliases: bank code as written in the bank list -> short code
# used by the deposit contracts.
DEFAULT_BANK_ALIASES: dict[str, str] = {
    "Agribank": "AGR",
    "HDBank": "HD",
    "LPBank": "LP",
    "VPBank": "VP",
    "Woori Bank": "Woori",
    "IVB": "IVB",
    "MB": "MB",
    "TPBank": "TP",
}

# Legal-form words removed from bank names before matching, in this order.
LEGAL_FORM_WORDS: tuple[str, ...] = (
    "ngân hàng", "tmcp", "tnhh", "mtv", "cổ phần", "thương mại", "đại chúng",
)

# Product categories: the first rule whose keyword occurs in the lower-cased
# product name wins; names matching none (or null) get DEFAULT_CATEGORY.
PRODUCT_CATEGORY_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("mdf",), "Ván MDF"),
    (("hdf",), "Ván HDF"),
    (("acrylic",), "Tấm Acrylic"),
    (("bản lề", "nắp", "titus"), "Phụ kiện"),
    (("ván",), "Ván các loại"),
    (("nẹp", "chỉ"), "Nẹp chỉ cạnh"),
    (("chi phí", "dịch vụ"), "Dịch vụ / Chi phí"),
)
DEFAULT_CATEGORY = "Khác"

# Words that mark total and subtotal rows.
TOTAL_WORDS: tuple[str, ...] = ("cộng", "tổng", "total")
PRODUCT_TOTAL_WORDS: tuple[str, ...] = ("tổng cộng", "tong cong")

ACCOUNT_HEADING_PATTERN = r"tài khoản:\s*([a-zA-Z0-9_]+)"


def clean_code(c) -> Column:
    """Strip Unicode white space at both ends and upper-case."""
    return F.upper(strip(c))


def map_alias(c, aliases: Mapping[str, str] = DEFAULT_BANK_ALIASES) -> Column:
    """Exact, case-sensitive alias lookup falling back to the code itself,
    upper-cased; null stays null."""
    c = col_of(c)
    mapped = None
    for key, value in aliases.items():
        mapped = (F.when(c == key, F.lit(value)) if mapped is None
                  else mapped.when(c == key, F.lit(value)))
    if mapped is None:
        return F.upper(c)
    return F.upper(mapped.otherwise(c))


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition (the one text step Spark has no function for)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_name(c, words: Sequence[str] = LEGAL_FORM_WORDS) -> Column:
    """Matching key for bank names: NFC, lower case, legal-form words removed
    anywhere, punctuation to spaces, runs of white space collapsed, trimmed.
    Null gives the empty string."""
    t = F.lower(nfc(col_of(c)))
    for w in words:
        t = F.replace(t, F.lit(w), F.lit(""))
    t = F.regexp_replace(t, r"(?U)[^\w\s]", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.coalesce(strip(t), F.lit(""))


def classify_keywords(c, rules=PRODUCT_CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """First keyword rule found in the lower-cased text, else ``default``."""
    low = F.lower(col_of(c))
    out = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            hit = low.contains(k)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.coalesce(out, F.lit(default)) if out is not None else F.lit(default)


def embedded_number(account, name, prefixes: Sequence[str] = ("1121", "1122")) -> Column:
    """For bank sub-accounts (account starting with one of ``prefixes``), the
    first run of digits in the account name, leading zeros kept."""
    acct = strip(account)
    cond = None
    for p in prefixes:
        hit = acct.startswith(p)
        cond = hit if cond is None else (cond | hit)
    digits = F.regexp_extract(col_of(name), r"[0-9]+", 0)
    return F.when(cond & (digits != ""), digits)


def heading_value(c, pattern: str = ACCOUNT_HEADING_PATTERN, starts: str = "tài khoản") -> Column:
    """Account number read from ledger heading text such as
    ``Tài khoản: 1111 - Tiền mặt``; null for any other text."""
    t = F.lower(strip(c))
    got = F.regexp_extract(t, pattern, 1)
    return F.when(t.startswith(starts) & (got != ""), F.upper(got))


def contains_any(c, words: Sequence[str]) -> Column:
    low = F.lower(col_of(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    return cond


def is_blank(c) -> Column:
    """Null, empty after stripping, or the text ``nan``."""
    s = strip(c)
    return col_of(c).isNull() | (s == "") | (F.lower(s) == "nan")
