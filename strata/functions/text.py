"""Text cleansing: trimming, title case and the code tables of the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marital status codes of the CRM (case-sensitive, after trimming).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
MARITAL_DEFAULT = "Unknown"

# Product line codes of the CRM (case-sensitive, after trimming).
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Sport", "T": "Touring"}
PRODUCT_LINE_DEFAULT = "Unknown product line"

# Gender codes shared by the CRM and the ERP (case-sensitive, after trimming).
GENDER = {"F": "Female", "M": "Male"}

# Country aliases, matched on the upper-cased trimmed value.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# A word starts after any character that is neither a letter nor a digit.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def title_case(c) -> Column:
    """Upper-case the first character of every run of letters or digits, lower-case the rest.

    Unlike ``initcap``, a word also starts after punctuation, so ``guinea-bissau``
    becomes ``Guinea-Bissau`` and ``n/a`` becomes ``N/A``. Works for any script.
    NULL stays NULL and '' stays ''.
    """
    pieces = F.split(_col(c), _WORD_BREAK, -1)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def decode(c, mapping: dict, default: str | None) -> Column:
    """Case-sensitive lookup of the trimmed value; anything else, NULL included, gets ``default``."""
    t = trim_spaces(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(t == code, F.lit(label)) if expr is None else expr.when(t == code, F.lit(label))
    return expr.otherwise(F.lit(default))


def marital_status(c) -> Column:
    return decode(c, MARITAL_STATUS, MARITAL_DEFAULT)


def product_line(c) -> Column:
    return decode(c, PRODUCT_LINE, PRODUCT_LINE_DEFAULT)


def standardize_gender(c) -> Column:
    """Trimmed F or M become Female or Male; other text is title-cased; blank becomes NULL."""
    t = trim_spaces(c)
    expr = None
    for code, label in GENDER.items():
        expr = F.when(t == code, F.lit(label)) if expr is None else expr.when(t == code, F.lit(label))
    return expr.otherwise(F.nullif(title_case(t), F.lit("")))


def standardize_country(c) -> Column:
    """Aliases (case-insensitive) become the country name; other text is title-cased; blank becomes NULL."""
    t = trim_spaces(c)
    u = F.upper(t)
    expr = None
    for alias, name in COUNTRY_ALIASES.items():
        expr = F.when(u == alias, F.lit(name)) if expr is None else expr.when(u == alias, F.lit(name))
    return expr.otherwise(F.nullif(title_case(t), F.lit("")))
