"""String cleaning and normalisation for raw cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    initcap,
    lit,
    lower,
    regexp_replace,
    when,
)

# Missing-value tokens, matched before stripping. These are the defaults of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Legal entity suffixes, ignored when comparing company names.
LEGAL_SUFFIXES = ("inc", "llc", "co", "corp", "ltd", "company", "lp")

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def normalize_missing(cell: Column, fill: str | None = None) -> Column:
    """Replace nulls and missing-value tokens with ``fill`` (null by default)."""
    non_missing = when(~cell.isin(*MISSING_TOKENS), cell)
    return non_missing if fill is None else non_missing.otherwise(fill)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return coalesce(col(column) != "", lit(False))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters: ``o'BRIEN-smith`` becomes ``O'Brien-Smith``."""
    # initcap only starts a word after a space, so insert a temporary one before each run.
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def to_lower_alphanumeric(text: Column) -> Column:
    """Lowercase the text and remove non-alphanumeric characters, for loose name matching."""
    return regexp_replace(lower(text), f"[^{_WORD_CHARACTERS}]+", "")


def company_core(name: Column) -> Column:
    """A name without case, punctuation and legal form: ``Acme Oil, Inc.`` is ``acmeoil``."""
    suffix_pattern = f"(?<![{_WORD_CHARACTERS}])(?:{'|'.join(LEGAL_SUFFIXES)})(?![{_WORD_CHARACTERS}])"
    return to_lower_alphanumeric(regexp_replace(lower(name), suffix_pattern, ""))
