"""Cleaning and normalization of titles, dates and genre lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing text in logs and feature tables.
MISSING = "NOT AVAILABLE"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Maps lowercase accented Latin letters to their base letters.
_ACCENT_FOLD_MAP = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; by default, ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Strip whitespace and replace null or empty strings with the ``MISSING`` placeholder."""
    return F.coalesce(blank_to_null(strip(text)), F.lit(MISSING))


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``12d`` and ``1e999``."""
    number = F.when(
        text.rlike(rf"\A{_DECIMAL}(?:[eE][+-]?[0-9]+)?\z"), text.try_cast("double")
    )
    return F.when(F.abs(number) < float("inf"), number)


def release_year(date: Column | str) -> Column:
    """Parse the first four characters of a release date as a number, or return null."""
    year = F.substring(strip(date), 1, 4)
    return F.when(year.rlike(rf"\A{_DECIMAL}\z"), year.try_cast("double"))


def parse_genres(genres: Column | str) -> Column:
    """Parse genres into sorted, distinct names, e.g. ``"Sci-Fi| Action"`` into ``["action", "sci_fi"]``."""
    tokens = F.transform(F.split(F.coalesce(genres, F.lit("")), "[,|]"), strip)
    valid_tokens = F.filter(tokens, lambda token: ~token.isin("", MISSING))
    return F.sort_array(
        F.array_distinct(
            F.transform(
                valid_tokens, lambda name: F.translate(F.lower(name), "- ", "__")
            )
        )
    )


def title_words(title: Column | str) -> Column:
    """Tokenize a title into sorted, distinct, lowercase words with accents and punctuation removed."""
    normalized = F.translate(
        F.lower(title),
        "".join(_ACCENT_FOLD_MAP) + "'\u2019",
        "".join(_ACCENT_FOLD_MAP.values()),
    )
    words = F.regexp_extract_all(
        F.regexp_replace(normalized, r"[\u0300-\u036f]", ""),
        F.lit(r"[\p{L}\p{M}\p{N}]+"),
        0,
    )
    return F.sort_array(F.array_distinct(words))
