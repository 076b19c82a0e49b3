"""Trimming, matching and lenient parsing of text."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    decode,
    get,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    try_element_at,
    when,
)

from siftwell.functions.columns import any_of

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE]{INTEGER})?"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. False for null."""
    return coalesce(text.rlike(r"\P{IsWhite_Space}"), lit(False))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case. Null is treated as empty."""
    lowercase_text = lower(coalesce(text, lit("")))
    return any_of(lowercase_text.contains(phrase.lower()) for phrase in phrases)


def cast_matching(
    text: Column, pattern: str, data_type: str, padding: str = ""
) -> Column:
    """Cast text that fully matches ``pattern`` with ``padding`` on both sides; otherwise return null.

    ``try_cast`` alone is too permissive: it accepts ``6d``, ``NaN`` and padded text as numbers.
    """
    matches = regexp_extract_all(text, lit(rf"\A{padding}({pattern}){padding}\z"))
    return get(matches, 0).try_cast(data_type)


def parse_amount(text: Column, symbols: str) -> Column:
    """Parse a finite number after removing ``symbols`` and surrounding whitespace. Return null if invalid."""
    for symbol in symbols:
        text = replace(text, lit(symbol))
    amount = cast_matching(
        text, SCIENTIFIC_PATTERN, "double", padding=r"\p{IsWhite_Space}*+"
    )
    return nullif(nullif(amount, lit(math.inf)), lit(-math.inf))


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the text in ``mapping`` by exact match, returning null for unknown keys."""
    lookup = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(lookup, text)


def detect_charset(body: Column) -> Column:
    """Return ``UTF-8`` if the bytes are valid UTF-8, otherwise ``ISO-8859-1``, which can decode any bytes."""
    is_utf8 = is_valid_utf8(body.cast("string"))
    return when(is_utf8, "UTF-8").when(body.isNotNull(), "ISO-8859-1")


def decode_body(body: Column) -> Column:
    """Decode bytes using the charset reported by :func:`detect_charset`."""
    as_utf8 = body.cast("string")
    return when(is_valid_utf8(as_utf8), as_utf8).otherwise(decode(body, "ISO-8859-1"))
