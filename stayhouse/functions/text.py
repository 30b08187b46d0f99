"""Helpers for cleaning and parsing free text: names, flags, prices, ratings and URLs."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITESPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

TRUE_PATTERN = r"(?i)\A *(true|1) *\z"
FALSE_PATTERN = r"(?i)\A *(false|0) *\z"

# No character at or above this code point decomposes into an ASCII letter.
_LATIN_CODE_POINT_LIMIT = 0x2200


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def collapse_spaces(text: Column | str) -> Column:
    """Collapse and trim whitespace as a browser would, returning null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it. Accents are preserved."""
    return F.lower(strip(name))


@cache
def _build_accent_map() -> dict[str, str]:
    chars = (chr(code_point) for code_point in range(0x80, _LATIN_CODE_POINT_LIMIT))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in chars}
    return {char: base for char, base in base_chars.items() if "a" <= base <= "z"} | {
        "đ": "d"
    }


def fold_name(name: Column | str) -> Column:
    """Normalize a name to a-z and 0-9 so that matching ignores case, accents, spaces and punctuation."""
    accent_map = _build_accent_map()
    unaccented = F.translate(
        F.lower(name), "".join(accent_map), "".join(accent_map.values())
    )
    return F.regexp_replace(unaccented, "[^a-z0-9]+", "")


def match_first_keyword(text: Column, keywords: Mapping[str, object]) -> Column:
    """Return the value of the first key in `keywords` that the text contains, or null if none matches."""
    return F.coalesce(
        *(F.when(text.contains(keyword), value) for keyword, value in keywords.items())
    )


def parse_flag(text: Column | str) -> Column:
    """Parse 'true'/'1' and 'false'/'0' as booleans, ignoring case and padding; otherwise return null."""
    return F.when(F.rlike(text, F.lit(TRUE_PATTERN)), True).when(
        F.rlike(text, F.lit(FALSE_PATTERN)), False
    )


def digits_only(text: Column | str) -> Column:
    """All ASCII digits run together, as in 'VND 2.500.000'; null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def parse_rating(text: Column | str) -> Column:
    """Extract the first decimal number, normalizing a decimal comma to a dot. Integers are ignored."""
    return F.translate(
        F.regexp_substr(text, F.lit("(?<![0-9])[0-9]++[.,][0-9]+")), ",", "."
    )


def normalize_url(href: Column | str, base_url: str) -> Column:
    """Strip the query string and prepend `base_url` if the link starts with '/'. Return null if empty."""
    path = F.substring_index(href, "?", 1)
    return F.when(path.startswith("/"), F.concat(F.lit(base_url), path)).otherwise(
        null_if_empty(path)
    )


def concat_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the labels whose SQL condition is true, comma-separated and in order, or '' if none match."""
    label_exprs = (
        f", IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return F.expr(f"concat_ws(','{''.join(label_exprs)})")


def row_json(columns: Iterable[str]) -> Column:
    """Serialize the columns to a JSON object. Two rows produce the same JSON if and only if their values are equal."""
    return F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, for comparing wide rows without shuffling them."""
    return F.unhex(F.sha2(row_json(columns), 256))


def row_key(columns: Iterable[str]) -> Column:
    """Build a human-readable key by joining the values with '|'. Nulls become empty strings."""
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in columns)), "|", ""
    )
