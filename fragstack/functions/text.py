"""Text helpers that stay inside the JVM.

The statistics site renders every table row as text whose lines and
whitespace-separated tokens carry the values, so cleaning is mostly about
picking the i-th line or token and stripping white space the way Python's
``str.strip`` and ``str.split`` do. Spark's ``trim`` only removes spaces and
Java's ``\\s`` misses no-break spaces, so an explicit class is used.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a Java regex class.
WHITE_SPACE = (
    "[\\t\\n\\x{0b}\\x{0c}\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_OUTER_WHITE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), _OUTER_WHITE_SPACE, "")


def lines(c: Column | str) -> Column:
    """Split on newline, keeping empty pieces (Python ``str.split('\\n')``)."""
    return F.split(col_of(c), "\n", -1)


def tokens(c: Column | str) -> Column:
    """Split on runs of Unicode white space, without empty tokens."""
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(
        F.split(s, f"{WHITE_SPACE}+", -1)
    )


def piece(arr: Column, i: int) -> Column:
    """Zero-based element ``i`` of an array, negative counting from the end; NULL when absent."""
    if i >= 0:
        return F.get(arr, i)
    return F.try_element_at(arr, F.lit(i))


def line(c: Column | str, i: int) -> Column:
    return piece(lines(c), i)


def tok(c: Column | str, i: int) -> Column:
    return piece(tokens(c), i)


def last_field(c: Column | str, sep: str = "\t") -> Column:
    return F.substring_index(col_of(c), sep, -1)


def number_text(c: Column | str) -> Column:
    """Thousands commas removed and outer white space stripped."""
    return strip(F.replace(col_of(c), F.lit(","), F.lit("")))


def try_number(c: Column | str) -> Column:
    """A signed 64-bit integer, or NULL when the text is missing or not an integer."""
    s = number_text(c)
    return F.when(s.rlike("^[+-]?[0-9]+$"), try_cast(s, "bigint"))


def try_double(c: Column | str) -> Column:
    s = strip(c)
    return F.when(
        s.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        try_cast(s, "double"),
    )


def required(value: Column, what: str, row: Column) -> Column:
    """Fail the job, naming the row, when ``value`` is NULL."""
    return F.when(
        value.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} in row "), F.coalesce(row, F.lit("?")))),
    ).otherwise(value)


def number(c: Column | str, what: str, row: Column) -> Column:
    """Strict integer: a missing or malformed value fails the job."""
    return required(try_number(c), what, row)


# Named character references; the frequent ones come first because a map is searched in order.
_FREQUENT = ("amp", "lt", "gt", "quot", "apos", "nbsp")
_NAMED_ENTITIES = json.dumps({name: html5[f"{name};"] for name in _FREQUENT} | {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")})
_ENTITY_PIECES = "&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[a-zA-Z][a-zA-Z0-9]*;|[^&]+|&"


def _code_point_text(digits: Column, base: int) -> Column:
    """The character with that number; U+FFFD for zero, surrogates and numbers beyond Unicode."""
    code = F.conv(digits, base, 10).cast("bigint")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "utf-32")


def decode_entities(c: Column | str) -> Column:
    """Decode character references in one pass (``&amp;lt;`` gives ``&lt;``)."""
    s = col_of(c)
    named = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_piece(p: Column) -> Column:
        body = F.substring(p, 2, F.length(p) - 2)
        is_hex = p.startswith("&#x") | p.startswith("&#X")
        return (
            F.when(is_hex, _code_point_text(F.substring(body, 3, 6), 16))
            .when(p.startswith("&#"), _code_point_text(F.substring(body, 2, 7), 10))
            .when(p.startswith("&") & p.endswith(";") & (F.length(p) > 2),
                  F.coalesce(F.try_element_at(named, body), p))
            .otherwise(p)
        )

    decoded = F.array_join(F.transform(F.regexp_extract_all(s, F.lit(_ENTITY_PIECES), 0), decode_piece), "")
    return F.when(s.contains("&"), decoded).otherwise(s)


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that gives NULL instead of failing on malformed input."""
    return col_of(c).try_cast(to)
