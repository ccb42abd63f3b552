"""Text helpers: Unicode-aware stripping, strict number parsing, word repeats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"

# The same characters listed out, for Spark's character-set trim: tab, line
# feed, vertical tab, form feed, carriage return, U+001C..U+001F, space,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_ANY_WS = rf"(?U){WS_CLASS}"

# A finite decimal: optional sign, digits with an optional fraction (or a
# leading dot), an optional exponent, outer white space allowed. Rejects
# nan, inf, digit separators such as 1_000 and comma decimals such as 12,50.
_DECIMAL = rf"(?U)^{WS_CLASS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{WS_CLASS}*\z"

# Consecutive repeats of a word, ignoring case: a word, then one or more
# groups of non-word characters followed by the same word. The possessive
# quantifier keeps very long runs from exhausting the regex stack. Words are
# letters, digits and underscores; Java's own class has other joining marks too.
_W = r"\p{L}\p{N}_"
_REPEATED_WORD = rf"(?iU)(?<![{_W}])([{_W}]+)(?:[^{_W}]+\1(?![{_W}]))++"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col: str | Column) -> Column:
    """Remove outer Unicode white space (tabs, CR, NBSP and the like)."""
    return F.trim(_c(col), F.lit(WS_CHARS))


def remove_whitespace(col: str | Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(_c(col), _ANY_WS, "")


def is_finite_decimal(col: str | Column) -> Column:
    """True when the text is a finite decimal number (see module notes)."""
    c = _c(col)
    parsed = ustrip(c).try_cast("double")
    return (
        c.rlike(_DECIMAL)
        & parsed.isNotNull()
        & ~F.isnan(parsed)
        & (F.abs(parsed) != F.lit(float("inf")))
    )


def parse_decimal(col: str | Column) -> Column:
    """The text as a double when it is a finite decimal, else null."""
    c = _c(col)
    return F.when(is_finite_decimal(c), ustrip(c).try_cast("double"))


def collapse_repeated_words(col: str | Column) -> Column:
    """Keep the first spelling of each run of a repeated word (case-insensitive)."""
    return F.regexp_replace(_c(col), _REPEATED_WORD, "$1")
