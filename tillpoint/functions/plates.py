"""Vehicle registration plates: normalisation and validation as column expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.text import remove_whitespace

# Letters allowed on a plate: the Cyrillic letters that have Latin look-alikes.
PLATE_LETTERS = "АВЕКМНОРСТУХ"

# The Latin letters that look like them, in the same order.
LATIN_LOOKALIKES = "ABEKMHOPCTYX"

# Letter, three digits, two letters, region of two or three digits; digits
# are any Unicode decimal digits.
PLATE_PATTERN = rf"(?U)^[{PLATE_LETTERS}]\d{{3}}[{PLATE_LETTERS}]{{2}}(\d{{2,3}})\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, built from the Unicode database."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def ascii_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def normalize_plate(col: str | Column) -> Column:
    """Remove every Unicode white-space character, then upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(remove_whitespace(c))


def latin_to_plate_letters(col: Column) -> Column:
    """Replace Latin letters that look like a plate's letters by these."""
    return F.translate(col, LATIN_LOOKALIKES, PLATE_LETTERS)


def plate_parts(col: str | Column) -> Column:
    """Struct ``(normalized, is_valid, plate_number, region)`` for a plate text."""
    norm = normalize_plate(col)
    region_text = ascii_digits(F.regexp_extract(norm, PLATE_PATTERN, 1))
    shape_ok = F.coalesce(norm.rlike(PLATE_PATTERN), F.lit(False))
    region_num = region_text.try_cast("int")
    region_ok = (
        ((F.length(region_text) == 2) & (region_num >= 1))
        | ((F.length(region_text) == 3) & ~region_text.startswith("0") & (region_num >= 101))
    )
    valid = shape_ok & F.coalesce(region_ok, F.lit(False))
    return F.struct(
        norm.alias("normalized"),
        valid.alias("is_valid"),
        F.when(valid, F.substring(norm, 1, 6)).alias("plate_number"),
        F.when(valid, region_num).alias("region"),
    )
