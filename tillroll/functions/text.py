"""Column functions for the text cells of an export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tillroll.rules import NULL_TOKENS

# An optional minus, digits, and an optional fraction of digits; nothing after, not even a line break.
NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True for null, empty text, or a cell equal to a null token."""
    c = _col(c)
    return c.isNull() | (c == "") | c.isin(list(tokens))


def blank_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell, or null when it is blank."""
    return F.when(~is_blank(c, tokens), _col(c))


def strip_apostrophes(c: Column | str) -> Column:
    """Removes every apostrophe; exports guard negative numbers with one."""
    return F.translate(_col(c), "'", "")


def is_numeral(c: Column | str) -> Column:
    """True when the text is a plain decimal numeral such as -12.50."""
    return _col(c).rlike(NUMERAL_PATTERN)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Numeral text as a decimal; null when it does not fit."""
    return _col(c).try_cast(DecimalType(precision, scale))


def truncated_int(c: Column | str) -> Column:
    """Integer part of a numeral, i.e. the number truncated toward zero.

    Reading the digits before the point avoids rounding through a binary or
    short decimal type: 0.9996 gives 0 and -0.5 gives 0.
    """
    return F.regexp_extract(_col(c), r"^(-?[0-9]+)", 1).try_cast(IntegerType())


def name_key(c: Column | str) -> Column:
    """Text with white space trimmed, inner runs as one space, lower case.

    Used to compare hand-typed names whatever their case and spacing.
    """
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
