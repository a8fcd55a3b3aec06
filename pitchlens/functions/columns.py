"""Column expressions shared by the queries.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlens.schema import POTENTIAL_THRESHOLD

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A typed player reference: ASCII digits, optionally followed by ".0".
PLAYER_REF_PATTERN = r"^[0-9]+(\.0)?\z"
# Position lists split at a comma and any white space that follows it.
POSITION_SEPARATOR = r",\s*"
# White space trimmed from a typed player reference.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the blank-trimmed text is a decimal number, NULL for NULL input."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_money(c: str | Column) -> Column:
    """Money text trimmed of blanks and read as a double; NULL, blank or other text gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def money_unparsed(c: str | Column) -> Column:
    """True when money text is neither NULL, blank nor a number."""
    text = F.trim(_col(c))
    return text.isNotNull() & (text != "") & ~text.rlike(NUMBER_PATTERN)


def position_tokens(c: str | Column = "player_positions") -> Column:
    """Position list split at each comma and the white space after it; nothing else trimmed."""
    return F.split(_col(c), POSITION_SEPARATOR, -1)


def parse_player_ref(c: str | Column = "player_ref") -> Column:
    """Player id typed by a user: trimmed ASCII digits with an optional ".0"; else NULL."""
    text = F.btrim(_col(c), F.lit(WHITE_SPACE))
    digits = F.regexp_replace(text, r"\.0$", "")
    return F.when(text.rlike(PLAYER_REF_PATTERN), digits.try_cast("bigint"))


def normalise_route(c: str | Column = "route") -> Column:
    """Request route in lower case, so "/Data" and "/data" are one route."""
    return F.lower(_col(c))


def potential_flag(c: str | Column = "prediction", threshold: float = POTENTIAL_THRESHOLD) -> Column:
    """1 when a predicted league level is at most the threshold, 0 above it, NULL for NULL."""
    p = _col(c)
    return F.when(p <= threshold, F.lit(1)).when(p > threshold, F.lit(0)).cast("int")


def ratings_array(columns: list[str], null_as: float | None = 0.0) -> Column:
    """The given ratings as an ordered array of doubles, NULL replaced when asked."""
    items = [F.col(n).cast("double") for n in columns]
    if null_as is not None:
        items = [F.coalesce(x, F.lit(float(null_as))) for x in items]
    return F.array(*items)
