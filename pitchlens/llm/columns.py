"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only letter beyond ASCII that lower() turns into an ASCII letter.
KELVIN_SIGN = "K"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, gap: str) -> Column:
    """Lower-case words of ``text``: what lies between matches of the pattern ``gap``.

    Words with ASCII letters compare as if only A to Z had been lowered. A
    null text has no words.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("κ")))
    return F.array_remove(F.split(lowered, gap), "")
