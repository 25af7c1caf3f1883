"""Parsing text into numbers, and guarded arithmetic.

Spark's ``cast`` throws on junk under ANSI mode, and ``try_cast`` accepts forms
such as ``1d`` or ``1f``.  Source files hold amounts as text with grouping
commas, padding and codes such as ``W`` (withheld) or ``(NA)``, so each parser
first checks the text against an explicit pattern and only then casts.  All of
these are built-in column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.text import remove_all

# Optional sign, digits, optional fraction (or a bare fraction such as ".5").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Optional sign and digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, grouping: bool = True) -> Column:
    """Text to double: trimmed, grouping commas dropped, then a plain decimal.

    ``" 1,234.5 "`` gives 1234.5; ``W``, ``NA``, empty text and null give null.
    """
    text = F.trim(_col(c))
    if grouping:
        text = remove_all(text, ",")
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed text holding an optional sign and digits, as a double; else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.cast("double"))


def is_whole_number(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign and digits; false for null."""
    return F.coalesce(F.trim(_col(c)).rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale``; null when the denominator is 0 or null."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return ratio * F.lit(scale) if scale != 1.0 else ratio
