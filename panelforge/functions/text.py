"""Text keys and string edits used to match entities across sources.

Sources spell the same county differently (``SAN ALALALAL``, ``San Alalalal ``),
so joins compare a normalised key rather than the raw text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Match key for names: outer blanks removed and letters lower-cased."""
    return F.lower(F.trim(_col(c)))


def strip_suffix(c: Column | str, suffix: str) -> Column:
    """Remove ``suffix`` once from the end of the text, if it is there."""
    return F.regexp_replace(_col(c), re.escape(suffix) + "$", "")


def remove_first(c: Column | str, pattern: str) -> Column:
    """Delete the first match of the regular expression ``pattern``."""
    return F.regexp_replace(_col(c), "(?s)^(.*?)(?:" + pattern + ")", "$1")


def remove_all(c: Column | str, pattern: str) -> Column:
    """Delete every match of the regular expression ``pattern``."""
    return F.regexp_replace(_col(c), pattern, "")


def title_case(c: Column | str) -> Column:
    """Trimmed text with each word capitalised and the rest lower-cased.

    Words are separated by blanks; a letter after a hyphen also starts a word,
    so ``MIAMI-DADE`` becomes ``Miami-Dade``.
    """
    parts = F.split(F.trim(_col(c)), "-")
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "-")
