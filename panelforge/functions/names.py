"""Header cleaning: raw source headers to unique lower snake-case names.

Rules, applied in order:

1. a non-breaking space is a space;
2. ``%`` becomes `` percent ``;
3. a break goes between a lower-case letter or digit and an upper-case letter;
4. letters are lower-cased;
5. each run of characters other than ``a-z`` and ``0-9`` becomes ``_``;
6. leading and trailing ``_`` are removed;
7. a name starting with a digit gets ``x`` in front, and an empty name becomes ``x``;
8. within one header, the second and later uses of a name get ``_2``, ``_3``, ...

``clean_name`` works on a Python string (headers read on the driver are a few
dozen names); ``clean_name_column`` is the same rule as a Spark expression, for
headers that arrive as data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CASE_BREAK = re.compile(r"([a-z0-9])([A-Z])")
_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def clean_name(raw: str | None) -> str:
    """Rules 1-7 for one header."""
    text = (raw or "").replace("\u00a0", " ").replace("%", " percent ")
    text = _CASE_BREAK.sub(r"\1_\2", text).lower()
    text = _NON_ALNUM.sub("_", text).strip("_")
    if not text:
        return "x"
    return "x" + text if text[0].isdigit() else text


def clean_names(raw_names: Iterable[str | None]) -> list[str]:
    """Rules 1-8 for a whole header, in position order."""
    seen: dict[str, int] = {}
    out = []
    for raw in raw_names:
        name = clean_name(raw)
        seen[name] = seen.get(name, 0) + 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out


def clean_name_column(c: Column | str) -> Column:
    """Rules 1-7 as a Spark column expression."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.replace(F.coalesce(col, F.lit("")), F.lit("\u00a0"), F.lit(" "))
    text = F.replace(text, F.lit("%"), F.lit(" percent "))
    text = F.lower(F.regexp_replace(text, "([a-z0-9])([A-Z])", "$1_$2"))
    text = F.regexp_replace(F.regexp_replace(text, "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return (
        F.when(text == "", F.lit("x"))
        .when(text.rlike("^[0-9]"), F.concat(F.lit("x"), text))
        .otherwise(text)
    )
