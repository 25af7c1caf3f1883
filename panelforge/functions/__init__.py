"""Column-level helpers: number parsing, text keys and header cleaning."""

from panelforge.functions.names import clean_name, clean_name_column, clean_names
from panelforge.functions.numbers import (
    is_whole_number,
    parse_decimal,
    parse_whole_number,
    safe_ratio,
)
from panelforge.functions.text import name_key, remove_all, remove_first, strip_suffix, title_case

__all__ = [
    "clean_name",
    "clean_name_column",
    "clean_names",
    "is_whole_number",
    "parse_decimal",
    "parse_whole_number",
    "safe_ratio",
    "name_key",
    "remove_all",
    "remove_first",
    "strip_suffix",
    "title_case",
]
