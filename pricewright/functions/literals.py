"""Format Python values as SQL literals, for expressions that embed many constants."""

from __future__ import annotations

import re
from collections.abc import Iterable

_NEEDS_ESCAPE = re.compile(r"[^A-Za-z0-9 &,./_-]")


def sql_double(value: float | None) -> str:
    """Return a double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_double_array(values: Iterable[float | None]) -> str:
    """Return SQL for an array of double literals, which may be empty."""
    return f"CAST(array({', '.join(map(sql_double, values))}) AS ARRAY<DOUBLE>)"


def sql_string(text: str) -> str:
    """Return a string literal with all special characters escaped."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match[0]):08x}", text) + "'"


def sql_string_array(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals, which may be empty."""
    return f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)"
