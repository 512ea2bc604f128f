"""Quoting and escaping helpers for SQL fragments.

The loan tables are well over a hundred columns wide. Expressions that repeat for every column
are written as SQL strings, which Spark parses in one call; building them from `Column` objects
costs several calls into the JVM per operator, which adds up to seconds per plan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

# Quotes and backslashes end or alter a literal, and `$` would start a variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return (
        "'"
        + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", text)
        + "'"
    )


def string_literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(text_literal, values))


def double_literal(value: float | None) -> str:
    """Format a value as an SQL double without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(expressions: Iterable[str]) -> str:
    """Build an array of expressions, typed as `ARRAY<DOUBLE>` even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as `ARRAY<STRING>` even when empty."""
    return f"CAST(array({string_literal_list(values)}) AS ARRAY<STRING>)"


def string_at(values: Iterable[str], index_expr: str) -> str:
    """Build a zero-based index lookup into an array of string literals."""
    return f"{string_array(values)}[{index_expr}]"


def int_at(values: Iterable[int | None], index_expr: str) -> str:
    """Build a zero-based index lookup into an array of integer literals."""
    literals = ", ".join("NULL" if value is None else str(value) for value in values)
    return f"CAST(array({literals}) AS ARRAY<INT>)[{index_expr}]"
