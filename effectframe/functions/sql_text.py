"""Helpers for formatting Spark SQL identifiers and literals.

Code that builds hundreds of expressions, such as a model grid, writes them as SQL: a string takes one JVM call, whereas
the equivalent Column tree takes one per node.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a finite value as a full-precision DOUBLE literal; a bare ``0.25`` would be parsed as a DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
