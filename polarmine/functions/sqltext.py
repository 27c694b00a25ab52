"""Rendering Python values as Spark SQL literals.

Large inlined sets and maps are written as one SQL expression and parsed by
Spark in a single call, instead of building thousands of literal columns
one by one from Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def string_literal(value: str) -> str:
    """A Spark SQL string literal (backslash escapes, the default parser mode)."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r")
    escaped = escaped.replace("\t", "\\t")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_list(values: Iterable[str]) -> str:
    """Comma-separated string literals, for ``IN (...)`` lists."""
    return ", ".join(string_literal(v) for v in values)


def string_map(mapping: Mapping[str, str]) -> str:
    """A ``map(k1, v1, ...)`` expression with string keys and values."""
    keys = sorted(mapping)
    return "map(" + ", ".join(f"{string_literal(k)}, {string_literal(mapping[k])}" for k in keys) + ")"
