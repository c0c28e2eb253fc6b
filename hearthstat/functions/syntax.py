"""Helpers for rendering Python values and collections as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(value: str | int | float) -> str:
    """Render a string, integer or finite double as a SQL literal without loss of precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def array_literal(values: Iterable) -> str:
    """Render values as a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable) -> str:
    """Build an ``IN`` predicate over a list of literals."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def case_when(cases: Iterable[tuple[str, str]]) -> str:
    """Build a ``CASE`` expression from (condition, value) pairs. The last pair is used as the ``ELSE`` branch."""
    *when_cases, (_, else_value) = cases
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in when_cases
    )
    return f"CASE {branches} ELSE {else_value} END" if when_cases else f"({else_value})"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of aliases to expressions."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
