"""Helpers for safely building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Value = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote a column or view name, which may contain dots, spaces or backticks."""
    quoted_name = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted_name)})" if "${" in name else quoted_name


def name_list(names: Iterable[str]) -> str:
    """Build a comma-separated list of quoted names."""
    return ", ".join(map(quoted, names))


def aliased(expression: str, name: str) -> str:
    """Alias an expression with the given column name."""
    return f"{expression} AS {quoted(name)}"


def literal(value: Value) -> str:
    """Render a value as a SQL literal, escaping ``${`` to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def array_of(values: Iterable[Value]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def map_lookup(key: str, mapping: Mapping[str, Value]) -> str:
    """Look up ``key`` in a small map literal; null if the key is missing."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})" if mapping else "NULL"


def is_in(value: str, members: Iterable[Value]) -> str:
    """Build an ``IN`` predicate that, unlike plain SQL, accepts an empty list; null for null input."""
    members_sql = ", ".join(map(literal, members))
    return (
        f"({value} IN ({members_sql}))"
        if members_sql
        else f"if({value} IS NULL, NULL, false)"
    )


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regex. Unlike ``$``, this does not ignore a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(names: Iterable[str]) -> str:
    """Check whether all of the named columns are non-null."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in names)


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if conditions
        else f"string({literal(otherwise)})"
    )


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the labels of all true conditions as an array, in the given order."""
    labels = ", ".join(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(CAST(array({labels}) AS array<string>))"


def pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown so that downstream filters don't re-evaluate an expensive expression.

    Spark pushes a filter through a projection by inlining the projected expressions, but does not
    push one through a generator. A projection can contain only one such column.
    """
    return f"explode(array({expression}))"
