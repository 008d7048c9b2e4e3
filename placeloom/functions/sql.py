"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Mapping

LiteralValue = str | int | float | None


def literal(value: LiteralValue) -> str:
    """Format a Python value as an SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def one_of(expression: str, values: Iterable[LiteralValue]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_lookup(
    expression: str, mapping: Mapping[str, LiteralValue], default: LiteralValue = None
) -> str:
    """Build a CASE expression that looks up `expression` in a small constant mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def named_struct(**fields: str) -> str:
    """Build a `named_struct` expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )
