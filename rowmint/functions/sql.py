"""Helpers for quoting values and building SQL expressions."""

import datetime
import json
from collections.abc import Iterable, Mapping, Sequence

# The dollar sign is escaped because Spark substitutes ${...} before it parses a statement.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | datetime.date | list | tuple | None) -> str:
    """Convert a Python value to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def json_literal(value: object, data_type: str) -> str:
    """Encode a nested constant as a `from_json` call that the optimizer folds into a literal of `data_type`."""
    return f"from_json({literal(json.dumps(value, ensure_ascii=False, default=str))}, '{data_type}')"


def lookup(values: Sequence[str | int | None], index: str | int) -> str:
    """Return SQL for `values[index]` over a short list of constants. A NULL index yields NULL."""
    if isinstance(index, int):
        return literal(values[index])
    last_non_null = max(i for i, value in enumerate(values) if value is not None)
    element_type = "STRING" if isinstance(values[last_non_null], str) else "BIGINT"
    return f"get({json_literal(values[: last_non_null + 1], f'ARRAY<{element_type}>')}, {index})"


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def concat(parts: Iterable[str]) -> str:
    """Concatenate string expressions, or return an empty string literal if there are none."""
    parts = list(parts) or ["''"]
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def switch(
    expression: str, branches: Mapping[str | int, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that selects the branch whose key equals `expression`."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return (
        f"CASE {expression} {when_clauses} ELSE {otherwise} END"
        if branches
        else otherwise
    )


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the label of the first true condition, or NULL."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} END"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build a predicate that checks whether `expression` is in `values`."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def map_lookup(expression: str, mapping: Mapping[str, str | int]) -> str:
    """Return SQL that looks up `expression` in `mapping`, yielding NULL for a missing key."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {expression})" if pairs else "NULL"


def index_of(expression: str, values: Iterable[str]) -> str:
    """Return SQL for the zero-based index of `expression` in `values`, or NULL if it is absent."""
    return map_lookup(expression, {value: i for i, value in enumerate(values)})


def matches(expression: str, regex: str) -> str:
    """Build a predicate that checks whether `expression` fully matches `regex`."""
    anchored_regex = literal(rf"\A(?:{regex})\z")
    return f"({expression} RLIKE {anchored_regex})"


def strip_quotes(quoted: str) -> str:
    """Return SQL that removes the first and last character of `quoted`."""
    return f"substring({quoted}, 2, length({quoted}) - 2)"


def pushdown_barrier(**columns: str) -> str:
    """Build a select expression that adds `columns` and prevents downstream filters from re-evaluating them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    repeat an expensive parse. It does not push filters below a generator.
    """
    fields = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in columns.items()
    )
    return f"inline(array(named_struct({fields})))"
