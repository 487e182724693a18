"""The cell budget, which limits the size of a single run.

A run that exceeds the budget is capped at `max_cells / (columns + 1)` rows, rounded half to even. This is below the
largest row count that fits the budget: with six columns, 16,666 rows are allowed but 16,667 are reduced to 14,286.
"""

from fractions import Fraction

MAX_CELLS = 100_000


def cap_rows(columns: int, rows: int, max_cells: int = MAX_CELLS) -> int:
    """Return `rows` if the table fits the cell budget, otherwise the capped row count."""
    return (
        rows if columns * rows <= max_cells else round(Fraction(max_cells, columns + 1))
    )


def over_budget_sql(columns: str, rows: str, max_cells: int = MAX_CELLS) -> str:
    """Return a SQL predicate for whether columns x rows exceeds the budget, using division to avoid 64-bit overflow."""
    return f"({rows} > {max_cells} DIV greatest({columns}, 1))"


def cap_rows_sql(columns: str, rows: str, max_cells: int = MAX_CELLS) -> str:
    """Return the SQL equivalent of `cap_rows`."""
    capped_rows = f"bigint(rint(try_divide({max_cells}, {columns} + 1)))"
    return f"IF({over_budget_sql(columns, rows, max_cells)}, {capped_rows}, {rows})"
