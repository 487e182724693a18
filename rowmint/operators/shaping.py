"""Prepare a DataFrame for export: flatten newlines, inject nulls and enforce the cell budget."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowmint.errors import SpecError
from rowmint.functions.budget import MAX_CELLS, cap_rows
from rowmint.functions.draws import DEFAULT_SEED, cell_seed, nulled
from rowmint.functions.layouts import flattened
from rowmint.functions.options import validate_null_percent
from rowmint.functions.sql import identifier
from rowmint.operators.columns import build_key_exprs
from rowmint.session import get_core_count


def flatten_newlines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each LF with a space and remove each CR in `columns` (all string columns by default)."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.selectExpr(
        *select_list_with_replacements(
            df, {name: flattened(identifier(name)) for name in columns}
        )
    )


def inject_nulls(
    df: DataFrame,
    null_percents: Mapping[str, float | str | None],
    key: str | Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set approximately the given percentage of values to NULL in each column in `null_percents`.

    Cells are selected based on the seed, the column and the row key, so columns are independent of each other.
    """
    key_exprs = build_key_exprs(df, key)
    nulled_exprs = {
        name: nulled(
            identifier(name),
            cell_seed(seed, name, *key_exprs),
            validate_null_percent(percent),
        )
        for name, percent in null_percents.items()
    }
    return df.selectExpr(*select_list_with_replacements(df, nulled_exprs))


def limit_cells(df: DataFrame, key: str, max_cells: int = MAX_CELLS) -> DataFrame:
    """Return `df` unchanged if it fits the cell budget; otherwise cap its row count, keeping the smallest keys."""
    row_count = df.count()
    row_limit = cap_rows(len(df.columns), row_count, max_cells)
    if row_limit == row_count:
        return df

    def limit_by_key(input_df: DataFrame) -> DataFrame:
        # Every partition sends its top N rows to a single task, so cap the partition count at the core count.
        return (
            input_df.coalesce(get_core_count(df.sparkSession))
            .orderBy(sort_key.asc_nulls_first())
            .limit(row_limit)
        )

    # Computing the cutoff from the key column alone lets the scan of the other columns skip nearly all row groups.
    sort_key = F.col(identifier(key))
    cutoff_key = limit_by_key(df.select(sort_key)).agg(F.max(sort_key)).first()[0]
    return limit_by_key(df.filter(sort_key.isNull() | (sort_key <= cutoff_key)))


def select_list_with_replacements(
    df: DataFrame, replacements: Mapping[str, str]
) -> list[str]:
    """Build a select list of all columns in their original order, substituting the expressions in `replacements`."""
    unknown_columns = set(replacements) - set(df.columns)
    if unknown_columns:
        raise SpecError(
            f"the table has no column {', '.join(map(repr, sorted(unknown_columns)))}"
        )
    return [
        f"{replacements.get(name, identifier(name))} AS {identifier(name)}"
        for name in df.columns
    ]
