"""Generate columns whose methods are known at query planning time. No shuffle is required."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from rowmint.errors import SpecError
from rowmint.functions.cell import CellContext
from rowmint.functions.draws import DEFAULT_SEED, cell_seed, nulled
from rowmint.functions.layouts import flattened
from rowmint.functions.methods import get_locale_index, build_method_value
from rowmint.functions.options import (
    build_options_struct,
    validate_null_percent,
    parse_option_entries,
    get_options_error,
)
from rowmint.functions.projection import ProjectionBuilder
from rowmint.functions.sql import identifier, literal
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog


@dataclass(frozen=True)
class ColumnSpec:
    """Spec for a generated column. `options` is a string such as "pattern='%d-%m-%Y'"; `null_percent` is 0 to 100."""

    name: str
    method: str
    options: str = ""
    null_percent: float | str | None = None


class Generator(ProjectionBuilder):
    """A projection builder that supports generated values."""

    def __init__(
        self,
        catalog: Catalog,
        locale: str = DEFAULT_LOCALE,
        locale_column: str | None = None,
    ) -> None:
        super().__init__()
        catalog.check_locale(locale)
        self._catalog = catalog
        self._locale: int | str = catalog.locales.index(locale)
        if locale_column:
            locale_expr = f"coalesce({identifier(locale_column)}, {literal(locale)})"
            error_expr = f"raise_error(concat('unknown locale ', {locale_expr}))"
            self._locale = self.let(
                f"coalesce({get_locale_index(catalog, locale_expr)}, {error_expr})"
            )

    def value(
        self, method: str, seed: str, options: Mapping[str, object] | None = None
    ) -> str:
        """Build the SQL expression that generates a value with `method` from the given cell seed."""
        self._catalog.check_method(method)
        return build_method_value(
            CellContext(
                self, self._catalog, self.let(seed), self._locale, options or {}
            ),
            method,
        )


def numbered_rows(
    spark: SparkSession, num_rows: int, num_partitions: int | None = None
) -> DataFrame:
    """Create a DataFrame of exactly `num_rows` rows with a zero-based `row_no` column."""
    return spark.range(0, num_rows, 1, num_partitions).toDF("row_no")


def with_generated(
    table: DataFrame,
    columns: Sequence[ColumnSpec],
    catalog: Catalog,
    key: str | Sequence[str],
    *,
    seed: int = DEFAULT_SEED,
    locale: str = DEFAULT_LOCALE,
    locale_column: str | None = None,
    flatten: bool = False,
) -> DataFrame:
    """Add a generated string column for each spec to a batch or streaming DataFrame.

    Values are deterministic given the seed, the column name and the row's `key`. Equal keys produce equal values
    within and across tables, and a NULL key produces NULL. If `locale_column` is set, each row uses the locale in
    that column, falling back to `locale` when it is NULL. `flatten` puts values such as addresses on a single line.

    Methods, options and null percentages are validated before any data is generated.
    """
    conflicting_names = {name.lower() for name in table.columns} & {
        column.name.lower() for column in columns
    }
    if conflicting_names:
        raise SpecError(
            f"the table already has a column {', '.join(map(repr, sorted(conflicting_names)))}"
        )
    key_exprs = build_key_exprs(table, key)
    key_not_null = " AND ".join(f"{key_expr} IS NOT NULL" for key_expr in key_exprs)
    generator = Generator(
        catalog.one_line if flatten else catalog, locale, locale_column
    )
    select_exprs = []
    for column, options in zip(
        columns, read_options(table.sparkSession, columns, catalog)
    ):
        seed_expr = cell_seed(seed, column.name, *key_exprs)
        value_expr = generator.value(column.method, seed_expr, options)
        value_expr = nulled(
            flattened(value_expr) if flatten and options else value_expr,
            seed_expr,
            validate_null_percent(column.null_percent),
        )
        select_exprs.append(
            f"IF({key_not_null}, {value_expr}, NULL) AS __value_{len(select_exprs)}"
        )
    generated_df = generator.select(
        table, *map(identifier, table.columns), *select_exprs
    )
    return generated_df.toDF(*table.columns, *(column.name for column in columns))


def build_key_exprs(table: DataFrame, key: str | Sequence[str]) -> list[str]:
    """Build SQL expressions for the key columns, casting integral types to bigint so equal values hash identically."""
    key_cols = [key] if isinstance(key, str) else key
    is_integral = {
        field.name.lower(): isinstance(field.dataType, IntegralType)
        for field in table.schema
    }
    return [
        (
            f"bigint({identifier(name)})"
            if is_integral.get(name.lower())
            else identifier(name)
        )
        for name in key_cols
    ]


def read_options(
    spark: SparkSession, columns: Sequence[ColumnSpec], catalog: Catalog
) -> list[dict[str, object]]:
    """Parse each column's options into Python values, using the same SQL expressions as for stored specs."""
    for column in columns:
        catalog.check_method(column.method)
    method_option_pairs = sorted(
        {(column.method, column.options) for column in columns if column.options}
    )
    parsed_options = {}
    if method_option_pairs:
        values_sql = ", ".join(
            f"({literal(method)}, {literal(raw_options)})"
            for method, raw_options in method_option_pairs
        )
        parsed_df = spark.sql(
            f"""SELECT method, text, {get_options_error(catalog, "method", "entries")}, {build_options_struct("entries")}
            FROM (SELECT *, {parse_option_entries("text")} AS entries FROM VALUES {values_sql} AS given(method, text))"""
        )
        for method, raw_options, error, options in parsed_df.collect():
            if error:
                raise SpecError(
                    f"method {method} with options {raw_options!r}: {error}"
                )
            parsed_options[method, raw_options] = {
                name: value
                for name, value in options.asDict().items()
                if value is not None
            }
    return [
        parsed_options.get((column.method, column.options), {}) for column in columns
    ]
