"""Mask sensitive values or fill missing values in an existing DataFrame with generated data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowmint.functions.draws import DEFAULT_SEED, cell_seed
from rowmint.functions.sql import identifier, is_in, literal
from rowmint.operators.columns import Generator, build_key_exprs
from rowmint.operators.shaping import select_list_with_replacements
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog


def mask_columns(
    df: DataFrame,
    methods: Mapping[str, str],
    catalog: Catalog,
    seed: int,
    attempts: int = 3,
) -> DataFrame:
    """Mask each column in `methods` with values from its method, and add a per-row `masked_cells` count.

    Masking is deterministic in the seed, the column and the original value. Equal inputs therefore always produce
    equal outputs, with no mapping table and no shuffle. Nulls and empty strings are left unchanged.

    A generated value that equals the original is retried. If all `attempts` collide, the job fails rather than leak
    the value; only very low-cardinality methods need more than the default. Anyone who knows the seed can verify
    a guessed original value, so treat the seed as being as sensitive as the data.
    """
    generator = Generator(catalog)
    masked_exprs = {}
    for name, method in methods.items():
        original = identifier(name)
        needs_masking = f"{original} != ''"
        when_clauses = []
        for attempt in range(attempts):
            with generator.only_where(needs_masking):
                value = generator.let(
                    generator.value(
                        method, cell_seed(seed, name, str(attempt), original)
                    )
                )
            when_clauses.append(f"WHEN {value} != {original} THEN {value}")
            needs_masking = f"{value} = {original}"
        error_expr = f"raise_error({literal(f'{method} has too few values to mask {name} in {attempts} attempts')})"
        masked_exprs[name] = (
            f"CASE {' '.join(when_clauses)} WHEN {needs_masking} THEN {error_expr} ELSE {original} END"
        )
    count_expr = " + ".join(f"int(NOT {_is_missing_expr(name)})" for name in methods)
    return generator.select(
        df,
        *select_list_with_replacements(df, masked_exprs),
        f"{count_expr} AS masked_cells",
    )


def fill_missing(
    df: DataFrame,
    methods: Mapping[str, str],
    catalog: Catalog,
    key: str,
    locale_column: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls and empty strings in each column in `methods` using its method, and add a per-row `filled_cells` count.

    Values are generated in the row's locale, falling back to the default locale if it has no pack.
    `locale_column` is overwritten with the locale that was used.
    """
    locale = identifier(locale_column)
    df = df.selectExpr(
        *select_list_with_replacements(
            df, {locale_column: locale_or_default_expr(catalog, locale)}
        )
    )
    generator = Generator(catalog, locale_column=locale_column)
    filled_exprs = {}
    for name, method in methods.items():
        with generator.only_where(_is_missing_expr(name)):
            value = generator.value(
                method, cell_seed(seed, name, locale, *build_key_exprs(df, key))
            )
        filled_exprs[name] = (
            f"IF({_is_missing_expr(name)}, {value}, {identifier(name)})"
        )
    count_expr = " + ".join(f"int({_is_missing_expr(name)})" for name in methods)
    return generator.select(
        df,
        *select_list_with_replacements(df, filled_exprs),
        f"{count_expr} AS filled_cells",
    )


def locale_or_default_expr(catalog: Catalog, locale: str) -> str:
    """Return an expression for `locale`, falling back to the default locale if it has no pack."""
    return f"IF({is_in(locale, catalog.locales)}, {locale}, '{DEFAULT_LOCALE}')"


def _is_missing_expr(name: str) -> str:
    return f"(coalesce({identifier(name)}, '') = '')"
