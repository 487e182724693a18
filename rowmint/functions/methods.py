"""Resolve generator method names to SQL expressions, either per column or per row."""

from collections.abc import Callable
from itertools import product

from rowmint.functions import check_digits, identifiers, moments, prose
from rowmint.functions.cell import CellContext
from rowmint.functions.draws import SCHEME_DRAW_INDEX, random_element
from rowmint.functions.patterns import expand_kind, sample_pack_value
from rowmint.functions.sql import is_in, literal, index_of, switch
from rowmint.sources.catalog import Catalog

# Methods whose values are computed rather than sampled from a pack. A pack that defines the kind takes precedence.
BUILDERS_BY_FAMILY: dict[str, dict[str, Callable[[CellContext], str]]] = {
    "time": moments.BUILDERS,
    "identifier": identifiers.BUILDERS,
    "check_digit": check_digits.BUILDERS,
    "text": prose.BUILDERS,
}
BUILDERS = {
    name: builder
    for family in BUILDERS_BY_FAMILY.values()
    for name, builder in family.items()
}


def build_method_value(cell: CellContext, method: str) -> str:
    """Build the value expression for a column that uses the same `method` in every row."""
    catalog = cell.catalog
    if not _is_pack_method(catalog, method):
        return _get_builder(catalog, method)(cell)
    if isinstance(cell.locale, str):
        return _apply_email_url_options(
            cell, _sample_from_packs(cell, [method], cell.locale)
        )
    template_set = expand_kind(catalog, catalog.locales[cell.locale], method)
    return _apply_email_url_options(
        cell, sample_pack_value(cell.projection, [template_set], 0, cell.seed)
    )


def dispatch_method_value(cell: CellContext, method_index: str) -> str:
    """Build a value expression that dispatches on each row's method index (see `get_method_index`).

    The pack value stays inline as a branch of the dispatch, and options are applied to the result. As a separate
    named expression it would be evaluated for every row, in a generated Java method too large for the JVM to compile.
    """
    catalog = cell.catalog
    methods = cell.catalog.string_methods
    computed_methods = {
        index: method
        for index, method in enumerate(methods)
        if not _is_pack_method(catalog, method)
    }

    branches = {}
    for index, method in computed_methods.items():
        with cell.projection.only_where(f"{method_index} = {index}"):
            branches[index] = _get_builder(catalog, method)(cell)
    value = switch(
        method_index,
        branches,
        _sample_from_packs(
            cell, methods, f"{cell.locale} * {len(methods)} + {method_index}"
        ),
    )
    return _apply_email_url_options(
        cell, value, is_computed=is_in(method_index, computed_methods)
    )


def get_method_index(catalog: Catalog, method: str) -> str:
    """Map a method name expression to the index used by `dispatch_method_value`."""
    return index_of(method, catalog.string_methods)


def get_locale_index(catalog: Catalog, locale: str) -> str:
    """Map a locale expression to the index used by `CellContext`, or NULL if the locale has no pack."""
    return index_of(locale, catalog.locales)


def _is_pack_method(catalog: Catalog, method: str) -> bool:
    return any(catalog.entries(locale, method) for locale in catalog.locales)


def _get_builder(catalog: Catalog, method: str) -> Callable[[CellContext], str]:
    error_expr = f"string(raise_error({literal(f'method {method} has neither pack entries nor a builder')}))"
    return catalog.methods[method].builder or BUILDERS.get(method, lambda _: error_expr)


def _sample_from_packs(cell: CellContext, methods: list[str], pair_index: str) -> str:
    """Sample a pack value for the pair at `pair_index` in the Cartesian product of locales and `methods`."""
    catalog = cell.catalog
    pairs = list(product(catalog.locales, methods))
    template_sets = [
        expand_kind(catalog, *pair) if catalog.entries(*pair) else None
        for pair in pairs
    ]
    if not any(template_sets):
        return "NULL"
    value = sample_pack_value(cell.projection, template_sets, pair_index, cell.seed)
    error_branches = {
        index: f"raise_error({literal(f'{locale} has no entries of kind {method}')})"
        for index, (locale, method) in enumerate(pairs)
        if template_sets[index] is None and _is_pack_method(catalog, method)
    }
    return switch(pair_index, error_branches, value)


def _apply_email_url_options(
    cell: CellContext, value: str, is_computed: str = "false"
) -> str:
    """Apply the email `domain` and URL `schemes` options to pack values, leaving computed values unchanged."""
    if not cell.options:
        return value
    value = cell.projection.let(value)
    domain = f"string({cell.option('domain', None)})"
    schemes = f"CAST({cell.option('schemes', None)} AS ARRAY<STRING>)"
    return f"""CASE
        WHEN {is_computed} THEN {value}
        WHEN {domain} IS NOT NULL THEN concat(substring_index({value}, '@', 1), '@', {domain})
        WHEN {schemes} IS NOT NULL
            THEN concat({random_element(cell.bits(SCHEME_DRAW_INDEX), schemes)}, substring({value}, instr({value}, '://')))
        ELSE {value} END"""
