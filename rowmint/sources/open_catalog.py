"""Catalog extensions: starter packs, custom methods and locales, and suggestions for unknown names."""

import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cache, partial
from importlib import resources

from pyspark.sql import DataFrame

from rowmint.functions.cell import CellContext
from rowmint.functions.methods import BUILDERS_BY_FAMILY
from rowmint.functions.sql import pushdown_barrier, is_in, literal, switch, map_lookup
from rowmint.functions.typed import COLUMN_TYPES, TYPED_METHODS
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog, Entries, Method
from rowmint.sources.specs import parse_specs

# Options accepted by each built-in method.
_OPTION_NAMES = {
    "date": ("pattern", "end_datetime"),
    "time": ("pattern",),
    "email": ("domain",),
    "url": ("schemes",),
    "numerify": ("text",),
    "lexify": ("text",),
    "bothify": ("text",),
    "hexify": ("text",),
}

# Kinds with this prefix are only used to build other kinds and are not exposed as methods.
HELPER_PREFIX = "_"

# Common aliases, mapped to the method to suggest when a spec uses one.
METHOD_ALIASES = {
    "colour": "color_name",
    "full_name": "name",
    "given_name": "first_name",
    "ip": "ipv4",
    "mail": "email",
    "phone": "phone_number",
    "surname": "last_name",
    "town": "city",
    "uuid": "uuid4",
    "website": "url",
    "zip": "postcode",
}

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"


def parse_pack(locale: str, text: str) -> dict[tuple[str, str], Entries]:
    """Parse a locale pack's entries from TOML text in the format used by `rowmint/packs`."""
    pack = tomllib.loads(text)
    words = {
        kind: Entries.of(raw_words.split("|"))
        for kind, raw_words in pack.get("words", {}).items()
    }
    patterns = {
        kind: Entries.of(weighted, are_patterns=True)
        for kind, weighted in pack.get("patterns", {}).items()
    }
    return {(locale, kind): entries for kind, entries in (words | patterns).items()}


def extended(
    catalog: Catalog,
    packs: Mapping[tuple[str, str], Entries] | None = None,
    builders: Mapping[str, Callable[[CellContext], str]] | None = None,
) -> Catalog:
    """Return the catalog extended with pack entries and computed methods. Each new non-helper kind becomes a method.

    A builder takes a `CellContext` and returns a string-typed SQL expression, so custom methods run in the JVM
    like built-in ones.
    """
    kinds = {kind for _, kind in packs or {} if not kind.startswith(HELPER_PREFIX)}
    packs = {**catalog.packs, **(packs or {})}
    methods = {
        kind: Method("pack", option_names=_OPTION_NAMES.get(kind, ()))
        for kind in sorted(kinds)
    }
    methods |= catalog.methods
    methods |= {
        name: Method("custom", builder=builder)
        for name, builder in (builders or {}).items()
    }
    return Catalog(
        methods,
        packs,
        tuple(sorted({*catalog.locales, *(locale for locale, _ in packs)})),
    )


@cache
def starter_catalog() -> Catalog:
    """Return a catalog of the built-in methods and the packs bundled with the library."""
    packs = {}
    for file in sorted(
        resources.files("rowmint").joinpath("packs").iterdir(),
        key=lambda file: file.name,
    ):
        packs |= parse_pack(
            file.name.removesuffix(".toml"), file.read_text(encoding="utf-8")
        )
    computed_methods = {
        name: Method(family, option_names=_OPTION_NAMES.get(name, ()))
        for family, builders in BUILDERS_BY_FAMILY.items()
        for name in builders
    }
    typed_methods = {
        name: Method("typed", result_type)
        for name, (result_type, _) in TYPED_METHODS.items()
    }
    return extended(Catalog(computed_methods | typed_methods, {}, ()), packs)


def with_starter_packs(catalog: Catalog) -> Catalog:
    """Add missing kinds and locales from the starter packs, without changing what the catalog already generates."""
    starter = starter_catalog()
    existing_kinds = {kind for _, kind in catalog.packs} | set(catalog.methods)
    missing_packs = {
        (locale, kind): entries
        for (locale, kind), entries in starter.packs.items()
        if locale not in catalog.locales or kind not in existing_kinds
    }
    return extended(
        Catalog({**starter.methods, **catalog.methods}, catalog.packs, catalog.locales),
        missing_packs,
    )


def with_typed_methods(catalog: Catalog) -> Catalog:
    """Return the catalog with its non-string methods enabled, each cast to the matching column type."""
    typed_methods = {
        name: replace(
            method,
            builder=partial(
                _cast_builder_expr,
                TYPED_METHODS[name][1],
                COLUMN_TYPES[method.result_type],
            ),
        )
        for name, method in catalog.methods.items()
        if name in TYPED_METHODS and method.result_type in COLUMN_TYPES
    }
    return replace(catalog, methods={**catalog.methods, **typed_methods})


def resolve_specs(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse each spec and set `refusal` to its rejection reason, or NULL if it is valid as written.

    Method names must match exactly. Locales are case-insensitive and may use a hyphen. Unknown locales and methods
    are never substituted: `unknown` lists them and `suggestions` lists likely matches. A suggestion is a locale of
    the same language, or a method matched by normalized name, by alias or at an edit distance of 1.
    """
    canonical_locales = {name.lower(): name for name in catalog.locales}
    locale_by_language = {
        name.split("_")[0]: name for name in (*catalog.locales, DEFAULT_LOCALE)
    }
    resolved_locale = map_lookup(
        "translate(lower(locale), '-', '_')", canonical_locales
    )
    unsupported_methods = f"filter(array_distinct(columns.method_name), name -> NOT {is_in('name', catalog.string_methods)})"
    rejection_reason = f"""CASE
        WHEN failed_check NOT IN ('locale', 'method') THEN failed_check
        WHEN {resolved_locale} IS NULL THEN 'locale'
        WHEN size({unsupported_methods}) > 0 THEN 'method' END"""
    suggested_locale = map_lookup(
        "regexp_extract(lower(asked), '^[a-z]+', 0)", locale_by_language
    )
    suggestion = f"IF(refusal = 'locale', {suggested_locale}, {_closest_method_expr(catalog, 'asked')})"
    return (
        parse_specs(specs_df, catalog)
        .selectExpr(
            *specs_df.columns,
            "num_rows",
            "columns",
            pushdown_barrier(
                refusal=rejection_reason, pack=f"nvl({resolved_locale}, locale)"
            ),
        )
        .withColumnRenamed("pack", "locale")
        .selectExpr(
            "*",
            f"{switch('refusal', {'locale': 'array(locale)', 'method': unsupported_methods}, 'array()')} AS unknown",
        )
        .selectExpr(
            "*",
            f"array_compact(transform(unknown, asked -> {suggestion})) AS suggestions",
        )
    )


def _cast_builder_expr(
    builder: Callable[[CellContext], str], column_type: str, cell: CellContext
) -> str:
    return f"CAST({builder(cell)} AS {column_type})"


def _closest_method_expr(catalog: Catalog, name_expr: str) -> str:
    aliases = {
        _normalize_name(alias): name
        for alias, name in METHOD_ALIASES.items()
        if name in catalog.methods
    }
    known_methods = aliases | {
        _normalize_name(name): name for name in catalog.string_methods
    }
    normalized = _normalize_name_expr(name_expr)
    long_names = [name for name in known_methods if len(name) > 5]
    candidates = (
        f"filter({literal(long_names)}, name -> levenshtein(name, {normalized}, 1) = 1)"
    )
    return f"coalesce({map_lookup(normalized, known_methods)}, {map_lookup(f'IF(size({candidates}) = 1, {candidates}[0], NULL)', known_methods)})"


def _normalize_name(name: str) -> str:
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())


def _normalize_name_expr(name_expr: str) -> str:
    return f"regexp_replace(lower({name_expr}), '{_NON_ALPHANUMERIC_PATTERN}', '')"
