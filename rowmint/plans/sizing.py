"""Length statistics for generated values, computed from the packs rather than by sampling."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowmint.errors import PackError
from rowmint.functions.methods import get_locale_index, get_method_index
from rowmint.functions.sql import json_literal
from rowmint.sources.catalog import PLACEHOLDER, Catalog


class Size(NamedTuple):
    """Length statistics in code points over all values of a kind, and the nesting depth of its patterns."""

    min_length: int
    max_length: int
    mean_length: float
    depth: int


def compute_kind_sizes(catalog: Catalog, locale: str) -> dict[str, Size]:
    """Compute the `Size` of each string method that is backed by a pack kind."""

    @cache
    def get_kind_size(kind: str) -> Size:
        entries = catalog.entries(locale, kind)
        if entries is None:
            raise PackError(f"no pack has entries of kind {kind!r}")
        sizes = [
            (
                get_pattern_size(text)
                if entries.are_patterns
                else Size(*[len(text)] * 3, 0)
            )
            for text in entries.items
        ]
        min_lengths, max_lengths, means, depths = zip(*sizes)
        weighted_mean = sum(
            mean * weight for mean, weight in zip(means, entries.weights)
        ) / sum(entries.weights)
        return Size(min(min_lengths), max(max_lengths), weighted_mean, max(depths))

    def get_pattern_size(pattern: str) -> Size:
        literal_size = Size(*[len(PLACEHOLDER.sub("", pattern))] * 3, 0)
        min_lengths, max_lengths, means, depths = zip(
            literal_size, *map(get_kind_size, PLACEHOLDER.findall(pattern))
        )
        return Size(sum(min_lengths), sum(max_lengths), sum(means), 1 + max(depths))

    return {
        method: get_kind_size(method)
        for method in catalog.string_methods
        if catalog.entries(locale, method)
    }


def estimate_column_sizes(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one `Size` row per column whose method is backed by a pack kind. Expects valid, parsed specs."""
    sizes_by_locale = [
        compute_kind_sizes(catalog, locale) for locale in catalog.locales
    ]
    size_lookup = json_literal(
        [
            [
                sizes[name]._asdict() if name in sizes else None
                for name in catalog.string_methods
            ]
            for sizes in sizes_by_locale
        ],
        "ARRAY<ARRAY<STRUCT<min_length INT, max_length INT, mean_length DOUBLE, depth INT>>>",
    )
    size_expr = f"{size_lookup}[{get_locale_index(catalog, 'locale')}][{get_method_index(catalog, 'method_name')}]"
    columns_df = specs_df.selectExpr("spec_id", "locale", "inline(columns)")
    return columns_df.selectExpr(
        "spec_id", "col_no", "method_name", f"inline(array_compact(array({size_expr})))"
    )
