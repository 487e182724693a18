"""Validate delivered files against their specs.

`files` contains rows of folder_files, and `specs` contains valid, parsed specs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.check_digits import CHECK_DIGIT_VALIDATORS
from rowmint.functions.layouts import normalize_column_names
from rowmint.functions.shapes import make_possessive
from rowmint.functions.sql import (
    pushdown_barrier,
    first_matching_label,
    is_in,
    matches,
    switch,
)
from rowmint.plans.files import (
    explode_columns_with_specs,
    select_file_specs,
    join_files_with_specs,
    join_file_metadata_with_specs,
    spec_column_expr,
)
from rowmint.sources.catalog import Catalog, build_word_table
from rowmint.sources.files import filled_cells, parse_files

MAX_DEVIATIONS = 4


def check_files(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Label each file with the first matching verdict: broken, no_spec, format, rows, columns or ok."""
    verdict_expr = first_matching_label(
        {
            "broken": "NOT intact",
            "no_spec": "spec_id IS NULL",
            "format": "file_format != spec_format",
            "rows": "row_count != spec_rows",
            "columns": f"array_distinct({normalize_column_names('column_names')}) != array_distinct(spec_names)",
            "ok": "true",
        }
    )
    return join_file_metadata_with_specs(files, specs, "left").selectExpr(
        "file_id",
        f"{verdict_expr} AS verdict",
        "row_count AS rows_found",
        "spec_rows AS rows_expected",
    )


def null_rates(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute each spec column's null rate and flag rates over four standard deviations from the declared one."""
    null_counts_expr = """transform(column_names, (name, place) -> struct(name, size(filter(
        sequence(place, size(decoded) - 1, size(column_names)), cell -> decoded[cell] IS NULL)) AS nulls))"""
    file_counts_df = (
        parse_files(files)
        .selectExpr(
            "config_file",
            "row_count",
            "column_names",
            pushdown_barrier(decoded="cells"),
        )
        .selectExpr(
            "config_file", "row_count", pushdown_barrier(counts=null_counts_expr)
        )
    )
    spec_lookup_expr = f"transform(counts, counted -> struct(counted.nulls, {spec_column_expr('counted.name')} AS declared))"
    column_counts_df = (
        file_counts_df.join(select_file_specs(specs), "config_file")
        .selectExpr("spec_id", "row_count", f"inline({spec_lookup_expr})")
        .filter("declared.null_percent IS NOT NULL")
        .groupBy(
            "spec_id",
            "declared.col_no",
            F.col("declared.null_percent").alias("percent"),
        )
        .agg(F.sum("row_count").alias("cells"), F.sum("nulls").alias("null_cells"))
    )
    return column_counts_df.selectExpr(
        "spec_id",
        "col_no",
        "cells",
        "null_cells",
        "percent AS declared_percent",
        "100 * null_cells / cells AS observed_percent",
        f"pow(100 * null_cells - percent * cells, 2) > {MAX_DEVIATIONS**2} * cells * percent * (100 - percent)"
        " AS off_target",
    )


def audit_value_formats(
    files: DataFrame, specs: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count values that do not match their method's format, per folder and method, skipping columns with options."""
    methods = [
        name for name, method in catalog.methods.items() if method.shape is not None
    ]
    columns_df = _select_columns_by_method(files, specs, methods, "output_loc").filter(
        matches("spec_column.options_text", r"\s*")
    )
    return (
        filled_cells(columns_df, "output_loc", "spec_column.method_name")
        .selectExpr(
            "output_loc",
            "method_name",
            f"IF({_matches_method_format(catalog, methods)}, NULL, value) AS odd_value",
        )
        .groupBy("output_loc", "method_name")
        .agg(
            F.count("*").alias("checked"),
            F.count("odd_value").alias("mismatches"),
            F.min("odd_value").alias("example"),
        )
    )


def check_digits(files: DataFrame, specs: DataFrame, catalog: Catalog) -> DataFrame:
    """Label each card number, IBAN, EAN and ISBN as shape (invalid format), digit (invalid check digit) or ok."""
    methods = [
        name
        for name, method in catalog.methods.items()
        if method.family == "check_digit"
    ]
    is_valid = switch(
        "method_name",
        {
            name: validator("replace(value, '-', '')")
            for name, validator in CHECK_DIGIT_VALIDATORS.items()
        },
    )
    verdict_expr = first_matching_label(
        {
            "shape": f"NOT {_matches_method_format(catalog, methods)}",
            "ok": is_valid,
            "digit": "true",
        }
    )
    cells_df = filled_cells(
        _select_columns_by_method(files, specs, methods, "file_id"),
        "file_id",
        "col_no",
        "spec_column.method_name",
    )
    return cells_df.selectExpr(
        "file_id", "row_no", "col_no", "method_name", f"{verdict_expr} AS verdict"
    )


def word_frequencies(files: DataFrame, specs: DataFrame, catalog: Catalog) -> DataFrame:
    """Run a chi-square test of value frequencies against the weights, per locale and plain word-list method."""
    words_df = build_word_table(files.sparkSession, catalog, catalog.string_methods)
    methods = {
        kind for (_, kind), entries in catalog.packs.items() if not entries.are_patterns
    }
    cells_df = filled_cells(
        _select_columns_by_method(files, specs, sorted(methods), "locale"),
        "locale",
        "spec_column.method_name",
    )
    # Union and aggregate instead of a full outer join, so that only the aggregation's shuffle is needed.
    observed_df = (
        cells_df.selectExpr(
            "locale", "method_name", "value", "double(NULL) AS weight", "1 AS cells"
        )
        .union(words_df.selectExpr("locale", "kind", "word", "weight", "0"))
        .groupBy("locale", "method_name", "value")
        .agg(F.max("weight").alias("weight"), F.sum("cells").alias("cells"))
    )
    totals_df = observed_df.groupBy("locale", "method_name").agg(
        F.count("weight").alias("entries"),
        F.expr("sum(IF(weight IS NULL, 0, cells)) AS known"),
        F.expr("sum(IF(weight IS NULL, cells, 0)) AS unknown"),
        F.expr("count_if(cells = 0) AS unused"),
        F.expr("sum(weight) * sum(pow(cells, 2) / weight) AS scaled_squares"),
    )
    # Uses the identity sum((observed - expected)^2 / expected) = sum(observed^2 / expected) - total.
    return totals_df.filter("entries > 0 AND known + unknown > 0").selectExpr(
        "* EXCEPT (scaled_squares)",
        "IF(known = 0, NULL, greatest(scaled_squares / known - known, 0)) AS chi_square",
    )


def _matches_method_format(catalog: Catalog, methods: list[str]) -> str:
    patterns = {name: make_possessive(catalog.methods[name].shape) for name in methods}
    return switch(
        "method_name",
        {name: matches("value", pattern) for name, pattern in patterns.items()},
    )


def _select_columns_by_method(
    files: DataFrame, specs: DataFrame, methods: list[str], *keep_cols: str
) -> DataFrame:
    """Select the file columns whose spec column uses one of `methods`. Files of other specs are not parsed."""
    matching_specs_df = specs.filter(
        f"exists(columns, c -> {is_in('c.method_name', methods)})"
    )
    return explode_columns_with_specs(
        join_files_with_specs(files, matching_specs_df), *keep_cols
    ).filter(is_in("spec_column.method_name", methods))
