"""Parse and validate JSON specs in bulk, without a shuffle.

A spec is a JSON object with `num_rows`, `columns` and optionally `locale` and `output_format`. Each column has
a `column_name`, a `faker_method` and optionally `faker_method_param` and `null_percent`.
"""

from pyspark.sql import DataFrame

from rowmint.functions.layouts import DEFAULT_FORMAT, FORMATS
from rowmint.functions.options import PERCENT_REGEX
from rowmint.functions.sql import (
    pushdown_barrier,
    first_matching_label,
    is_in,
    literal,
    matches,
)
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog

# For STRING fields, Spark's JSON parser returns the same text for 10 and "10". To tell them apart, every JSON
# string, including keys, is prefixed before parsing; a value without the prefix was not a string.
_STRING_PREFIX = "_"
_JSON_STRING_PATTERN = r'"((?:[^"\\]+|\\.)*+)"'
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_SPEC_SCHEMA = "_num_rows STRING, _locale STRING, _output_format STRING, _columns STRING, is_end STRING"
_COLUMN_SCHEMA = "_column_name STRING, _faker_method STRING, _faker_method_param STRING, _null_percent STRING"


def parse_specs(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse and validate each row's `body`, adding the following columns with defaults applied.

    - `failed_check`: NULL for a valid spec, otherwise the first failing check of json, num_rows, columns,
      output_format, locale and method. The other new columns are only meaningful if their check passed.
    - `num_rows`, `locale` and `output_format`. The format keeps its original case.
    - `columns`: a struct per column with `col_no`, `column_name`, `method_name`, `options_text` and
      `null_percent`, which is NULL if invalid.
    """
    prefixed_json = f"regexp_replace(body, {literal(_JSON_STRING_PATTERN)}, {literal(f'"{_STRING_PREFIX}$1"')})"
    # The parser ignores trailing text, so append an unprefixed sentinel object, which is the second element only
    # if there is none. The parser also recovers from some errors, which only show in the corrupt record field.
    wrapped_json = """concat('{"listed":[', __marked, ',{"is_end":1}]}')"""
    parsed_json = f"from_json({wrapped_json}, 'listed ARRAY<STRUCT<{_SPEC_SCHEMA}>>, corrupt STRING', {_STRICT_JSON_OPTIONS})"
    is_valid_json = (
        "__parsed.corrupt IS NULL AND get(__parsed.listed, 1).is_end IS NOT NULL"
    )
    columns = f"from_json(__spec._columns, 'ARRAY<STRUCT<{_COLUMN_SCHEMA}>>')"
    has_format = (
        f"array_contains(json_object_keys(__marked), '{_STRING_PREFIX}output_format')"
    )
    is_integer = matches("__spec._num_rows", "[0-9]+")

    parsed_df = (
        specs_df.selectExpr("*", f"{prefixed_json} AS __marked")
        .selectExpr("*", f"{parsed_json} AS __parsed")
        .selectExpr("*", f"IF({is_valid_json}, __parsed.listed[0], NULL) AS __spec")
        .selectExpr(
            *specs_df.columns,
            pushdown_barrier(
                __is_object="__spec IS NOT NULL",
                num_rows=f"IF({is_integer}, try_cast(__spec._num_rows AS BIGINT), NULL)",
                locale=f"IF(__spec._locale IS NULL, '{DEFAULT_LOCALE}', {_json_string_expr('__spec._locale')})",
                output_format=f"coalesce({_json_string_expr('__spec._output_format')}, IF({has_format}, NULL, '{DEFAULT_FORMAT}'))",
                columns=f"IF(startswith(__spec._columns, '['), transform({columns}, {_column_parser_expr()}), NULL)",
            ),
        )
    )
    checks = {
        "json": "__is_object",
        "num_rows": "num_rows > 0",
        "columns": "size(columns) > 0 AND NOT exists(columns, c -> c.column_name IS NULL OR c.method_name IS NULL)",
        "output_format": is_in("lower(output_format)", FORMATS),
        "locale": is_in("locale", catalog.locales),
        "method": f"forall(columns, c -> {is_in('c.method_name', catalog.string_methods)})",
    }
    failed_check = first_matching_label(
        {name: f"({condition}) IS NOT TRUE" for name, condition in checks.items()}
    )
    return parsed_df.selectExpr(
        *specs_df.columns,
        pushdown_barrier(failed_check=failed_check),
        "num_rows",
        "locale",
        "output_format",
        "columns",
    )


def parse_valid_specs(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Run `parse_specs` and keep only the specs that pass every check."""
    return parse_specs(specs_df, catalog).filter("failed_check IS NULL")


def _json_string_expr(value: str) -> str:
    """Build SQL that strips the prefix from a JSON string and returns NULL for any other JSON value."""
    return f"IF(startswith({value}, '{_STRING_PREFIX}'), substring({value}, 2), NULL)"


def _column_parser_expr() -> str:
    null_percent = f"""CASE
        WHEN coalesce(c._null_percent, '{_STRING_PREFIX}') = '{_STRING_PREFIX}' THEN 0D
        WHEN {matches("c._null_percent", _STRING_PREFIX + PERCENT_REGEX)} THEN double({_json_string_expr("c._null_percent")})
        ELSE try_cast(c._null_percent AS DOUBLE) END"""
    return f"""(c, place) -> named_struct(
        'col_no', place + 1,
        'column_name', {_json_string_expr("c._column_name")},
        'method_name', {_json_string_expr("c._faker_method")},
        'options_text', coalesce({_json_string_expr("c._faker_method_param")}, ''),
        'null_percent', get(filter(array({null_percent}), percent -> percent >= 0 AND percent <= 100), 0))"""
