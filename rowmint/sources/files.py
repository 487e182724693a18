"""Parse delivered CSV, JSON and XML files whose full text is stored in a `content` column.

Each file has its own columns, so Spark's readers, which require a single schema, cannot be used. They would also
repair or skip malformed data that must be reported. Instead, SQL expressions validate and parse each format, one
file at a time and without a shuffle.
"""

from pyspark.sql import DataFrame

from rowmint.functions import decoding
from rowmint.functions.layouts import FORMATS
from rowmint.functions.sql import pushdown_barrier, literal, switch


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with the parsed columns below, inferring the format from `file_name`.

    - `file_format`: csv, json or xml; NULL for any other extension.
    - `intact`: whether the entire content is well-formed and all rows have the same distinct column
      names in the same order. The next three columns are NULL otherwise.
    - `row_count`, and `column_names`, which is empty for a file with no rows.
    - `cells`: all decoded values in row-major order.

    Cells are decoded only if the downstream query uses them.
    """
    extension_pattern = literal(rf"\.({'|'.join(FORMATS)})\z")
    header_end_expr = r"instr(content, '\n')"

    def switch_on_format(**branches: str) -> str:
        return switch("file_format", branches)

    tokenized_df = files_df.selectExpr(
        "*",
        f"nullif(regexp_extract(lower(file_name), {extension_pattern}), '') AS file_format",
    ).selectExpr(
        "*",
        f"{switch_on_format(csv=decoding.parse_csv_values(f'left(content, {header_end_expr})'))} AS __header",
        f"{switch_on_format(json=decoding.parse_json_objects('content'))} AS __objects",
        f"{switch_on_format(xml=decoding.parse_xml_items('content'))} AS __items",
    )
    row_count_expr = switch_on_format(
        csv=r"octet_length(content) - octet_length(replace(content, '\n', '')) - 1",
        json="size(__objects)",
        xml="size(__items)",
    )
    column_names_expr = switch_on_format(
        csv="transform(__header, name -> coalesce(name, ''))",
        json="map_keys(get(__objects, 0))",
        xml=decoding.extract_xml_names("get(__items, 0)"),
    )
    has_consistent_schema = switch_on_format(
        csv=decoding.is_csv_file("content", "size(__header)"),
        json="forall(__objects, object -> map_keys(object) = __names)",
        xml=f"forall(__items, item -> {decoding.extract_xml_names('item')} = __names)",
    )
    cells_expr = switch_on_format(
        csv=decoding.parse_csv_values(f"substring(content, {header_end_expr} + 1)"),
        json="flatten(transform(__objects, object -> map_values(object)))",
        xml=decoding.extract_xml_values("flatten(__items)"),
    )
    is_intact = f"coalesce({has_consistent_schema} AND (__rows = 0 OR size(array_distinct(__names)) = size(__names)), false)"
    return (
        tokenized_df.selectExpr(
            "*",
            f"bigint({row_count_expr}) AS __rows",
            f"{column_names_expr} AS __names",
        )
        .selectExpr("*", pushdown_barrier(intact=is_intact))
        .selectExpr(
            *(name for name in files_df.columns if name != "content"),
            "file_format",
            "intact",
            "IF(intact, __rows, NULL) AS row_count",
            "IF(intact, IF(__rows = 0, array(), __names), NULL) AS column_names",
            f"IF(intact, {cells_expr}, NULL) AS cells",
        )
    )


def explode_file_cells(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per cell of each intact file: `passthrough_cols`, `row_no`, `col_no`, `column_name`, `value`."""
    return (
        _materialize_cells(parsed_df)
        .selectExpr("*", "posexplode(__cells) AS (place, value)")
        .selectExpr(
            *passthrough_cols,
            "place DIV size(column_names) + 1 AS row_no",
            "place % size(column_names) + 1 AS col_no",
            "column_names[place % size(column_names)] AS column_name",
            "value",
        )
    )


def group_cells_into_rows(parsed_df: DataFrame) -> DataFrame:
    """Replace each file's `cells` with `rows`, one array per row, or NULL if the file is malformed or has no rows."""
    column_count_expr = "size(column_names)"
    rows_expr = f"transform(sequence(0, int(row_count) - 1), before -> slice(__cells, before * {column_count_expr} + 1, {column_count_expr}))"
    return _materialize_cells(parsed_df).selectExpr(
        "* EXCEPT (__cells)", f"IF(row_count > 0, {rows_expr}, NULL) AS rows"
    )


def explode_file_columns(
    parsed_df: DataFrame, *passthrough_cols: str, **derived_cols: str
) -> DataFrame:
    """Return one row per column of each intact file: `passthrough_cols`, `col_no`, `column_name` and `values`.

    `derived_cols` defines additional columns as SQL expressions in which `name` refers to the file column's name.
    """
    derived_fields = "".join(
        f"'{column}', {expression}, " for column, expression in derived_cols.items()
    )
    columns_expr = f"""transform(column_names, (name, place) -> named_struct({derived_fields}
        'col_no', place + 1,
        'column_name', name,
        'values', transform(sequence(place, size(__cells) - 1, size(column_names)), cell -> __cells[cell])))"""
    return _materialize_cells(parsed_df).selectExpr(
        *passthrough_cols, f"inline({columns_expr})"
    )


def filled_cells(columns: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-null value from `explode_file_columns`: `passthrough_cols`, `row_no` and `value`."""
    cells_df = columns.selectExpr(
        *passthrough_cols, "posexplode(values) AS (row_no, value)"
    ).filter("value IS NOT NULL")
    return cells_df.selectExpr("* EXCEPT (row_no)", "row_no + 1L AS row_no")


def _materialize_cells(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr("* EXCEPT (cells)", pushdown_barrier(__cells="cells"))
