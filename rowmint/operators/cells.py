"""Generate many tables at once, each with its own columns, locale and row count.

Table specs are rows of a DataFrame. Only these small specs are shuffled, to balance load across tasks. Each task
then explodes its specs into cells, and a single expression generates the values by dispatching on the method.
"""

from pyspark.sql import DataFrame

from rowmint.functions import layouts
from rowmint.functions.cell import CellContext
from rowmint.functions.draws import DEFAULT_SEED, cell_seed, nulled
from rowmint.functions.layouts import CRLF, JSON_ENVELOPE, XML_ENVELOPE
from rowmint.functions.methods import (
    dispatch_method_value,
    get_locale_index,
    get_method_index,
)
from rowmint.functions.projection import ProjectionBuilder
from rowmint.functions.sql import identifier, literal, index_of, switch
from rowmint.session import estimate_task_count
from rowmint.sinks.stores import store
from rowmint.sources.catalog import Catalog
from rowmint.storage import new_scratch_dir

ROWS_PER_BLOCK = 2000


def generate_cells(
    columns: DataFrame, catalog: Catalog, table_key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Expand column specs into one row per cell, with `row_no` and a single-line `value`.

    `columns` has one row per `table_key` and `col_no`, with `method_name`, `locale`, `first_row` and `last_row`.
    If it also has `options` and `null_percent`, they are applied. Other columns are passed through.
    """
    consumed_cols = ("locale", "first_row", "last_row", "options", "null_percent")
    passthrough_cols = [
        identifier(name) for name in columns.columns if name not in consumed_cols
    ]
    blocks_df = columns.filter("first_row <= last_row").selectExpr(
        "*",
        f"{cell_seed(seed, table_key, identifier(table_key), 'col_no')} AS column_seed",
        f"{get_method_index(catalog, 'method_name')} AS method_no",
        f"{get_locale_index(catalog, 'locale')} AS locale_no",
        f"explode(sequence(bigint(first_row), last_row, {ROWS_PER_BLOCK})) AS block_start",
    )
    block_end = f"least(last_row, block_start + {ROWS_PER_BLOCK - 1})"
    # Sort the specs before exploding to cluster similar values for better compression without sorting the cells.
    cells_df = (
        repartition_by_cell_count(
            blocks_df, f"{block_end} - block_start + 1", "column_seed", "block_start"
        )
        .sortWithinPartitions("method_no", "locale_no", "column_seed", "block_start")
        .selectExpr("*", f"explode(sequence(block_start, {block_end})) AS row_no")
    )
    projection, value_expr = _build_cell_value_expr(
        catalog, "options" in columns.columns
    )
    return projection.select(
        cells_df, *passthrough_cols, "row_no", f"{value_expr} AS value"
    )


def generate_file_fragments(files_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Generate file contents as ordered text fragments, one per cell, for the writers in `sinks.documents`.

    `files_df` has one row per file, with `path`, `output_format`, `locale`, `first_row`, `last_row` and `columns`,
    an array of structs with `column_name`, `method_name` and `column_seed`. Each file is generated in the same
    partition as its spec, so no generated text is shuffled.
    """
    cells_df = _build_ordered_cells(files_df, catalog)
    projection, value_expr = _build_cell_value_expr(catalog, is_shaped=False)
    value_expr = projection.let(value_expr)
    prefix = f"IF(opens_row, coalesce(start.head, {_switch_on_format('NULL', literal(JSON_ENVELOPE.separator), 'NULL')}), NULL)"
    cell_text = _switch_on_format(
        f"concat(before, {layouts.csv_field(value_expr, 'opens_row AND closes_row')})",
        f"concat(before, {layouts.to_json_string(value_expr)})",
        layouts.xml_element("before", "tag", value_expr),
    )
    row_terminator = _switch_on_format(literal(CRLF), "'}'", "'</item>'")
    file_footer = _switch_on_format(
        "NULL", literal(JSON_ENVELOPE.tail), literal(XML_ENVELOPE.tail)
    )
    suffix = f"IF(closes_row, concat_ws('', {row_terminator}, IF(row_no = last_row, {file_footer}, NULL)), NULL)"
    return projection.select(
        cells_df,
        "start.path AS path",
        f"concat_ws('', {prefix}, {cell_text}, {suffix}) AS text",
        "int(closes_row) AS rows",
    )


def repartition_by_cell_count(
    specs_df: DataFrame, cell_count_expr: str, *partition_keys: str
) -> DataFrame:
    """Materialize the specs and repartition by `partition_keys`, scaling the partition count to the total cell count."""
    materialized_df = store(specs_df, new_scratch_dir(specs_df.sparkSession, "work"))
    total_cells = materialized_df.selectExpr(
        f"coalesce(sum({cell_count_expr}), 0)"
    ).first()[0]
    return materialized_df.repartition(
        estimate_task_count(materialized_df.sparkSession, total_cells), *partition_keys
    )


def _build_ordered_cells(files_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per cell with its delimiters and markup, precomputed once per column where possible."""
    csv_header = layouts.csv_header_sql("columns.column_name")
    file_header = _switch_on_format(
        csv_header, literal(JSON_ENVELOPE.head), literal(XML_ENVELOPE.head)
    )
    has_tag_collision = layouts.has_tag_collision_sql(
        "c.column_name", "columns.column_name"
    )
    cell_prefix = _switch_on_format(
        "IF(place = 0, '', ',')",
        f"concat(IF(place = 0, '{{', ', '), {layouts.to_json_string('c.column_name')}, ': ')",
        f"concat(IF(place = 0, '<item>', ''), {layouts.xml_start_tag('c.column_name', has_tag_collision)})",
    )
    column_metadata = f"""transform(columns, (c, place) -> named_struct(
        'column_seed', c.column_seed,
        'method_no', {get_method_index(catalog, "c.method_name")},
        'opens_row', place = 0,
        'closes_row', place = size(columns) - 1,
        'before', {cell_prefix},
        'tag', {_switch_on_format("NULL", "NULL", layouts.xml_tag("c.column_name", has_tag_collision))}))"""
    # Attach the path and header only to each file's first cell, so the other cells stay a few bytes wide.
    return (
        files_df.filter("first_row <= last_row")
        .selectExpr(
            "*", f"{index_of('lower(output_format)', layouts.FORMATS)} AS format_no"
        )
        .selectExpr(
            "format_no",
            "first_row",
            "last_row",
            f"{get_locale_index(catalog, 'locale')} AS locale_no",
            f"named_struct('path', path, 'head', {file_header}) AS start",
            f"{column_metadata} AS columns",
        )
        .selectExpr("*", "explode(sequence(bigint(first_row), last_row)) AS row_no")
        .selectExpr("* EXCEPT (start)", "IF(row_no = first_row, start, NULL) AS start")
        .selectExpr(
            "format_no", "locale_no", "row_no", "last_row", "start", "inline(columns)"
        )
        .selectExpr("* EXCEPT (start)", "IF(opens_row, start, NULL) AS start")
    )


def _switch_on_format(csv_expr: str, json_expr: str, xml_expr: str) -> str:
    return switch("format_no", {0: csv_expr, 1: json_expr}, xml_expr)


def _build_cell_value_expr(
    catalog: Catalog, is_shaped: bool
) -> tuple[ProjectionBuilder, str]:
    projection = ProjectionBuilder()
    seed = projection.let("xxhash64(column_seed, row_no)")
    context = CellContext(
        projection, catalog.one_line, seed, "locale_no", "options" if is_shaped else {}
    )
    value_expr = dispatch_method_value(context, "method_no")
    return projection, (
        nulled(layouts.flattened(value_expr), seed, "null_percent")
        if is_shaped
        else value_expr
    )
