"""Reports and column definitions derived from parsed specs. `specs_df` always holds valid, parsed specs."""

from pyspark.sql import DataFrame

from rowmint.functions import layouts, options
from rowmint.functions.budget import MAX_CELLS, cap_rows_sql, over_budget_sql
from rowmint.functions.sql import pushdown_barrier, map_lookup
from rowmint.sources.catalog import Catalog


def granted_rows_expr(max_cells: int = MAX_CELLS) -> str:
    """Return an expression for a spec's row count, capped by the cell budget."""
    return cap_rows_sql("size(columns)", "num_rows", max_cells)


def last_column_by_name_expr(name: str, names: str = "columns.column_name") -> str:
    """Return an expression for the last of a spec's `columns` whose entry in `names` equals `name`, or NULL."""
    return (
        f"get(columns, size(columns) - int(array_position(reverse({names}), {name})))"
    )


def output_columns_expr() -> str:
    """Return an expression for a spec's output columns. A duplicate name keeps its first position and last method."""
    names = "array_distinct(columns.column_name)"
    return f"IF(size({names}) = size(columns), columns, transform({names}, name -> {last_column_by_name_expr('name')}))"


def bind_columns(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per column with its method family and whether a later column of the same name overrides it."""
    families = {name: method.family for name, method in catalog.methods.items()}
    is_overridden = "array_contains(slice(columns.column_name, c.col_no + 1, size(columns)), c.column_name)"
    flagged_columns = f"transform(columns, c -> struct(c, {is_overridden}))"
    return specs_df.selectExpr(
        "spec_id", f"inline({flagged_columns}) AS (c, overridden)"
    ).selectExpr(
        "spec_id",
        "c.col_no",
        "c.column_name",
        "c.method_name",
        f"{map_lookup('c.method_name', families)} AS family",
        "c.options_text",
        "c.null_percent",
        "overridden",
    )


def explode_options(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per column option as a typed literal. Malformed options yield a single row with `option_no` 0."""
    columns_df = (
        specs_df.selectExpr("spec_id", "inline(columns)")
        .filter("options_text != ''")
        .selectExpr(
            "*", pushdown_barrier(entries=options.parse_option_entries("options_text"))
        )
    )
    explode_expr = f"posexplode(IF({options.is_well_formed('entries')}, entries, array(NULL))) AS (place, entry)"
    return columns_df.selectExpr(
        "spec_id", "col_no", "method_name", explode_expr
    ).selectExpr(
        "spec_id",
        "col_no",
        "IF(entry IS NULL, 0, place + 1) AS option_no",
        "entry.name AS option_name",
        "coalesce(entry.type, 'unreadable') AS literal_type",
        f"{options.format_entry_value('entry')} AS literal_text",
        f"coalesce({options.supports_option(catalog, 'method_name', 'entry.name')}, false) AS taken",
    )


def bind_options(specs_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add parsed `options` to each of a spec's `columns`, and collect field validation errors in `faults`."""
    parsed_expr = f"""transform(columns, c -> struct(c,
        IF(c.options_text = '', array(), {options.parse_option_entries("c.options_text")}) AS entries))"""
    error_template = (
        "named_struct('col_no', read.c.col_no, 'field', '{}', 'reason', {})"
    )
    errors_expr = f"""flatten(transform(__read, read -> array(
        {error_template.format("faker_method_param", options.get_options_error(catalog, "read.c.method_name", "read.entries"))},
        {error_template.format("null_percent", "IF(read.c.null_percent IS NULL, 'not a number from 0 to 100', NULL)")})))"""
    columns_expr = f"""transform(__read, read -> named_struct(
        'col_no', read.c.col_no, 'column_name', read.c.column_name, 'method_name', read.c.method_name,
        'null_percent', read.c.null_percent, 'options', {options.build_options_struct("read.entries")}))"""
    return specs_df.selectExpr(
        "* EXCEPT (columns)", pushdown_barrier(__read=parsed_expr)
    ).selectExpr(
        "* EXCEPT (__read)",
        f"{columns_expr} AS columns",
        f"filter({errors_expr}, fault -> fault.reason IS NOT NULL) AS faults",
    )


def apply_cell_budget(specs_df: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """Return one row per spec with its requested row count and the row count granted by the cell budget."""
    return specs_df.selectExpr(
        "spec_id",
        "size(columns) AS column_count",
        "num_rows AS rows_asked",
        f"{over_budget_sql('size(columns)', 'num_rows', max_cells)} AS reduced",
        f"{granted_rows_expr(max_cells)} AS rows_granted",
        f"size(columns) * {granted_rows_expr(max_cells)} AS cells_granted",
    )


def format_column_names(specs_df: DataFrame) -> DataFrame:
    """Return one row per column with its name formatted as a CSV header field, a JSON key and an XML element."""
    return specs_df.selectExpr("spec_id", "inline(columns)").selectExpr(
        "spec_id",
        "col_no",
        f"{layouts.csv_field('column_name')} AS csv_field",
        f"{layouts.to_json_string('column_name')} AS json_key",
        f"{layouts.xml_tag('column_name')} AS xml_tag",
        f"IF({layouts.is_valid_xml_tag('column_name')}, NULL, column_name) AS xml_name",
    )
