"""Render a table's rows as CSV, JSON or XML records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rowmint.errors import SpecError
from rowmint.functions import layouts
from rowmint.functions.layouts import CRLF, JSON_ENVELOPE, XML_ENVELOPE, FileEnvelope
from rowmint.functions.sql import concat, identifier, literal
from rowmint.sinks.documents import QUARANTINE_DIR


def render_records(
    table: DataFrame,
    output_format: str,
    *,
    path_is_last: bool = False,
    multiline: bool = False,
    quarantine: bool = False,
) -> tuple[DataFrame, FileEnvelope]:
    """Return one text fragment per row for the `sinks.documents` writers, and the file envelope that wraps them.

    With `path_is_last`, the last column holds the row's destination path rather than data. With `quarantine`, a row
    that the format cannot represent is quarantined as a JSON line instead of raising an error.
    """
    file_format = layouts.validate_format(output_format)
    positional_df, cell_exprs = rename_columns_by_position(
        table, table.columns[:-1] if path_is_last else table.columns
    )
    path_expr = positional_df.columns[-1] if path_is_last else "''"
    if file_format == "csv":
        text_expr, envelope = _csv_record_expr(cell_exprs, multiline)
    elif file_format == "json":
        text_expr = _json_record_expr(cell_exprs)
        envelope = JSON_ENVELOPE
    else:
        positional_df = positional_df.selectExpr(
            "*", f"{_any_invalid_xml_chars(cell_exprs.values())} AS is_unwritable"
        )
        error_expr = "raise_error('a cell holds a character that XML forbids')"
        fallback_expr = (
            rf"concat({_json_record_expr(cell_exprs)}, '\n')"
            if quarantine
            else error_expr
        )
        text_expr = (
            f"IF(is_unwritable, {fallback_expr}, {_xml_record_expr(cell_exprs)})"
        )
        envelope = XML_ENVELOPE
        path_expr = f"IF(is_unwritable, '{QUARANTINE_DIR}', {path_expr})"
    return (
        positional_df.selectExpr(
            f"{path_expr} AS path", f"{text_expr} AS text", "1 AS rows"
        ),
        envelope,
    )


def rename_columns_by_position(
    table: DataFrame, column_names: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the table with columns renamed to `c0`, `c1`, ..., and a map of original name to string cast expression.

    `column_names` lists the leading columns to map. Names are free text and may differ only in case, which Spark
    would treat as ambiguous.
    """
    if not column_names or len(set(column_names)) < len(column_names):
        raise SpecError(f"a file needs distinct column names, not {column_names}")
    positional_names = [f"c{index}" for index in range(len(table.columns))]
    return table.toDF(*positional_names), {
        name: f"string({alias})" for name, alias in zip(column_names, positional_names)
    }


def has_invalid_xml_chars(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any of `columns` contains a character that is invalid in XML 1.0."""
    return _any_invalid_xml_chars(f"string({identifier(name)})" for name in columns)


def _any_invalid_xml_chars(cell_exprs: Iterable[str]) -> str:
    concat_expr = f"concat_ws('', {', '.join(cell_exprs)})"
    return f"(NOT {layouts.is_xml_writable(concat_expr)})"


def _csv_record_expr(
    cell_exprs: dict[str, str], multiline: bool
) -> tuple[str, FileEnvelope]:
    line_ending = "\n" if multiline else CRLF
    is_single_column = str(len(cell_exprs) == 1)
    fields = (
        layouts.csv_field(
            expr if multiline else layouts.flattened(expr), is_single_column
        )
        for expr in cell_exprs.values()
    )
    header = layouts.csv_header(list(cell_exprs)) + line_ending
    return (
        f"concat(concat_ws(',', {', '.join(fields)}), {literal(line_ending)})",
        FileEnvelope(head=header),
    )


def _json_record_expr(cell_exprs: dict[str, str]) -> str:
    fields = ", ".join(f"{literal(name)}, {expr}" for name, expr in cell_exprs.items())
    return layouts.to_ascii_json(f"named_struct({fields})")


def _xml_record_expr(cell_exprs: dict[str, str]) -> str:
    elements = []
    for name, expr in cell_exprs.items():
        tag_args = (literal(name), layouts.has_tag_collision(name, cell_exprs))
        elements.append(
            layouts.xml_element(
                layouts.xml_start_tag(*tag_args), layouts.xml_tag(*tag_args), expr
            )
        )
    return concat([literal("<item>"), *elements, literal("</item>")])
