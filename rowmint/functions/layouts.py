"""Serialization of cell values and column names for the three file formats.

- csv: a header line and one line per row, each terminated by CRLF. Fields are quoted only when needed.
- json: a single array with one object per row, ASCII only.
- xml: a single document with one `<item>` per row and one element per cell, marked `type="str"` or `type="null"`.
"""

import csv
import io
from collections.abc import Collection, Mapping
from typing import NamedTuple

from rowmint.errors import SpecError
from rowmint.functions.sql import literal, matches

FORMATS = ("csv", "json", "xml")
DEFAULT_FORMAT = "csv"
CRLF = "\r\n"


class FileEnvelope(NamedTuple):
    """The text written before, between and after a file's rows."""

    head: str = ""
    separator: str = ""
    tail: str = ""


NO_ENVELOPE = FileEnvelope()
JSON_ENVELOPE = FileEnvelope("[", ", ", "]")
XML_ENVELOPE = FileEnvelope(
    '<?xml version="1.0" encoding="UTF-8" ?><root>', "", "</root>"
)

# Characters allowed in XML 1.0 names (excluding the colon), and characters XML 1.0 forbids anywhere.
_XML_NAME_START = (
    "A-Z_a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d\u2070-\u218f"
    "\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_XML_NAME_REST = f"-.0-9{_XML_NAME_START}\u00b7\u0300-\u036f\u203f-\u2040"
_XML_FORBIDDEN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"

# Java regex is slow on character classes with many ranges, so try a simple class that covers most text first.
XML_NAME = rf"(?>\p{{Alpha}}|[{_XML_NAME_START}])(?:\w+|(?![ =>])[{_XML_NAME_REST}])*+"
_XML_WRITABLE = rf"(?:[ -\ud7ff]+|(?!{_XML_FORBIDDEN})(?s:.))*+"

# XML parsers would normalize an unescaped CR in text, and any unescaped tab or line break in an attribute.
_XML_TEXT_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\r": "&#13;",
}
_XML_ATTRIBUTE_ESCAPES = {**_XML_TEXT_ESCAPES, "\t": "&#9;", "\n": "&#10;"}

_ASCII_JSON_OPTIONS = (
    "map('writeNonAsciiCharacterAsCodePoint', 'true', 'ignoreNullFields', 'false')"
)


def validate_format(name: str) -> str:
    """Return the lowercase format name. Raise `SpecError` unless it is csv, json or xml."""
    if name.lower() not in FORMATS:
        raise SpecError(
            f"unknown output format {name!r}; choose from {', '.join(FORMATS)}"
        )
    return name.lower()


def flattened(value: str) -> str:
    """Collapse the value to a single line by replacing each LF with a space and removing each CR."""
    return rf"replace(replace({value}, '\n', ' '), '\r', '')"


def on_one_line(text: str) -> str:
    """Collapse a Python string to a single line, as `flattened` does in SQL."""
    return text.replace("\n", " ").replace("\r", "")


def csv_field(value: str, is_only_field: str = "false") -> str:
    """Encode the value as a CSV field. A row's only field is quoted when empty so the line is not dropped as blank."""
    needs_quotes = _contains_any(value, ',"\r\n')
    return f"""CASE
        WHEN {value} IS NULL OR {value} = '' THEN IF({is_only_field}, '""', '')
        WHEN {needs_quotes} THEN concat('"', replace({value}, '"', '""'), '"')
        ELSE {value} END"""


def csv_line(values: str) -> str:
    """Encode an array of values as a CSV line, including the line terminator."""
    fields = f"transform(transform({values}, raw -> {flattened('raw')}), flat -> {csv_field('flat')})"
    return f"concat(regexp_replace(array_join({fields}, ','), {literal(r'\A\z')}, '\"\"'), {literal(CRLF)})"


def is_one_line(name: str) -> bool:
    """Check whether a column name is non-empty and has no line breaks, as Spark's CSV reader and writer require."""
    return name.splitlines() == [name]


def csv_header(names: list[str]) -> str:
    """Build the CSV header from a Python list of distinct column names, without the line terminator.

    A name that collides with another only after its line breaks are removed is padded with underscores to a unique length.
    """
    single_line_names = list(map(on_one_line, names))
    max_length = max(map(len, names))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        (
            text.ljust(max_length + 1 + index, "_")
            if text != name and single_line_names.count(text) > 1
            else text
        )
        for index, (name, text) in enumerate(zip(names, single_line_names))
    )
    return buffer.getvalue()


def csv_header_sql(names: str) -> str:
    """Build the SQL equivalent of `csv_header`, including the line terminator."""
    text = flattened("name")
    max_length = f"array_max(transform({names}, other -> length(other)))"
    has_collision = f"{text} != name AND size(filter({names}, other -> {flattened('other')} = {text})) > 1"
    return csv_line(
        f"transform({names}, (name, at) -> IF({has_collision}, rpad({text}, {max_length} + 1 + at, '_'), name))"
    )


def to_ascii_json(value: str) -> str:
    """Serialize a struct or array as ASCII-only JSON with explicit nulls."""
    return f"to_json({value}, {_ASCII_JSON_OPTIONS})"


def to_json_string(value: str) -> str:
    r"""Encode the value as a JSON string of printable ASCII with lowercase \u escapes, or as JSON null."""
    needs_escapes = (
        _contains_any(value, '"\\') + f" OR NOT {matches(value, '(?>[ -~]*)')}"
    )
    token_pattern = literal(r"(?<!^)(?:\\u....|\\.|[^\\]+(?=.))")
    tokens = (
        f"regexp_extract_all({to_ascii_json(f'array({value})')}, {token_pattern}, 0)"
    )
    normalized = rf"array_join(transform({tokens}, piece -> IF(startswith(piece, '\\u'), lower(piece), piece)), '')"
    return rf"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN {needs_escapes} THEN replace({normalized}, '\u007f', '\\u007f')
        ELSE concat('"', {value}, '"') END"""


def is_xml_writable(text: str) -> str:
    """Check whether the text contains only characters allowed in XML 1.0."""
    return matches(text, _XML_WRITABLE)


def escape_xml_text(value: str) -> str:
    """Escape the value for use as XML element text."""
    is_plain = matches(value, f"(?>[^{''.join(_XML_TEXT_ESCAPES)}]*)")
    return f"IF({is_plain}, {value}, {_replace_all(value, _XML_TEXT_ESCAPES)})"


def is_valid_xml_tag(name: str, has_collision: str | bool = False) -> str:
    """Check whether the normalized column name is a valid XML tag and has no collision."""
    return (
        f"({matches(normalize_column_name(name), XML_NAME)} AND NOT ({has_collision}))"
    )


def has_tag_collision(name: str, names: Collection[str]) -> bool:
    """Check in Python whether replacing its spaces with underscores makes `name` collide with another of `names`."""
    return (
        " " in name
        and sum(other.replace(" ", "_") == name.replace(" ", "_") for other in names)
        > 1
    )


def has_tag_collision_sql(name: str, names: str) -> str:
    """Build the SQL equivalent of `has_tag_collision`."""
    matching_names = f"filter({names}, other -> {normalize_column_name('other')} = {normalize_column_name(name)})"
    return f"contains({name}, ' ') AND size({matching_names}) > 1"


def xml_tag(name: str, has_collision: str | bool = False) -> str:
    """Return a column's XML tag, falling back to `key` if the name is invalid or collides."""
    return f"IF({is_valid_xml_tag(name, has_collision)}, {normalize_column_name(name)}, 'key')"


def xml_start_tag(name: str, has_collision: str | bool) -> str:
    """Build a column's XML start tag, up to but excluding the type attribute."""
    sanitized_name = f"regexp_replace({name}, {literal(_XML_FORBIDDEN)}, '\\ufffd')"
    fallback_tag = f"""concat('<key name="', {_replace_all(sanitized_name, _XML_ATTRIBUTE_ESCAPES)}, '"')"""
    return f"IF({is_valid_xml_tag(name, has_collision)}, concat('<', {normalize_column_name(name)}), {fallback_tag})"


def xml_element(start_tag: str, tag: str, value: str) -> str:
    """Serialize a cell as an XML element."""
    return f"""IF({value} IS NULL, concat({start_tag}, ' type="null"/>'),
        concat({start_tag}, ' type="str">', {escape_xml_text(value)}, '</', {tag}, '>'))"""


def normalize_column_name(name: str) -> str:
    """Replace spaces with underscores, for use in XML tags and for comparing names across formats."""
    return f"replace({name}, ' ', '_')"


def normalize_column_names(names: str) -> str:
    """Apply `normalize_column_name` to an array of names."""
    return f"transform({names}, name -> {normalize_column_name('name')})"


def _contains_any(value: str, characters: str) -> str:
    return " OR ".join(
        f"contains({value}, {literal(character)})" for character in characters
    )


def _replace_all(value: str, replacements: Mapping[str, str]) -> str:
    for old, new in replacements.items():
        value = f"replace({value}, {literal(old)}, {literal(new)})"
    return value
