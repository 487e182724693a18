"""Parsing and validation of a column's options string and null percent.

Options use Python keyword argument syntax, but they are parsed with regular expressions only and are
never executed.
"""

import re

from rowmint.errors import SpecError
from rowmint.functions.moments import DATE_FORMAT_CODES, EPOCH_DATE
from rowmint.functions.sql import is_in, literal, matches, switch, strip_quotes
from rowmint.sources.catalog import Catalog

PERCENT_REGEX = r"[0-9]+(?:\.[0-9]+)?"

_STRING_LITERAL = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_LIST_LITERAL = rf"\[\s*+(?:{_STRING_LITERAL}\s*+(?:,\s*+{_STRING_LITERAL}\s*+)*+)?\]"
_DATE_LITERAL = (
    r"datetime\s*+\.\s*+date\s*+\(\s*+(\d++)\s*+,\s*+(\d++)\s*+,\s*+(\d++)\s*+\)"
)
_ENTRY = rf"([\p{{L}}_][\p{{L}}\p{{Nd}}_]*+)\s*+=\s*+({_STRING_LITERAL}|-?\s*+\d++|True|False|None|{_LIST_LITERAL}|{_DATE_LITERAL})"
_ENTRIES = rf"\s*+(?:{_ENTRY}\s*+(?:,\s*+{_ENTRY}\s*+)*+)?"
_DATE_PATTERN = f"(?:[^%]++|{'|'.join(DATE_FORMAT_CODES)})*+"

# Maps each option that affects generated values to its entry field and validation predicate.
_OPTION_RULES = {
    "pattern": ("string", matches("entry.string", _DATE_PATTERN)),
    "end_datetime": ("day", f"entry.day > {literal(EPOCH_DATE)}"),
    "domain": ("string", "entry.string IS NOT NULL"),
    "schemes": ("strings", "size(entry.strings) > 0"),
    "text": ("string", "entry.string IS NOT NULL"),
}


def parse_option_entries(text: str) -> str:
    """Parse an options string into entries in their original order, or NULL if the syntax is invalid.

    Each entry has a `name`, the literal's `type` and `source`, and its value in `string`, `strings` or `day`.
    """
    raw_entries = f"""transform(regexp_extract_all({text}, {literal(_ENTRY)}, 0), written -> named_struct(
        'name', regexp_extract(written, {literal(_ENTRY)}, 1),
        'source', regexp_extract(written, {literal(_ENTRY)}, 2)))"""
    types_by_prefix = {
        "'": "string",
        '"': "string",
        "[": "list",
        "d": "date",
        "T": "boolean",
        "F": "boolean",
        "N": "none",
    }
    value_type = switch(
        "left(entry.source, 1)",
        {prefix: literal(name) for prefix, name in types_by_prefix.items()},
        "'integer'",
    )
    year, month, day = (
        f"try_cast(regexp_extract(entry.source, {literal(_DATE_LITERAL)}, {group}) AS INT)"
        for group in (1, 2, 3)
    )
    strings = f"transform(regexp_extract_all(entry.source, {literal(_STRING_LITERAL)}, 0), item -> {strip_quotes('item')})"
    return f"""IF({matches(text, _ENTRIES)}, transform({raw_entries}, entry -> named_struct(
        'name', entry.name,
        'type', {value_type},
        'source', entry.source,
        'string', IF({value_type} = 'string', {strip_quotes("entry.source")}, NULL),
        'strings', IF({value_type} = 'list', {strings}, NULL),
        'day', IF({value_type} = 'date' AND {year} >= 1 AND {year} <= 9999,
                  date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)), NULL))), NULL)"""


def is_well_formed(entries: str) -> str:
    """Check whether the entries parsed successfully, have unique names and contain no invalid dates."""
    return f"""({entries} IS NOT NULL
        AND size(array_distinct({entries}.name)) = size({entries})
        AND NOT exists({entries}, entry -> entry.type = 'date' AND entry.day IS NULL))"""


def format_entry_value(entry: str) -> str:
    """Format an entry's value as plain text, with no quotes or leading zeros and with list items joined by '|'."""
    padding_pattern = literal(r"\s|^-\s*+(?=0++$)|(?<!\d)0+(?=\d)")
    return switch(
        f"{entry}.type",
        {
            "string": f"{entry}.string",
            "integer": f"regexp_replace({entry}.source, {padding_pattern}, '')",
            "boolean": f"lower({entry}.source)",
            "list": f"array_join({entry}.strings, '|')",
            "date": f"string({entry}.day)",
        },
    )


def supports_option(catalog: Catalog, method: str, option: str) -> str:
    """Check whether the catalog lists `option` for `method`."""
    checks_by_method = {
        name: is_in(option, info.option_names)
        for name, info in catalog.methods.items()
        if info.option_names
    }
    return switch(method, checks_by_method, "false")


def get_options_error(catalog: Catalog, method: str, entries: str) -> str:
    """Return the first validation error, or NULL if the entries are valid for the method."""
    is_valid = switch(
        "entry.name", {name: rule for name, (_, rule) in _OPTION_RULES.items()}
    )
    errors = f"""transform({entries}, entry -> CASE
        WHEN NOT {supports_option(catalog, method, "entry.name")} THEN concat('unknown option ', entry.name)
        WHEN NOT coalesce({is_valid}, false) THEN concat('unusable ', entry.name, ' ', entry.source) END)"""
    return f"IF({is_well_formed(entries)}, get(array_compact({errors}), 0), 'unreadable options')"


def build_options_struct(entries: str) -> str:
    """Convert the entries to the options struct read by `CellContext`."""
    fields = (
        f"'{name}', get(filter({entries}, entry -> entry.name = '{name}'), 0).{value_field}"
        for name, (value_field, _) in _OPTION_RULES.items()
    )
    return f"named_struct({', '.join(fields)})"


def validate_null_percent(percent: float | str | None) -> float:
    """Return the null percent as a float, treating None and '' as 0. Raise `SpecError` unless it is a number in [0, 100]."""
    if percent is None or percent == "":
        return 0.0
    is_number = type(percent) in (int, float) or (
        isinstance(percent, str) and re.fullmatch(PERCENT_REGEX, percent)
    )
    if not is_number or not 0 <= float(percent) <= 100:
        raise SpecError(f"null percent {percent!r} is not a number from 0 to 100")
    return float(percent)
