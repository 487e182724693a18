"""SQL expressions for validating and parsing CSV, JSON and XML file content.

The regex groups are atomic or possessive to prevent backtracking, so matching takes linear time and constant
stack space regardless of file size.
"""

from rowmint.functions.layouts import XML_NAME, is_xml_writable
from rowmint.functions.sql import literal, matches, switch, strip_quotes

_CSV_FIELD = r'(?>"(?:[^"\r\n]+|"")*+"|[^",\r\n]*)'
_CSV_NEXT_FIELD = rf"\G({_CSV_FIELD})(?:,|\r\n)"

_WHITESPACE = r"[ \t\r\n]"
_OPTIONAL_WHITESPACE = f"{_WHITESPACE}*+"

_JSON_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = f"{_JSON_STRING}{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}(?:{_JSON_STRING}|null){_OPTIONAL_WHITESPACE}"
_JSON_OBJECT = rf"\{{{_OPTIONAL_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_OPTIONAL_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_OPTIONAL_WHITESPACE}"
_JSON_FILE = rf"{_OPTIONAL_WHITESPACE}\[{_OPTIONAL_WHITESPACE}(?:{_JSON_OBJECT}(?:,{_OPTIONAL_WHITESPACE}{_JSON_OBJECT})*+)?+\]{_OPTIONAL_WHITESPACE}"

# The five predefined XML entities.
_XML_ENTITIES = {"&amp;": "&", "&apos;": "'", "&gt;": ">", "&lt;": "<", "&quot;": '"'}
_XML_CHAR_REFERENCE = "&#(?:[0-9]++|x[0-9a-fA-F]++);"
_XML_ESCAPE = f"{'|'.join(_XML_ENTITIES)}|{_XML_CHAR_REFERENCE}"
# Code point ranges allowed in a numeric character reference.
_XML_CHARACTER_RANGES = (
    (0x9, 0xA),
    (0xD, 0xD),
    (0x20, 0xD7FF),
    (0xE000, 0xFFFD),
    (0x10000, 0x10FFFF),
)

# Text content, and the whitespace, comments and processing instructions (PIs) allowed between elements.
_XML_COMMENT_OR_PI = rf"<!--(?:[^-]+|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]){XML_NAME}(?:{_WHITESPACE}(?:[^?]+|\?(?!>))*+)?+\?>"
_XML_CDATA = r"<!\[CDATA\[(?:[^\]]+|\](?!\]>))*+\]\]>"
_XML_TEXT = rf"(?:[^<&\]]+|\](?!\]>)|{_XML_ESCAPE}|{_XML_CDATA}|{_XML_COMMENT_OR_PI})*+"
_XML_MISC = f"(?:{_WHITESPACE}+|{_XML_COMMENT_OR_PI})*+"

# Attributes. A cell has exactly one type attribute; the form the writers emit is tried first.
_XML_EQUALS = f"{_OPTIONAL_WHITESPACE}={_OPTIONAL_WHITESPACE}"
_XML_ATTRIBUTE_VALUE = (
    f"""(?:"(?:[^"<&]+|{_XML_ESCAPE})*+"|'(?:[^'<&]+|{_XML_ESCAPE})*+')"""
)
_XML_ATTRIBUTE = f"(?:{_WHITESPACE}++{XML_NAME}{_XML_EQUALS}{_XML_ATTRIBUTE_VALUE})"
_XML_OTHER_ATTRIBUTES = (
    f"(?:(?!{_OPTIONAL_WHITESPACE}type{_XML_EQUALS}){_XML_ATTRIBUTE})*+"
)
_XML_TYPE = f"""{_WHITESPACE}++type{_XML_EQUALS}(?:"(?:str|null)"|'(?:str|null)')"""
_XML_UP_TO_NAME = f"{_XML_ATTRIBUTE}*?{_WHITESPACE}++name{_XML_EQUALS}"
_XML_CELL_ATTRIBUTES = (
    f'(?: type="str"(?=>)|(?!{_XML_UP_TO_NAME}{_XML_ATTRIBUTE_VALUE}{_XML_UP_TO_NAME})'
    f"{_XML_OTHER_ATTRIBUTES}{_XML_TYPE}{_XML_OTHER_ATTRIBUTES}{_OPTIONAL_WHITESPACE})"
)

# Document structure, from a single cell up to the whole file.
_XML_CELL = rf"<(?<tag>{XML_NAME}){_XML_CELL_ATTRIBUTES}(?:/>|>(?<text>{_XML_TEXT})</\k<tag>{_OPTIONAL_WHITESPACE}>)"
_XML_ITEM_START = f"<item{_XML_ATTRIBUTE}*+{_OPTIONAL_WHITESPACE}"
_XML_ITEM = f"{_XML_ITEM_START}(?:/>|>{_XML_MISC}(?:{_XML_CELL}{_XML_MISC})*+</item{_OPTIONAL_WHITESPACE}>)"
_XML_DECLARATION_VALUE = rf"""{_XML_EQUALS}(?:"[\w.-]*+"|'[\w.-]*+')"""
_XML_DECLARATION = rf"<\?xml{_WHITESPACE}++version{_XML_DECLARATION_VALUE}(?:{_WHITESPACE}++(?:encoding|standalone){_XML_DECLARATION_VALUE})*+"
_XML_ROOT_START = rf"\x{{feff}}?+(?:{_XML_DECLARATION}{_OPTIONAL_WHITESPACE}\?>)?+{_XML_MISC}<root{_XML_ATTRIBUTE}*+{_OPTIONAL_WHITESPACE}"
_XML_FILE = f"{_XML_ROOT_START}(?:/>|>{_XML_MISC}(?:{_XML_ITEM}{_XML_MISC})*+</root{_OPTIONAL_WHITESPACE}>){_XML_MISC}"

# Extraction patterns. These assume the file has already been validated.
_XML_NEXT_ITEM = rf"\G(?:{_XML_ROOT_START}>)?+{_XML_MISC}({_XML_ITEM})"
_XML_NEXT_CELL = rf"\G(?:\A{_XML_ITEM_START}/?>)?+{_XML_MISC}({_XML_CELL})"
_XML_KEY_NAME = rf"\A<key{_XML_UP_TO_NAME}({_XML_ATTRIBUTE_VALUE})"
_XML_NULL_CELL = (
    rf"\A<{XML_NAME}{_XML_OTHER_ATTRIBUTES}{_WHITESPACE}++type{_XML_EQUALS}.null"
)


def is_csv_file(content: str, width: str) -> str:
    """Check whether the content consists of complete CSV lines with `width` fields each."""
    prefix = literal(rf"\A(?:{_CSV_FIELD}(?:,{_CSV_FIELD}){{")
    suffix = literal(r"}+\r\n)++\z")
    return (
        f"{content} RLIKE concat({prefix}, string(greatest({width} - 1, 0)), {suffix})"
    )


def parse_csv_values(lines: str) -> str:
    """Parse complete CSV lines into a flat array of fields. Empty fields become NULL, quoted or not."""
    return f"""transform(regexp_extract_all({lines}, {literal(_CSV_NEXT_FIELD)}), field -> CASE
        WHEN field = '' OR field = '""' THEN NULL
        WHEN startswith(field, '"') THEN replace({strip_quotes("field")}, '""', '"')
        ELSE field END)"""


def parse_json_objects(content: str) -> str:
    """Parse JSON content into one map per row with keys preserved, or NULL if it does not match the layout."""
    return f"IF({matches(content, _JSON_FILE)}, from_json({content}, 'ARRAY<MAP<STRING, STRING>>'), NULL)"


def parse_xml_items(content: str) -> str:
    """Parse XML content into one array of cell elements per row, or NULL if it does not match the layout."""
    items = f"regexp_extract_all({content}, {literal(_XML_NEXT_ITEM)})"
    elements = f"regexp_extract_all(item, {literal(_XML_NEXT_CELL)})"
    return f"IF({_is_xml_file(content)}, transform({items}, item -> {elements}), NULL)"


def extract_xml_names(elements: str) -> str:
    """Extract each element's column name from its tag, or from the name attribute of a `key` element."""
    quoted_name = f"regexp_extract(element, {literal(_XML_KEY_NAME)})"
    normalized_name = f"regexp_replace({strip_quotes(quoted_name)}, {literal(rf'\r\n|{_WHITESPACE}')}, ' ')"
    tag_pattern = literal(r"\A<(\S+)")
    return f"""transform({elements}, element ->
        IF(startswith(element, '<key') AND {quoted_name} != '', {unescape_xml(normalized_name)}, regexp_extract(element, {tag_pattern})))"""


def extract_xml_values(elements: str) -> str:
    """Extract each element's decoded text, or NULL for elements marked as null."""
    # Fast path: most elements only need their tags stripped. Any that still start with a tag are fully decoded.
    plain_pattern = literal(r'\A<[^ ]+ type="str">((?>[^<&\r]*))</[^>]+>')
    stripped = (
        f"transform({elements}, whole -> regexp_replace(whole, {plain_pattern}, '$1'))"
    )
    text = f"regexp_replace(regexp_extract(element, {literal(_XML_CELL)}, 2), {literal(r'\r\n?')}, '\\n')"
    return f"""transform({stripped}, element -> CASE
        WHEN NOT startswith(element, '<') THEN element
        WHEN element RLIKE {literal(_XML_NULL_CELL)} THEN NULL
        ELSE {unescape_xml(text)} END)"""


def unescape_xml(text: str) -> str:
    """Decode XML text content. Line endings must already be normalized."""
    token_pattern = literal(f"{_XML_ESCAPE}|{_XML_CDATA}|{_XML_COMMENT_OR_PI}|[^<&]+")
    entities = {
        entity: literal(character) for entity, character in _XML_ENTITIES.items()
    }
    character = f"decode(unhex(concat('0000FEFF', lpad(hex({_parse_code_point('piece')}), 8, '0'))), 'UTF-32')"
    return f"""array_join(transform(regexp_extract_all({text}, {token_pattern}, 0), piece -> CASE
        WHEN startswith(piece, '&#') THEN {character}
        WHEN startswith(piece, '<![') THEN substring(piece, 10, length(piece) - 12)
        WHEN startswith(piece, '<') THEN ''
        ELSE {switch("piece", entities, "piece")} END), '')"""


def _is_xml_file(content: str) -> str:
    char_refs = f"regexp_extract_all({content}, {literal(f'{_XML_CDATA}|{_XML_COMMENT_OR_PI}|({_XML_CHAR_REFERENCE})')})"
    code_points = f"transform(array_remove({char_refs}, ''), number -> {_parse_code_point('number')})"
    is_allowed = " OR ".join(
        f"code >= {first} AND code <= {last}" for first, last in _XML_CHARACTER_RANGES
    )
    return f"""{matches(content, _XML_FILE)} AND {is_xml_writable(content)}
        AND (NOT contains({content}, '&#') OR forall({code_points}, code -> {is_allowed}))"""


def _parse_code_point(char_ref: str) -> str:
    """Parse a character reference such as &#233; or &#xE9;. Return NULL if it exceeds seven significant digits."""
    digits = f"regexp_extract({char_ref}, '^&#x?0*([0-9a-fA-F]{{1,7}});')"
    return f"try_cast(conv({digits}, IF(startswith({char_ref}, '&#x'), 16, 10), 10) AS INT)"
