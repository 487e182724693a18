"""Plain Python reference implementation of the spec, option, file and pack rules, sharing no code with the library."""

import ast
import csv
import datetime
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from xml.etree import ElementTree

import duckdb
import pyarrow.parquet as pq

csv.field_size_limit(2**30)

PLACEHOLDER_CHARS = {
    "#": "0123456789",
    "%": "123456789",
    "?": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}


@dataclass
class Spec:
    failed_check: str | None
    num_rows: int = 0
    locale: str = ""
    output_format: str = ""
    columns: tuple[dict, ...] = ()

    @property
    def rows(self):
        num_columns = len(self.columns)
        return (
            self.num_rows
            if self.num_rows * num_columns <= 100_000
            else round(Fraction(100_000, num_columns + 1))
        )

    @property
    def methods_by_name(self):
        return {
            column["column_name"]: column["faker_method"] for column in self.columns
        }

    @property
    def by_file_name(self):
        """Map each underscored column name to its 1-based position and definition, keeping the last duplicate."""
        return {
            underscored(column["column_name"]): (col_no, column)
            for col_no, column in enumerate(self.columns, 1)
        }


def underscored(name):
    return name.replace(" ", "_")


def refuse(constant):
    raise ValueError(constant)


def read_spec(body, locales, methods):
    try:
        document = json.loads(body, parse_constant=refuse)
    except (TypeError, ValueError):
        return Spec("json")
    if not isinstance(document, dict):
        return Spec("json")
    num_rows = document.get("num_rows")
    columns = document.get("columns")
    output_format = document.get("output_format", "csv")
    locale = "en_US" if document.get("locale") is None else document["locale"]
    if type(num_rows) is not int or not 0 < num_rows < 2**63:
        return Spec("num_rows")
    if not (isinstance(columns, list) and columns and all(map(is_column, columns))):
        return Spec("columns")
    if not (
        isinstance(output_format, str)
        and output_format.lower() in ("csv", "json", "xml")
    ):
        return Spec("output_format")
    if locale not in list(locales):
        return Spec("locale")
    failed_check = (
        None
        if all(column["faker_method"] in methods for column in columns)
        else "method"
    )
    return Spec(failed_check, num_rows, locale, output_format, tuple(columns))


def is_column(column):
    return isinstance(column, dict) and all(
        isinstance(column.get(key), str) for key in ("column_name", "faker_method")
    )


def null_percent(column):
    """Return the column's null percentage as a float, or None if it is invalid."""
    percent = column.get("null_percent")
    if percent is None or percent == "":
        return 0.0
    if isinstance(percent, str) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", percent):
        percent = float(percent)
    return (
        float(percent)
        if type(percent) in (int, float) and 0 <= percent <= 100
        else None
    )


def options_text(column):
    text = column.get("faker_method_param")
    return text if isinstance(text, str) else ""


def parse_options(text):
    """Return the options keyed by name, or None if they are malformed. The text is parsed, never evaluated."""
    try:
        call = ast.parse(f"options({text})", mode="eval").body
        options = {
            keyword.arg: parse_literal(keyword.value) for keyword in call.keywords
        }
    except (SyntaxError, ValueError, TypeError, OverflowError):
        return None
    is_supported_syntax = (
        not call.args and "\\" not in text and not text.rstrip().endswith(",")
    )
    return (
        options if is_supported_syntax and len(options) == len(call.keywords) else None
    )


def parse_literal(node):
    if isinstance(node, ast.Call) and ast.unparse(node.func) == "datetime.date":
        return datetime.date(*map(ast.literal_eval, node.args))
    value = ast.literal_eval(node)
    is_string_list = isinstance(value, list) and all(
        isinstance(item, str) for item in value
    )
    return (
        value
        if is_string_list or value is None or isinstance(value, (str, int))
        else refuse(value)
    )


def parse_file(name, content):
    """Return the column names and rows of a well-formed file, or None if it cannot be parsed."""
    reader = {"csv": read_csv, "json": read_json, "xml": read_xml}.get(
        name.lower().rpartition(".")[2]
    )
    if reader is None or content is None or "." not in name:
        return None
    try:
        rows = reader(content)
    except (ValueError, KeyError, csv.Error, ElementTree.ParseError):
        return None
    column_names = [name for name, _ in rows[0]] if rows else []
    if len(set(column_names)) < len(column_names) or any(
        [name for name, _ in row] != column_names for row in rows
    ):
        return None
    return column_names, [[value for _, value in row] for row in rows]


def read_csv(content):
    *lines, trailing_text = content.split("\r\n")
    if (
        trailing_text
        or not lines
        or any("\r" in line or "\n" in line for line in lines)
    ):
        refuse("line ends")
    if any('"' in re.sub(r'(^|(?<=,))"([^"]|"")*"(?=,|$)', "", line) for line in lines):
        refuse("stray quote")
    header, *rows = (next(csv.reader([line], strict=True)) or [""] for line in lines)
    return [
        [(name, field or None) for name, field in zip(header, row, strict=True)]
        for row in rows
    ]


def read_json(content):
    rows = json.loads(content, object_pairs_hook=tuple, parse_constant=refuse)
    if not isinstance(rows, list) or not all(isinstance(row, tuple) for row in rows):
        refuse("no array of objects")
    return [
        [(name, v if v is None or isinstance(v, str) else refuse(v)) for name, v in row]
        for row in rows
    ]


def read_xml(content):
    root = ElementTree.fromstring(content)
    text_nodes = [
        root.text,
        *(
            text
            for item in root
            for text in (item.text, item.tail, *(cell.tail for cell in item))
        ),
    ]
    if root.tag != "root" or any(
        item.tag != "item" or any(map(len, item)) for item in root
    ):
        refuse("other elements")
    if any((text or "").strip() for text in text_nodes):
        refuse("loose text")
    return [[parse_xml_cell(cell) for cell in item] for item in root]


def parse_xml_cell(cell):
    name = cell.get("name", "key") if cell.tag == "key" else cell.tag
    return name, {"str": cell.text or "", "null": None}[cell.get("type")]


def has_valid_check_digits(method, code):
    code = code.replace("-", "")
    if method == "iban":
        return (
            int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
        )
    digits = [10 if char == "X" else int(char) for char in reversed(code)]
    if method == "isbn10":
        return sum(weight * digit for weight, digit in enumerate(digits, 1)) % 11 == 0
    if method == "credit_card_number":
        return (
            sum(digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        ) % 10 == 0
    return (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10 == 0


class Tables:
    """Read a directory of Parquet tables as Python objects."""

    def __init__(self, folder):
        self.folder = folder
        self._rows = {}

    def rows(self, name):
        if name not in self._rows:
            self._rows[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._rows[name]

    def sql(self, statement):
        with duckdb.connect() as connection:
            for (path,) in connection.execute(
                f"SELECT file FROM glob('{self.folder}/*.parquet')"
            ).fetchall():
                name = path.rpartition("/")[2].removesuffix(".parquet")
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
            result = connection.execute(statement)
            return [column[0] for column in result.description], result.fetchall()

    @cached_property
    def methods(self):
        return {
            row["method_name"]: row
            for row in self.rows("method_catalog")
            if row["result_type"] == "string"
        }

    @cached_property
    def locales(self):
        return {row["locale"] for row in self.rows("locale_words")}

    @cached_property
    def staged(self):
        return {row["row_id"]: row for row in self.rows("staged_rows")}

    @cached_property
    def specs(self):
        """Valid specs keyed by spec ID."""
        parsed_specs = {
            row["spec_id"]: self.read_spec(row["body"])
            for row in self.rows("spec_files")
        }
        return {
            spec_id: spec
            for spec_id, spec in parsed_specs.items()
            if spec.failed_check is None
        }

    @cached_property
    def spec_ids(self):
        """IDs of the valid specs, keyed by config file path."""
        return {
            row["config_file"]: row["spec_id"]
            for row in self.rows("spec_files")
            if row["spec_id"] in self.specs
        }

    @cached_property
    def files(self):
        """Rows of folder_files, enriched with `names` and `rows` if well-formed and `spec` and `spec_id` if matched."""
        files = []
        for row in self.rows("folder_files"):
            names, rows = parse_file(row["file_name"], row["content"]) or (None, None)
            spec_id = self.spec_ids.get(row["config_file"])
            files.append(
                {
                    **row,
                    "names": names,
                    "rows": rows,
                    "spec_id": spec_id,
                    "spec": self.specs.get(spec_id),
                }
            )
        return files

    def read_spec(self, body):
        return read_spec(body, self.locales, self.methods)

    def cells_with_specs(self):
        """Yield (file, row_no, col_no, value, spec column number, spec column) for each cell with a spec column."""
        for file in self.files:
            for col_no, name in enumerate(file["names"] or [], 1):
                if match := file["spec"] and file["spec"].by_file_name.get(
                    underscored(name)
                ):
                    for row_no, row in enumerate(file["rows"], 1):
                        yield file, row_no, col_no, row[col_no - 1], *match

    @cached_property
    def packs(self):
        packs = defaultdict(dict)
        for table, column in (("locale_words", "word"), ("locale_formats", "pattern")):
            for row in self.rows(table):
                packs[row["locale"], row["kind"], column][row[column]] = row["weight"]
        return {
            key[:2]: WeightedPool(key[2] == "pattern", weights)
            for key, weights in packs.items()
        }

    def pack(self, locale, kind):
        return self.packs.get((locale, kind)) or self.packs.get(("en_US", kind))

    def chance(self, locale, kind, value):
        """Return the exact probability of sampling `value` for `kind`, or 0 if the packs cannot generate it."""
        return self.pattern_chance(locale, f"{{{kind}}}", value)

    def pattern_chance(self, locale, pattern, value):
        return self._pattern_ends(locale, pattern, value, 0).get(len(value), 0)

    def is_method_value(self, locale, method, value):
        """Check whether the method can generate the value, either verbatim or with newlines replaced by spaces."""
        if self.pack(locale, method):
            return self.chance(locale, method, value) > 0
        has_shape = re.fullmatch(self.methods[method]["shape"], value)
        if has_shape and method in ("date", "iso8601"):
            return 1970 <= datetime.datetime.fromisoformat(value).year < 2025
        return has_shape and (
            self.methods[method]["family"] != "check_digit"
            or has_valid_check_digits(method, value)
        )

    def _pattern_ends(self, locale, pattern, value, start):
        end_probs = {start: 1.0}
        for token in tokens_of(pattern):
            prefix_probs = end_probs
            end_probs = defaultdict(float)
            for offset, prefix_prob in prefix_probs.items():
                for end, token_prob in self._ends(locale, token, value, offset):
                    end_probs[end] += prefix_prob * token_prob
            if not end_probs:
                break
        return end_probs

    def _ends(self, locale, token, value, start):
        """Yield (end offset, probability) for each match of the token in `value` beginning at `start`."""
        if len(token) == 1:
            allowed_chars = PLACEHOLDER_CHARS.get(token, token)
            if start < len(value) and (
                value[start] in allowed_chars or (token, value[start]) == ("\n", " ")
            ):
                yield start + 1, 1 / len(allowed_chars)
        elif (pack := self.pack(locale, token[1:-1])).are_patterns:
            for pattern, pattern_prob in pack.shares.items():
                for end, match_prob in self._pattern_ends(
                    locale, pattern, value, start
                ).items():
                    yield end, pattern_prob * match_prob
        else:
            for end in range(start, min(len(value), start + pack.longest) + 1):
                if value[start:end] in pack.shares:
                    yield end, pack.shares[value[start:end]]


@cache
def tokens_of(pattern):
    return re.findall(r"\{\w+\}|.", pattern, re.DOTALL)


class WeightedPool:
    def __init__(self, are_patterns, weights):
        total = sum(weights.values())
        self.are_patterns = are_patterns
        self.shares = {text: weight / total for text, weight in weights.items()}
        self.longest = max(map(len, weights))
