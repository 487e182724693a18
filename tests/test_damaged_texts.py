"""Fuzz tests comparing parsing of corrupted files and specs against the standard parsers. All inputs are synthetic."""

import random

import pytest

from rowmint.sources.files import parse_files
from rowmint.sources.specs import parse_specs
from tests.brute_force import null_percent, parse_file
from tests.helpers import collect_rows
from tests.odd_tables import make_spec_json, xml

VALID_FILES = {
    "csv": 'a,"b,c"\r\n1,"x ""y"""\r\n, z\r\n',
    "json": '[{"a": "1", "b": null}, {"a": "x\\"\\\\y\\n", "b": ""}]',
    "xml": '<?xml version="1.0" ?>'
    + xml(
        *(
            f'<a type="str">{text}</a><key name="b&amp;" type="null"/>'
            for text in ("x&lt;&#65;", "<![CDATA[y]]>")
        )
    ),
}
INSERTIONS = [
    *"\"',:{}[]<>/&;#=\\ \t\r\n-.0a",
    "\r\n",
    "null",
    "<!---->",
    ' x="1"',
    ' name="n"',
    "<item/>",
    "<?p q?>",
]


def generate_corrupted_variants(text, count=6000):
    rng, variants = random.Random(1), set()
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(variant) + 1)
            delete_count = rng.choice([0, 0, 1, 1, 2, 9])
            insertion = rng.choice(["", rng.choice(INSERTIONS)])
            variant = variant[:start] + insertion + variant[start + delete_count :]
        variants.add(variant)
    return sorted(variants)


@pytest.mark.parametrize("layout", VALID_FILES)
def test_parse_files_matches_reference_on_corrupted_input(spark, layout):
    rows = [
        (f"f.{layout}", text, text)
        for text in generate_corrupted_variants(VALID_FILES[layout])
    ]
    parsed = parse_files(
        spark.createDataFrame(rows, "file_name STRING, content STRING, text STRING")
    )
    mismatches = []
    for text, names, cells in collect_rows(
        parsed.select("text", "column_names", "cells")
    ):
        expected_names, expected_rows = parse_file(f"f.{layout}", text) or (None, None)
        if (names, cells) != (
            expected_names,
            expected_rows and [cell for row in expected_rows for cell in row],
        ):
            mismatches.append((text, names, cells))
    assert mismatches == []


def test_parse_specs_matches_reference_on_corrupted_input(spark, stored, catalog):
    columns = [
        ("a", "name", ("null_percent", "10")),
        ("b", "city", ("null_percent", 20)),
    ]
    bodies = generate_corrupted_variants(
        make_spec_json(
            columns, 10, locale="de_DE", output_format="xml", note={"x": [1, "\\"]}
        )
    )
    parsed = parse_specs(
        spark.createDataFrame([[body] for body in bodies], "body STRING"), catalog
    )
    mismatches = []
    for body, failed_check, percents in collect_rows(
        parsed.select("body", "failed_check", "columns.null_percent")
    ):
        expected = stored.read_spec(body)
        percents_ok = failed_check or percents == list(
            map(null_percent, expected.columns)
        )
        if failed_check != expected.failed_check or not percents_ok:
            mismatches.append((body, failed_check, expected.failed_check))
    assert mismatches == []
