"""Tests for reading, auditing and repairing delivered files."""

import csv
import io
import json
import re
from collections import Counter, defaultdict

from rowmint.jobs.folders import compact_files
from rowmint.queries import files as queries
from rowmint.sources.tables import read_table
from tests.brute_force import (
    has_valid_check_digits,
    null_percent,
    options_text,
    underscored,
)
from tests.helpers import (
    assert_same_rows,
    latest_scratch_dir,
    collect_rows,
    list_visible_files,
)


def nonempty_files(tables):
    return [file for file in tables.files if file["rows"]]


def broken_file_ids(tables):
    return [[file["file_id"]] for file in tables.files if file["rows"] is None]


def flatten_cells(files):
    return [
        (file["file_id"], row_no, col_no, name, value)
        for file in files
        for row_no, row in enumerate(file["rows"], 1)
        for col_no, (name, value) in enumerate(zip(file["names"], row), 1)
    ]


def quarantined_ids(spark, output_dir):
    return (
        spark.read.parquet(str(output_dir))
        .filter("shelf = 'quarantine'")
        .select("file_id")
    )


def test_reads_valid_files_and_quarantines_corrupt_files(spark, tables):
    cells_df = queries.read_delivered_files(spark, tables.folder)
    assert_same_rows(
        quarantined_ids(spark, latest_scratch_dir(spark, "decoded-files")),
        broken_file_ids(tables),
    )
    assert_same_rows(cells_df, flatten_cells(nonempty_files(tables)))


def test_conversion_matches_stdlib_writers(spark, tables):
    expected = []
    for file in nonempty_files(tables):
        rows = [
            [cell and cell.replace("\n", " ").replace("\r", "") for cell in row]
            for row in file["rows"]
        ]
        csv_buffer = io.StringIO()
        csv.writer(csv_buffer).writerows(row or [""] for row in [file["names"], *rows])
        records = [dict(zip(file["names"], row)) for row in rows]
        expected += [
            (file["file_id"], "csv", csv_buffer.getvalue()),
            (file["file_id"], "json", json.dumps(records)),
        ]
    assert_same_rows(queries.convert_delivered_files(spark, tables.folder), expected)

    output_dir = latest_scratch_dir(spark, "converted")
    written_files = {
        path.name: path.read_bytes().decode()
        for path in list_visible_files(output_dir / "files")
    }
    assert written_files == {
        f"{file_id}.{file_format}": content
        for file_id, file_format, content in expected
    }
    assert_same_rows(
        quarantined_ids(spark, output_dir / "list"), broken_file_ids(tables)
    )


def test_compaction_groups_files_by_folder_and_schema(spark, tables):
    groups = defaultdict(list)
    for file in nonempty_files(tables):
        groups[file["output_loc"], tuple(map(underscored, file["names"]))].append(file)
    expected = []
    for (folder, names), files in groups.items():
        values = [cell[-1] for cell in flatten_cells(files)]
        counts = (
            len(files),
            sum(len(file["rows"]) for file in files),
            values.count(None),
        )
        min_file_id = min(file["file_id"] for file in files)
        expected.append(
            (
                min_file_id,
                folder,
                list(names),
                *counts,
                sum(len(value or "") for value in values),
            )
        )
    assert_same_rows(queries.compact_folders(spark, tables.folder), expected)


def test_rerunning_compaction_overwrites_table(spark, odd, tmp_path):
    files_df = read_table(spark, odd.folder, "folder_files")
    compact_files(files_df, str(tmp_path))
    expected = [
        (file["file_id"], row_no, row)
        for file in nonempty_files(odd)
        for row_no, row in enumerate(file["rows"], 1)
    ]
    compacted_df = compact_files(files_df, str(tmp_path))
    assert_same_rows(
        compacted_df.filter("intact").select("file_id", "row_no", "cells"), expected
    )
    assert_same_rows(
        compacted_df.filter("NOT intact").select("file_id"), broken_file_ids(odd)
    )


def assert_generated(tables, cells, expected):
    assert Counter(cell[:-1] for cell in cells) == Counter(expected)
    locales = {
        file["file_id"]: file["spec"].locale for file in tables.files if file["spec"]
    }
    for file_id, _, _, method, value in cells:
        assert "\n" not in value and tables.is_method_value(
            locales[file_id], method, value
        )


def test_top_up_generates_missing_rows(spark, tables):
    expected = [
        (file["file_id"], row_no, *column)
        for file in tables.files
        if file["spec"] and file["rows"] is not None
        for row_no in range(len(file["rows"]) + 1, file["spec"].rows + 1)
        for column in file["spec"].methods_by_name.items()
    ]
    assert_generated(
        tables, collect_rows(queries.top_up_short_files(spark, tables.folder)), expected
    )


def test_backfill_adds_missing_columns_and_preserves_existing_cells(spark, tables):
    expected = [
        (file["file_id"], row_no, column["column_name"], column["faker_method"])
        for file in nonempty_files(tables)
        if file["spec"]
        for name, (_, column) in file["spec"].by_file_name.items()
        if name not in map(underscored, file["names"])
        for row_no in range(1, len(file["rows"]) + 1)
    ]
    assert_generated(
        tables,
        collect_rows(queries.backfill_spec_columns(spark, tables.folder)),
        expected,
    )

    backfilled_file_ids = {cell[0] for cell in expected}
    existing_df = spark.read.parquet(str(latest_scratch_dir(spark, "backfill"))).filter(
        "method_name IS NULL"
    )
    original_cells = flatten_cells(
        file for file in tables.files if file["file_id"] in backfilled_file_ids
    )
    assert_same_rows(
        existing_df.select("file_id", "row_no", "column_name", "value"),
        [(*cell[:2], *cell[3:]) for cell in original_cells],
    )


def expected_verdict(file):
    spec = file["spec"]
    if file["rows"] is None:
        return "broken"
    if spec is None:
        return "no_spec"
    if not file["file_name"].lower().endswith(spec.output_format.lower()):
        return "format"
    if len(file["rows"]) != spec.rows:
        return "rows"
    return (
        "ok"
        if list(dict.fromkeys(map(underscored, file["names"])))
        == list(spec.by_file_name)
        else "columns"
    )


def test_files_against_specs(spark, tables):
    expected = [
        (
            file["file_id"],
            expected_verdict(file),
            None if file["rows"] is None else len(file["rows"]),
            file["spec"] and file["spec"].rows,
        )
        for file in tables.files
    ]
    assert_same_rows(queries.audit_files_against_specs(spark, tables.folder), expected)


def test_null_rates(spark, tables):
    values_by_column = defaultdict(list)
    for file, _, _, value, spec_col_no, column in tables.cells_with_specs():
        if null_percent(column) is not None:
            values_by_column[file["spec_id"], spec_col_no, null_percent(column)].append(
                value
            )
    expected = []
    for (spec_id, col_no, percent), values in values_by_column.items():
        cell_count = len(values)
        null_count = values.count(None)
        is_outlier = (
            100 * null_count - percent * cell_count
        ) ** 2 > 16 * cell_count * percent * (100 - percent)
        expected.append(
            (
                spec_id,
                col_no,
                cell_count,
                null_count,
                percent,
                100 * null_count / cell_count,
                is_outlier,
            )
        )
    assert_same_rows(queries.audit_null_rates(spark, tables.folder), expected)


def test_value_formats(spark, tables):
    grouped_values = defaultdict(list)
    for file, _, _, value, _, column in tables.cells_with_specs():
        if (
            value is not None
            and not options_text(column).strip()
            and tables.methods[column["faker_method"]]["shape"]
        ):
            grouped_values[file["output_loc"], column["faker_method"]].append(value)
    expected = []
    for (folder, method), values in grouped_values.items():
        invalid_values = [
            value
            for value in values
            if not re.fullmatch(tables.methods[method]["shape"], value)
        ]
        expected.append(
            (
                folder,
                method,
                len(values),
                len(invalid_values),
                min(invalid_values, default=None),
            )
        )
    assert_same_rows(queries.audit_value_shapes(spark, tables.folder), expected)


def test_check_digits(spark, tables):
    expected = []
    for file, row_no, col_no, value, _, column in tables.cells_with_specs():
        name = column["faker_method"]
        method = tables.methods[column["faker_method"]]
        if value is not None and method["family"] == "check_digit":
            format_match = re.fullmatch(method["shape"], value)
            verdict = (
                "shape"
                if not format_match
                else "ok" if has_valid_check_digits(name, value) else "digit"
            )
            expected.append((file["file_id"], row_no, col_no, name, verdict))
    assert {row[-1] for row in expected} == {"shape", "digit", "ok"}
    assert_same_rows(queries.audit_check_digits(spark, tables.folder), expected)


def test_word_frequencies(spark, tables):
    word_counts = defaultdict(Counter)
    for file, _, _, value, _, column in tables.cells_with_specs():
        pack = tables.pack(file["spec"].locale, column["faker_method"])
        if value is not None and pack and not pack.are_patterns:
            word_counts[file["spec"].locale, column["faker_method"]][value] += 1
    expected = []
    for (locale, method), counts in word_counts.items():
        probabilities = tables.pack(locale, method).shares
        known_count = sum(counts[word] for word in probabilities)
        terms = (
            (counts[word] - known_count * p) ** 2 / (known_count * p)
            for word, p in probabilities.items()
        )
        unused_count = sum(counts[word] == 0 for word in probabilities)
        chi_square = sum(terms) if known_count else None
        expected.append(
            (
                locale,
                method,
                len(probabilities),
                known_count,
                counts.total() - known_count,
                unused_count,
                chi_square,
            )
        )
    assert_same_rows(queries.audit_word_frequencies(spark, tables.folder), expected)


def test_column_profiles(spark, tables):
    cells_by_column = defaultdict(list)
    for file in nonempty_files(tables):
        for file_id, _, _, name, value in flatten_cells([file]):
            cells_by_column[file["output_loc"], underscored(name)].append(
                (file_id, value)
            )
    expected = []
    for key, cells in cells_by_column.items():
        counts = Counter(value for _, value in cells if value is not None)
        mode = min(counts, key=lambda value: (-counts[value], value), default=None)
        lengths = (
            min(map(len, counts), default=None),
            max(map(len, counts), default=None),
        )
        file_count = len({file_id for file_id, _ in cells})
        expected.append(
            (
                *key,
                file_count,
                len(cells),
                len(cells) - counts.total(),
                len(counts),
                *lengths,
                mode,
                counts[mode],
            )
        )
    assert_same_rows(queries.profile_delivered_columns(spark, tables.folder), expected)


def test_duplicate_deliveries(spark, tables):
    original_ids, expected = {}, []
    for file in sorted(
        nonempty_files(tables), key=lambda file: (file["written_at"], file["file_id"])
    ):
        rows = tuple(tuple(cell or "" for cell in row) for row in file["rows"])
        original_id = original_ids.setdefault(
            (file["output_loc"], *map(underscored, file["names"]), rows),
            file["file_id"],
        )
        if original_id != file["file_id"]:
            expected.append((file["file_id"], original_id, len(rows)))
    assert_same_rows(queries.find_repeated_deliveries(spark, tables.folder), expected)
