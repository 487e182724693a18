"""Holdout accuracy of method prediction and spec inference."""

import datetime
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowmint import export_table, parse_spec
from rowmint.learning.classifier import predict_holdout
from rowmint.learning.drafts import infer_specs
from rowmint.plans.specs import bind_options
from rowmint.queries import learning as queries
from rowmint.queries.inputs import load_valid_specs_and_catalog
from rowmint.sources.specs import parse_valid_specs
from rowmint.sources.tables import SCHEMAS, read_table
from tests.brute_force import options_text, parse_options, underscored
from tests.helpers import assert_same_rows, collect_rows, list_visible_files
from tests.odd_tables import make_spec_json


def accuracy(pairs):
    pairs = [(label, predicted) for label, predicted in pairs if label is not None]
    return sum(label == predicted for label, predicted in pairs) / len(pairs)


def get_spec_column(file, name):
    return (
        file["spec"].by_file_name.get(underscored(name), (0, {}))[1]
        if file["spec"]
        else {}
    )


def test_predicts_method_for_every_non_empty_holdout_column(spark, tables):
    expected = [
        (file["file_id"], index + 1, get_spec_column(file, name).get("faker_method"))
        for file in tables.files
        if file["file_id"] % 5 == 0
        for index, name in enumerate(file["names"] or [])
        if any(row[index] is not None for row in file["rows"])
    ]
    predictions = queries.infer_column_methods(spark, tables.folder)
    assert_same_rows(
        predictions.filter("predicted_method IS NOT NULL").drop("predicted_method"),
        expected,
    )


def test_methods_are_inferred_from_values(spark, data_dir):
    assert (
        accuracy(
            row[-2:]
            for row in collect_rows(queries.infer_column_methods(spark, data_dir))
        )
        >= 0.85
    )


def test_methods_are_suggested_by_name(spark, stored):
    rows = collect_rows(queries.suggest_methods_by_name(spark, stored.folder))
    assert len(rows) == sum(
        len(spec.columns) for spec_id, spec in stored.specs.items() if spec_id % 5 == 0
    )
    assert len({(name, predicted) for _, _, name, _, predicted in rows}) == len(
        {row[2] for row in rows}
    )
    assert accuracy(row[-2:] for row in rows) >= 0.75


@pytest.mark.parametrize(
    "training, predicted",
    [([], None), ([(1, "city", ["a"]), (2, None, ["b"])], "city")],
)
def test_holdout_labels_do_not_leak_into_training(spark, training, predicted):
    schema = "id INT, true_method STRING, features ARRAY<STRING>"
    examples = spark.createDataFrame([*training, (5, "name", ["b"])], schema)
    assert_same_rows(predict_holdout(examples, "id"), [(5, "name", predicted)])


def test_infers_runnable_spec_for_each_file_without_one(spark, tables, catalog):
    inferred_specs = queries.draft_specs_from_files(spark, tables.folder).select(
        "file_id", "body"
    )
    runnable = bind_options(parse_valid_specs(inferred_specs, catalog), catalog).filter(
        "size(faults) = 0"
    )
    expected = [
        (f["file_id"], len(f["rows"]), f["names"])
        for f in tables.files
        if f["names"] and not f["spec"]
    ]
    assert_same_rows(
        runnable.select("file_id", "num_rows", "columns.column_name"), expected
    )


def test_inference_recovers_held_out_specs(spark, stored):
    files = read_table(spark, stored.folder, "folder_files")
    masked_files = files.withColumn(
        "config_file", F.expr("IF(file_id % 3 = 0, NULL, config_file)")
    )
    inferred_specs = dict(
        collect_rows(
            infer_specs(
                masked_files, *load_valid_specs_and_catalog(spark, stored.folder)
            ).select("file_id", "body")
        )
    )

    locales = []
    methods = []
    option_matches = Counter()
    for file in (
        file
        for file in stored.files
        if file["spec"] and file["file_id"] in inferred_specs
    ):
        inferred_spec = json.loads(inferred_specs[file["file_id"]])
        locales.append((file["spec"].locale, inferred_spec["locale"]))
        for column, values in zip(
            inferred_spec["columns"], zip(*file["rows"]), strict=True
        ):
            expected_column = get_spec_column(file, column["column_name"])
            methods.append(
                (expected_column.get("faker_method"), column["faker_method"])
            )
            observed_null_percent = 100 * values.count(None) / len(values)
            assert float(column.get("null_percent", 0)) == pytest.approx(
                observed_null_percent, abs=0.06
            )
            expected_options = parse_options(options_text(expected_column)) or {}
            for name, value in parse_options(options_text(column)).items():
                option_matches[
                    name in expected_options
                    and (name == "end_datetime" or expected_options[name] == value)
                ] += 1
    assert accuracy(locales) >= 0.85 and accuracy(methods) >= 0.85
    assert option_matches[True] >= 0.7 * option_matches.total() > 0


def test_infers_options_despite_outlier_first_row_and_many_candidate_patterns(
    spark, catalog, tmp_path
):
    options = {
        "date": "pattern='%d-%m-%Y', end_datetime=datetime.date(2000, 1, 1)",
        "email": "domain='qa.test'",
        "bothify": "text='SKU-??-###'",
    }
    body = make_spec_json(
        [
            (method, method, ("faker_method_param", text))
            for method, text in options.items()
        ],
        300,
    )
    export_table(
        spark,
        parse_spec(spark, body, catalog),
        catalog,
        str(tmp_path),
        single_file=True,
    )
    header, _, *lines = (
        list_visible_files(tmp_path)[0].read_bytes().decode().split("\r\n")
    )
    edited_csv = "\r\n".join(
        [header, "01-06-2023,someone@else.example,by hand", *lines]
    )
    file_rows = [
        (1, "out", "1.csv", "0.json", None, edited_csv),
        (2, "out", "2.csv", None, None, edited_csv),
    ]

    distractor_specs = [
        make_spec_json(
            [("a", "date", ("faker_method_param", f"pattern='%Y/{index}'"))] * 2
        )
        for index in range(60)
    ]
    spec_rows = [
        (spec_id, f"{spec_id}.json", None, text)
        for spec_id, text in enumerate([body, *distractor_specs])
    ]
    specs = parse_valid_specs(
        spark.createDataFrame(spec_rows, SCHEMAS["spec_files"]), catalog
    )
    inferred_spec = json.loads(
        infer_specs(
            spark.createDataFrame(file_rows, SCHEMAS["folder_files"]), specs, catalog
        )
        .first()
        .body
    )

    date_options, email_options, bothify_options = (
        parse_options(options_text(column)) for column in inferred_spec["columns"]
    )
    assert (date_options["pattern"], email_options, bothify_options) == (
        "%d-%m-%Y",
        {"domain": "qa.test"},
        {"text": "SKU-??-###"},
    )
    assert (
        datetime.date(1999, 1, 1)
        < date_options["end_datetime"]
        <= datetime.date(2000, 1, 1)
    )
