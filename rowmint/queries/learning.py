"""Queries that predict each column's generator method and infer specs from the predictions."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.learning.classifier import predict_holdout
from rowmint.learning.drafts import infer_specs
from rowmint.learning.features import build_name_examples, build_value_examples
from rowmint.queries.inputs import (
    load_valid_specs_and_catalog,
    read_repartitioned_table,
)


def infer_column_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on column values from 80% of the files and predict generator methods for the holdout set."""
    files = read_repartitioned_table(spark, data_dir, "folder_files")
    return predict_holdout(
        build_value_examples(files, *load_valid_specs_and_catalog(spark, data_dir)),
        "file_id",
    )


def suggest_methods_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on column names from 80% of the specs and predict generator methods for the holdout set."""
    specs, _ = load_valid_specs_and_catalog(spark, data_dir)
    return predict_holdout(build_name_examples(specs), "spec_id")


def draft_specs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft spec for each delivered file whose spec is missing."""
    return infer_specs(
        read_repartitioned_table(spark, data_dir, "folder_files"),
        *load_valid_specs_and_catalog(spark, data_dir)
    )
