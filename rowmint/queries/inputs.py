"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.operators.vocabulary import Vocabularies
from rowmint.session import ensure_min_partitions
from rowmint.sources.catalog import Catalog, read_catalog, read_catalog_metadata
from rowmint.sources.specs import parse_valid_specs
from rowmint.sources.tables import read_table


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions to run expensive per-row work on all cores, even if it is small."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name))


def load_raw_specs_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    """Load the unparsed specs and the catalog."""
    return read_repartitioned_table(spark, data_dir, "spec_files"), read_catalog(
        spark, data_dir
    )


def load_valid_specs_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    """Load the parsed, valid specs and the catalog they were validated against."""
    raw_specs, catalog = load_raw_specs_and_catalog(spark, data_dir)
    return parse_valid_specs(raw_specs, catalog), catalog


def load_specs_and_catalog_metadata(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    """Like `load_valid_specs_and_catalog`, but skip the locale packs for queries that generate no values."""
    catalog = read_catalog_metadata(spark, data_dir)
    return (
        parse_valid_specs(
            read_repartitioned_table(spark, data_dir, "spec_files"), catalog
        ),
        catalog,
    )


def load_vocabularies(spark: SparkSession, data_dir: str) -> Vocabularies:
    """Load the user-supplied vocabularies, filtering out null and empty words."""
    return Vocabularies(
        read_table(spark, data_dir, "vocabulary_words").filter("word != ''")
    )


def read_distinct_staged_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `row_id` and `columns` from the staged rows and deduplicate. Rows sharing an ID are exact duplicates."""
    return (
        read_table(spark, data_dir, "staged_rows").select("row_id", *columns).distinct()
    )
