"""Main export job: read a spec file, generate its table and write it to a folder."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rowmint import storage
from rowmint.errors import RowmintError, SpecError
from rowmint.functions.budget import MAX_CELLS, cap_rows
from rowmint.functions.draws import DEFAULT_SEED
from rowmint.functions.layouts import DEFAULT_FORMAT
from rowmint.functions.locations import REMOTE_PREFIX
from rowmint.functions.sql import identifier, literal
from rowmint.operators.added_locales import (
    get_covered_locales,
    add_sentinels_to_catalog,
    generate_with_vocabularies,
)
from rowmint.operators.columns import ColumnSpec, numbered_rows, with_generated
from rowmint.operators.vocabulary import Vocabularies
from rowmint.plans.requests import DEFAULT_FOLDER, STATUS_FAILURE, STATUS_SUCCESS
from rowmint.session import estimate_task_count
from rowmint.sinks.stores import store
from rowmint.sinks.tables import Delivery, write_table
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog
from rowmint.sources.open_catalog import with_typed_methods
from rowmint.sources.specs import parse_specs

_ROW_KEY = "__row_no"
_FAILED_CHECK_MESSAGES = {
    "json": "the text is not exactly one JSON object",
    "num_rows": "num_rows is not a whole number above 0",
    "columns": "columns is not a non-empty list of objects with column_name and faker_method",
    "output_format": "output_format is not csv, json or xml",
}


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table to generate. `rows_asked` holds the original count if the cell budget capped `num_rows`."""

    num_rows: int
    columns: tuple[ColumnSpec, ...]
    locale: str = DEFAULT_LOCALE
    output_format: str = DEFAULT_FORMAT
    rows_asked: int | None = None


@dataclass(frozen=True)
class JobResult:
    """Job outcome: status 200 with output counts, or 500 with the error. Reusing the seed reproduces the rows.

    `reduced` indicates that the cell budget capped `rows` below the spec's `rows_asked`.
    """

    status: int
    seed: int | None = None
    rows: int = 0
    files: int = 0
    rows_asked: int | None = None
    reduced: bool = False
    error: str | None = None


def parse_spec(
    spark: SparkSession,
    spec_text: str,
    catalog: Catalog,
    *,
    max_cells: int | None = None,
    plain: bool = False,
) -> TableSpec:
    """Parse a spec, validate it with the same checks as stored specs, and apply defaults.

    For duplicate column names, the last definition is used. `max_cells` applies the cell budget, and `plain`
    ignores options and null percentages. The locale is case-insensitive and may use a hyphen, as in de-at.
    """
    spec = parse_specs(
        spark.sql(f"SELECT * FROM VALUES ({literal(spec_text)}) AS given(body)"),
        catalog,
    ).first()
    if spec.failed_check in _FAILED_CHECK_MESSAGES:
        raise SpecError(_FAILED_CHECK_MESSAGES[spec.failed_check])
    locale = catalog.spelled_locale(spec.locale)
    catalog.check_locale(locale)

    columns = {}
    for raw_column in spec.columns:
        catalog.check_method(raw_column.method_name)
        column = ColumnSpec(raw_column.column_name, raw_column.method_name)
        if not plain:
            if raw_column.null_percent is None:
                raise SpecError(
                    f"null_percent of column {raw_column.col_no} is not a number from 0 to 100"
                )
            column = replace(
                column,
                options=raw_column.options_text,
                null_percent=raw_column.null_percent,
            )
        columns[column.name] = column
    num_rows = (
        spec.num_rows
        if max_cells is None
        else cap_rows(len(spec.columns), spec.num_rows, max_cells)
    )
    requested_rows = None if num_rows == spec.num_rows else spec.num_rows
    return TableSpec(
        num_rows, tuple(columns.values()), locale, spec.output_format, requested_rows
    )


def read_spec_text(spark: SparkSession, config_file: str) -> str:
    """Read a spec file from local or object storage. The path must end in .json."""
    if not config_file.lower().endswith(".json"):
        raise SpecError(f"the spec's path {config_file!r} does not end in .json")
    try:
        return storage.read_bytes(storage.qualify_uri(spark, config_file)).decode()
    except UnicodeDecodeError as error:
        raise SpecError(f"{config_file} is not UTF-8 text") from error


def generate_table(
    spark: SparkSession,
    spec: TableSpec,
    catalog: Catalog,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
    vocabularies: Vocabularies | None = None,
) -> DataFrame:
    """Generate the spec's table with single-line values, as a projection over a range with no input or shuffle.

    If `vocabularies` cover the spec's locale, names and places are sampled from them with a join instead.
    """
    partitions = partitions or estimate_task_count(
        spark, spec.num_rows * len(spec.columns)
    )
    rows_df = numbered_rows(spark, spec.num_rows, partitions).toDF(_ROW_KEY)
    generate = partial(
        with_generated,
        columns=spec.columns,
        key=_ROW_KEY,
        seed=seed,
        locale=spec.locale,
        flatten=True,
    )
    if vocabularies and spec.locale in get_covered_locales(vocabularies):
        generate_with_sentinels = partial(
            generate, catalog=add_sentinels_to_catalog(catalog, vocabularies)
        )
        return generate_with_vocabularies(
            rows_df, generate_with_sentinels, vocabularies, spec.locale, seed
        )
    return generate(rows_df, catalog=catalog).drop(_ROW_KEY)


def export_table(
    spark: SparkSession,
    spec: TableSpec,
    catalog: Catalog,
    folder: str,
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
    vocabularies: Vocabularies | None = None,
) -> Delivery:
    """Generate the spec's table with `generate_table` and append it to `folder`."""
    table_df = generate_table(spark, spec, catalog, seed, vocabularies=vocabularies)
    return write_table(table_df, folder, spec.output_format, single_file=single_file)


def export_parquet(
    spark: SparkSession,
    spec_text: str,
    catalog: Catalog,
    folder: str,
    *partition_by: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate a spec, write its table as Parquet to a new `folder`, and return the stored table.

    The spec may also use numeric, boolean, date, timestamp and array methods, and each column takes its method's
    result type. Spark's committer publishes files only after every task succeeds. To avoid one small file per task in
    each partition, row numbers are rebalanced by the partition columns before the remaining columns are generated.
    """
    catalog = with_typed_methods(catalog)
    spec = parse_spec(spark, spec_text, catalog)
    column_names = [column.name for column in spec.columns]
    if not set(partition_by) < set(column_names):
        raise SpecError(
            f"the partition columns must be some, but not all, of {column_names}"
        )
    generate = partial(
        with_generated, catalog=catalog, key=_ROW_KEY, seed=seed, locale=spec.locale
    )

    rows_df = numbered_rows(
        spark,
        spec.num_rows,
        estimate_task_count(spark, spec.num_rows * len(column_names)),
    ).toDF(_ROW_KEY)
    if partition_by:
        rows_df = generate(
            rows_df, [column for column in spec.columns if column.name in partition_by]
        )
        rows_df = rows_df.hint("rebalance", *map(identifier, partition_by))
    table_df = generate(
        rows_df, [column for column in spec.columns if column.name not in partition_by]
    ).drop(_ROW_KEY)
    return store(table_df, storage.qualify_uri(spark, folder), *partition_by).select(
        *map(identifier, column_names)
    )


def run_job(
    spark: SparkSession,
    config_file: str,
    output_loc: str = DEFAULT_FOLDER,
    *,
    catalog: Catalog,
    seed: int | None = None,
    compat: bool = False,
    vocabularies: Vocabularies | None = None,
) -> JobResult:
    """Read and validate a spec file, export its table and return the result. A failed job publishes nothing.

    Without a `seed`, each run generates different rows. `compat` processes the spec like a request: it applies the cell
    budget, ignores options and null percentages, and writes a single file. `vocabularies` add the locales they cover.
    """
    seed = secrets.randbits(63) if seed is None else seed
    try:
        spec_text = read_spec_text(spark, config_file)
        validation_catalog = (
            add_sentinels_to_catalog(catalog, vocabularies) if vocabularies else catalog
        )
        spec = parse_spec(
            spark,
            spec_text,
            validation_catalog,
            max_cells=MAX_CELLS if compat else None,
            plain=compat,
        )
        write_result = export_table(
            spark,
            spec,
            catalog,
            output_loc or DEFAULT_FOLDER,
            seed,
            compat,
            vocabularies,
        )
    except (RowmintError, OSError, PySparkException, Py4JError) as error:
        return JobResult(STATUS_FAILURE, seed, error=str(error))
    requested_rows = spec.rows_asked or spec.num_rows
    return JobResult(
        STATUS_SUCCESS,
        seed,
        write_result.rows,
        write_result.files,
        requested_rows,
        reduced=requested_rows != spec.num_rows,
    )


def handle_event(
    spark: SparkSession, event: Mapping[str, object], catalog: Catalog
) -> JobResult:
    """Handle a hosted invocation. The event's `config_file` and `output_loc` must both be object store paths."""
    locations = [event.get("config_file"), event.get("output_loc")]
    if not all(
        isinstance(location, str) and location.startswith(REMOTE_PREFIX)
        for location in locations
    ):
        return JobResult(
            STATUS_FAILURE,
            error=f"config_file and output_loc must both start with {REMOTE_PREFIX}",
        )
    return run_job(spark, *locations, catalog=catalog, compat=True)
