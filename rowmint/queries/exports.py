"""End-to-end exports, sized by the source tables' row counts and read back from their output directories."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmint import storage
from rowmint.errors import RowmintError
from rowmint.functions.draws import DEFAULT_SEED, column_salt
from rowmint.functions.layouts import FORMATS
from rowmint.functions.sql import literal
from rowmint.jobs import export
from rowmint.jobs.resumable import MIN_FILES, export_with_resume
from rowmint.operators.columns import ColumnSpec
from rowmint.operators.vocabulary import Vocabularies
from rowmint.plans.requests import STATUS_SUCCESS
from rowmint.queries.inputs import load_vocabularies
from rowmint.sources.catalog import Catalog, read_catalog
from rowmint.sources.folders import read_folder
from rowmint.sources.tables import read_table

WIDE_COLUMN_COUNT = 200

CONTACT_COLUMNS = [
    {"column_name": "Customer Name", "faker_method": "name"},
    {"column_name": "Address", "faker_method": "address"},
    {"column_name": "Phone Number", "faker_method": "phone_number"},
    {
        "column_name": "Date of Birth",
        "faker_method": "date",
        "faker_method_param": "pattern='%d-%m-%Y', end_datetime=datetime.date(2000, 1, 1)",
        "null_percent": "10",
    },
    {"column_name": "Email ID", "faker_method": "email", "null_percent": "30"},
    {"column_name": "Website", "faker_method": "url", "null_percent": "80"},
]

TYPED_COLUMNS = [
    {"column_name": "name", "faker_method": "name"},
    {"column_name": "state", "faker_method": "state"},
    {"column_name": "quantity", "faker_method": "random_int"},
    {"column_name": "latitude", "faker_method": "latitude"},
    {"column_name": "active", "faker_method": "boolean"},
    {"column_name": "born_on", "faker_method": "date_of_birth", "null_percent": 10},
    {"column_name": "seen_at", "faker_method": "date_time"},
    {"column_name": "tags", "faker_method": "words", "null_percent": 30},
]

# Maps each locale as requested in a spec to its name in the vocabularies.
ADDED_LOCALES = {
    name: name for name in ("zh_CN", "ru_RU", "hi_IN", "ko_KR", "pl_PL", "it_IT")
} | {"de-at": "de_AT"}


def gen_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a contact table from a JSON spec, with one row per customer."""
    catalog = read_catalog(spark, data_dir)
    spec_json = json.dumps(
        {
            "num_rows": read_table(spark, data_dir, "customer").count(),
            "columns": CONTACT_COLUMNS,
        }
    )
    return _normalize_column_names(
        export.generate_table(
            spark, export.parse_spec(spark, spec_json, catalog), catalog
        )
    )


def export_spec_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a contact table from a spec file, with one row per order, and read the JSON output back."""
    row_count = read_table(spark, data_dir, "orders").count()
    spec = {"num_rows": row_count, "output_format": "json", "columns": CONTACT_COLUMNS}
    _, df = _export_and_read_back(spark, spec, read_catalog(spark, data_dir))
    return _normalize_column_names(df)


def run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same spec in each format, and return each job's reported and actual row counts."""
    catalog = read_catalog(spark, data_dir)
    row_count = read_table(spark, data_dir, "customer").count()

    def export_and_summarize(output_format: str) -> DataFrame:
        spec = {
            "num_rows": row_count,
            "output_format": output_format,
            "columns": CONTACT_COLUMNS,
        }
        result, df = _export_and_read_back(spark, spec, catalog)
        return df.selectExpr(
            f"'{output_format}' AS output_format",
            f"{result.status} AS status",
            f"{result.rows}L AS rows_reported",
            "count(*) AS rows_found",
            "bit_xor(xxhash64(*)) AS checksum",
        )

    return reduce(DataFrame.union, map(export_and_summarize, FORMATS))


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 200 columns that cycle through every string method, and profile them from the CSV output."""
    catalog = read_catalog(spark, data_dir)
    row_count = read_table(spark, data_dir, "customer").count()
    methods = list(islice(cycle(catalog.string_methods), WIDE_COLUMN_COUNT))
    columns = [
        {"column_name": f"Field {col_no}", "faker_method": name}
        for col_no, name in enumerate(methods, 1)
    ]
    _, df = _export_and_read_back(
        spark, {"num_rows": row_count, "columns": columns}, catalog
    )
    return (
        df.selectExpr("posexplode(array(*)) AS (place, value)")
        .groupBy("place")
        .agg(
            F.count("value").alias("filled_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "place + 1 AS col_no",
            f"{literal(df.columns)}[place] AS column_name",
            f"{literal(methods)}[place] AS method_name",
            "* EXCEPT (place)",
        )
    )


def export_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of numeric, date, boolean and array columns as Parquet partitioned by state, and read it back."""
    spec_json = json.dumps(
        {
            "num_rows": read_table(spark, data_dir, "orders").count(),
            "columns": TYPED_COLUMNS,
        }
    )
    output_dir = storage.new_scratch_dir(spark, "typed-table")
    return export.export_parquet(
        spark, spec_json, read_catalog(spark, data_dir), output_dir, "state"
    )


def export_added_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a spec in each of seven locales backed by vocabulary tables, and read the JSON output back."""
    catalog = read_catalog(spark, data_dir)
    vocabularies = load_vocabularies(spark, data_dir)
    methods = ("name", "city", "postcode", "phone_number", "address")
    spec = {
        "num_rows": read_table(spark, data_dir, "customer").count(),
        "output_format": "json",
        "columns": [
            {"column_name": method, "faker_method": method} for method in methods
        ],
    }

    def export_locale(locale: str) -> DataFrame:
        _, df = _export_and_read_back(
            spark,
            {**spec, "locale": locale},
            catalog,
            column_salt(DEFAULT_SEED, locale),
            vocabularies,
        )
        return df.selectExpr(f"'{ADDED_LOCALES[locale]}' AS locale", "*")

    with ThreadPoolExecutor(len(ADDED_LOCALES)) as pool:
        return reduce(DataFrame.union, pool.map(export_locale, ADDED_LOCALES))


def resume_large_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: export one row per order, stop partway, resume in a second run and read the output back."""
    orders_df = read_table(spark, data_dir, "orders")
    catalog = read_catalog(spark, data_dir)
    output_dir = storage.new_scratch_dir(spark, "large-export")
    columns = [
        ColumnSpec("name", "name"),
        ColumnSpec("email", "email"),
        ColumnSpec("record_key", "uuid4"),
    ]
    export_with_resume(
        orders_df, "o_orderkey", columns, catalog, output_dir, max_files=MIN_FILES // 2
    )
    export_with_resume(orders_df, "o_orderkey", columns, catalog, output_dir)
    exported_df = read_folder(
        spark, output_dir, "csv", ["o_orderkey", *(column.name for column in columns)]
    )
    return exported_df.withColumn("o_orderkey", F.expr("bigint(o_orderkey)"))


def _export_and_read_back(
    spark: SparkSession,
    spec: dict,
    catalog: Catalog,
    seed: int = DEFAULT_SEED,
    words: Vocabularies | None = None,
) -> tuple[export.JobResult, DataFrame]:
    """Write the spec to a file, run the export job on it, and return the job result and the exported data."""
    scratch_dir = storage.new_scratch_dir(spark, "export")
    storage.write_text(spec_path := f"{scratch_dir}/spec.json", json.dumps(spec))
    result = export.run_job(
        spark,
        spec_path,
        f"{scratch_dir}/files",
        catalog=catalog,
        seed=seed,
        vocabularies=words,
    )
    if result.status != STATUS_SUCCESS:
        raise RowmintError(
            f"the export ended with status {result.status}: {result.error}"
        )
    column_names = [column["column_name"] for column in spec["columns"]]
    return result, read_folder(
        spark, f"{scratch_dir}/files", spec.get("output_format", "csv"), column_names
    )


def _normalize_column_names(table: DataFrame) -> DataFrame:
    return table.toDF(*(name.lower().replace(" ", "_") for name in table.columns))
