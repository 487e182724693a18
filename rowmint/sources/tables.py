"""Source tables for the built-in queries, with schemas covering the columns they use."""

from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = (
    "customer_name",
    "address",
    "phone_number",
    "date_of_birth",
    "email_id",
    "website",
    "notes",
)

SCHEMAS = {
    "spec_files": "spec_id BIGINT, config_file STRING, modified_at TIMESTAMP_NTZ, body STRING",
    "spec_uploads": "upload_id BIGINT, config_file STRING, uploaded_at TIMESTAMP_NTZ, deleted BOOLEAN, body STRING",
    "job_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, called_from STRING, config_file STRING, output_loc STRING"
    ),
    "staged_rows": (
        "row_id BIGINT, output_loc STRING, locale STRING, made_at TIMESTAMP_NTZ, "
        + ", ".join(f"{name} STRING" for name in CELL_COLUMNS)
    ),
    "folder_files": (
        "file_id BIGINT, output_loc STRING, file_name STRING, config_file STRING, written_at TIMESTAMP_NTZ, "
        "content STRING"
    ),
    "method_catalog": "method_name STRING, family STRING, result_type STRING, option_names ARRAY<STRING>, shape STRING",
    "locale_words": "word_id BIGINT, locale STRING, kind STRING, word STRING, weight INT",
    "locale_formats": "format_id BIGINT, locale STRING, kind STRING, pattern STRING, weight INT",
    "request_records": (
        "record_id BIGINT, request_id BIGINT, recorded_at TIMESTAMP_NTZ, status INT, config_file STRING, "
        "output_loc STRING, file_name STRING, rows_written BIGINT"
    ),
    "vocabulary_words": "entry_id BIGINT, locale STRING, kind STRING, word STRING, weight BIGINT",
    "part": "p_partkey BIGINT",
    "supplier": "s_suppkey BIGINT",
    "customer": "c_custkey BIGINT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT",
    "events": "event_id BIGINT, user_id BIGINT",
    "documents": "doc_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
