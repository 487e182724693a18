"""Reconcile the service's request records with the files in the output folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.sql import first_matching_label
from rowmint.plans.requests import STATUS_SUCCESS
from rowmint.sources.files import parse_files

_FILE_KEY_COLUMNS = ("output_loc", "file_name")


def reconcile(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return a verdict for each file claimed in `records_df` (request_records) or present in `files_df` (folder_files).

    A request claims a file if its latest record references that file and reports success. `claims` counts these
    requests; `request_id` and `rows_recorded` come from the one with the lowest id. The first matching verdict is used:
    lost (file missing), unaccounted (no record references it), leftover (no claim), broken, rows (row count mismatch)
    or ok.

    Claims, references and files are unioned into a single aggregation, so a file referenced by many records is
    partially aggregated before the shuffle. Files are parsed first, so their content is never shuffled.
    """
    latest_record = F.expr(
        "max(struct(recorded_at, record_id, status, output_loc, file_name, rows_written)) AS latest"
    )
    claims_df = (
        records_df.groupBy("request_id")
        .agg(latest_record)
        .select("request_id", "latest.*")
        .filter(f"status = {STATUS_SUCCESS}")
        .selectExpr(*_FILE_KEY_COLUMNS, "struct(request_id, rows_written) AS claim")
    )
    references_df = records_df.selectExpr(*_FILE_KEY_COLUMNS, "true AS is_named")
    existing_files_df = parse_files(files_df).select(
        *_FILE_KEY_COLUMNS, "file_id", "row_count"
    )
    verdict_expr = first_matching_label(
        {
            "lost": "file_id IS NULL",
            "unaccounted": "is_named IS NULL",
            "leftover": "claims = 0",
            "broken": "row_count IS NULL",
            "rows": "claim.rows_written != row_count",
            "ok": "true",
        }
    )
    return (
        claims_df.unionByName(references_df, allowMissingColumns=True)
        .unionByName(existing_files_df, allowMissingColumns=True)
        .dropna(subset=_FILE_KEY_COLUMNS)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.count("claim").alias("claims"),
            *(
                F.min(name).alias(name)
                for name in ("claim", "is_named", "file_id", "row_count")
            ),
        )
        .filter("claims > 0 OR file_id IS NOT NULL")
        .selectExpr(
            *_FILE_KEY_COLUMNS,
            f"{verdict_expr} AS verdict",
            "claims",
            "claim.request_id",
            "file_id",
            "claim.rows_written AS rows_recorded",
            "row_count AS rows_found",
        )
    )
