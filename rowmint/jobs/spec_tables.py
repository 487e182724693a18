"""Batch-generate the tables for all stored specs and refresh them incrementally from uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.budget import over_budget_sql
from rowmint.functions.draws import DEFAULT_SEED
from rowmint.functions.sql import first_matching_label
from rowmint.operators.cells import generate_cells
from rowmint.plans.specs import bind_options, output_columns_expr, granted_rows_expr
from rowmint.session import default_settings
from rowmint.sinks.stores import (
    FILE_PER_TASK_CONF,
    store,
    store_cells,
    store_with_quarantine,
)
from rowmint.sources.catalog import Catalog
from rowmint.sources.open_catalog import resolve_specs
from rowmint.sources.specs import parse_specs, parse_valid_specs

# Stored specs can request 10^19 rows. Tables above this limit (about 1 GB) should be exported separately.
MAX_CELLS_PER_SPEC = 50_000_000


def validate_stored_specs(
    stored_specs: DataFrame, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Validate spec_files rows, returning each spec's `failed_check` or, if valid, its settings with defaults applied.

    Invalid specs are written with their path and body to the quarantine partition of `output_dir`, a new directory.
    """
    settings = {
        "num_rows": "num_rows",
        "locale": "locale",
        "output_format": "lower(output_format)",
        "column_count": "size(columns)",
    }
    validated = parse_specs(stored_specs, catalog).selectExpr(
        "spec_id",
        "config_file",
        "IF(failed_check IS NULL, NULL, body) AS body",
        "failed_check",
        *(
            f"IF(failed_check IS NULL, {expr}, NULL) AS {name}"
            for name, expr in settings.items()
        ),
    )
    results = store_with_quarantine(validated, output_dir, "failed_check IS NOT NULL")
    return results.select("spec_id", "failed_check", *settings)


def generate_spec_cells(
    specs: DataFrame, catalog: Catalog, key: str = "spec_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate cells for valid, parsed specs within the cell budget, ignoring options and null percentages.

    Output columns: the spec's `key`, `col_no`, `column_name`, `method_name`, `row_no` and `value`.
    """
    columns = specs.selectExpr(
        key,
        "locale",
        "1 AS first_row",
        f"{granted_rows_expr()} AS last_row",
        f"inline({output_columns_expr()})",
    )
    return generate_cells(
        columns.drop("options_text", "null_percent"), catalog, key, seed
    )


def generate_spec_cells_with_options(
    specs: DataFrame, catalog: Catalog, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `generate_spec_cells`, but apply options and null percentages and keep columns with duplicate names.

    A spec with any field that cannot be applied produces no cells. It is written with its `faults` to the
    quarantine partition of `output_dir`.
    """
    bound_specs = bind_options(
        specs.select("spec_id", "config_file", "locale", "num_rows", "columns"), catalog
    )
    accepted = store_with_quarantine(
        bound_specs, output_dir, "size(faults) > 0"
    ).filter("shelf = 'accepted'")
    columns = accepted.selectExpr(
        "spec_id",
        "locale",
        "1 AS first_row",
        f"{granted_rows_expr()} AS last_row",
        "inline(columns)",
    )
    return generate_cells(columns, catalog, "spec_id", seed)


def generate_full_tables(
    stored_specs: DataFrame,
    catalog: Catalog,
    output_dir: str,
    max_cells: int = MAX_CELLS_PER_SPEC,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the full table for every spec_files row that the catalog supports.

    Tables are written to `cells` under `output_dir`, a new directory, and are never truncated. A spec is rejected if
    it requests more than `max_cells` (reason `size`), is malformed, or names an unknown locale or method. Rejected
    specs are written to the quarantine partition of `specs` under `output_dir`.

    Returns one row per generated column, with `rows_asked`, `rows_made` and `least_value`, and one row per
    rejected spec, with the reason in `refusal` and the diagnostics from `resolve_specs`.
    """
    too_large = over_budget_sql("size(columns)", "num_rows", max_cells)
    resolved = resolve_specs(
        stored_specs.select("spec_id", "config_file", "body"), catalog
    )
    resolved = resolved.withColumn(
        "refusal", F.expr(f"coalesce(refusal, IF({too_large}, 'size', NULL))")
    )
    specs = store_with_quarantine(
        resolved, f"{output_dir}/specs", "refusal IS NOT NULL"
    )

    columns = specs.filter("shelf = 'accepted'").selectExpr(
        "spec_id",
        "locale",
        "1 AS first_row",
        "num_rows AS last_row",
        f"inline({output_columns_expr()})",
    )
    cells = generate_cells(
        columns.drop("options_text", "null_percent"), catalog, "spec_id", seed
    )
    column_stats = (
        store_cells(cells, f"{output_dir}/cells")
        .groupBy("spec_id", "col_no", "column_name", "method_name")
        .agg(F.count("value").alias("rows_made"), F.min("value").alias("least_value"))
    )
    # min() over strings makes each task sort all of its input. Read one file per task so the sort fits in memory.
    with default_settings(stored_specs.sparkSession, FILE_PER_TASK_CONF):
        column_stats = store(column_stats, f"{output_dir}/columns")
    return specs.join(column_stats, "spec_id", "left").selectExpr(
        *("spec_id", "locale", "col_no", "column_name", "method_name"),
        *(
            "num_rows AS rows_asked",
            "coalesce(rows_made, 0) AS rows_made",
            "least_value",
            "refusal",
        ),
        *(
            f"nullif(array_join({name}, ', '), '') AS {name}"
            for name in ("unknown", "suggestions")
        ),
    )


def stored_specs_to_versions(stored_specs: DataFrame) -> DataFrame:
    """Convert spec_files rows to version records keyed by path."""
    return stored_specs.selectExpr(
        "config_file",
        "modified_at",
        "bigint(NULL) AS upload_id",
        "false AS deleted",
        "body",
    )


def uploads_to_versions(uploads: DataFrame) -> DataFrame:
    """Convert spec_uploads rows to version records keyed by path."""
    return uploads.selectExpr(
        "config_file", "uploaded_at AS modified_at", "upload_id", "deleted", "body"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path. Ties prefer an upload over the stored row, then the higher upload_id.

    Uses an aggregate rather than a window so that paths with many versions are pre-aggregated before the shuffle.
    """
    payload_columns = [
        name
        for name in versions.columns
        if name not in ("config_file", "modified_at", "upload_id")
    ]
    latest = F.expr(
        f"max(struct(modified_at, upload_id, {', '.join(payload_columns)})) AS newest"
    )
    return versions.groupBy("config_file").agg(latest).select("config_file", "newest.*")


def merge_spec_changes(stored_specs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge uploads into the stored specs and label each with its `state`: deleted, added, kept or changed."""
    versions = stored_specs_to_versions(stored_specs).union(
        uploads_to_versions(uploads)
    )
    stored_digests = stored_specs.selectExpr(
        "config_file", "spec_id", "sha2(body, 256) AS stored_digest"
    )
    is_unchanged = "sha2(body, 256) <=> stored_digest"
    state = first_matching_label(
        {
            "deleted": "deleted",
            "added": "spec_id IS NULL",
            "kept": is_unchanged,
            "changed": "true",
        }
    )
    return (
        newest_versions(versions)
        .join(stored_digests, "config_file", "left")
        .filter("spec_id IS NOT NULL OR NOT deleted")
        .withColumns(
            {
                "state": F.expr(state),
                "spec_id": F.coalesce("spec_id", F.xxhash64("config_file")),
            }
        )
        .select("spec_id", "config_file", "modified_at", "body", "state")
    )


def refresh_specs(
    stored_specs: DataFrame,
    uploads: DataFrame,
    catalog: Catalog,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge the uploads and generate tables only for added or changed specs.

    Writes the merged table to `spec_files` and the generated tables to `cells` under `output_dir`, a new directory.
    Returns one row per path with its `state`, `modified_at` and `rows_generated`.
    """
    merged = store(
        merge_spec_changes(stored_specs, uploads), f"{output_dir}/states", "state"
    )
    merged.filter("state != 'deleted'").drop("state").write.parquet(
        f"{output_dir}/spec_files"
    )
    upserted_specs = parse_valid_specs(
        merged.filter("state IN ('added', 'changed')"), catalog
    )
    cells = store_cells(
        generate_spec_cells(upserted_specs, catalog, "config_file", seed),
        f"{output_dir}/cells",
    )
    row_counts = cells.groupBy("config_file").agg(
        F.max("row_no").alias("rows_generated")
    )
    return merged.join(row_counts, "config_file", "left").selectExpr(
        "config_file",
        "state",
        "modified_at",
        "coalesce(rows_generated, 0) AS rows_generated",
    )
