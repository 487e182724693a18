"""Tables maintained incrementally by streaming upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowmint.audits.deliveries import compute_daily_totals
from rowmint.jobs.spec_tables import (
    newest_versions,
    stored_specs_to_versions,
    uploads_to_versions,
)
from rowmint.sinks.stores import TransactionalTable
from rowmint.sources.catalog import Catalog
from rowmint.sources.specs import parse_specs
from rowmint.streaming.batches import MergeOnReadTable, for_each_batch

_VERSION_SCHEMA = "config_file STRING, modified_at TIMESTAMP_NTZ, upload_id BIGINT, deleted BOOLEAN, body STRING, valid BOOLEAN"
_TOTALS_SCHEMA = (
    "output_loc STRING, written_on DATE, file_count BIGINT, broken_files BIGINT, row_count BIGINT, "
    "last_written_at TIMESTAMP_NTZ"
)


class CurrentSpecs:
    """The latest spec for each path and its validation result, stored in `folder`.

    Deletes are retained as tombstones, so a late-arriving older upload cannot restore a deleted path.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        self._folder = folder
        self._catalog = catalog
        self._versions = MergeOnReadTable(
            TransactionalTable(spark, f"{folder}/versions", _VERSION_SCHEMA),
            newest_versions,
        )

    def start_from(self, specs_df: DataFrame) -> None:
        """Bootstrap the table from spec_files rows. Subsequent calls have no effect."""
        self._versions.upsert(
            "stored", self._validated(stored_specs_to_versions(specs_df))
        )

    def follow(self, events_df: DataFrame) -> DataStreamWriter:
        """Apply a stream of upload and delete events, which may arrive out of order."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._versions.upsert(
                f"batch-{batch_id}", self._validated(newest_versions(batch_df))
            )

        return for_each_batch(
            uploads_to_versions(events_df), f"{self._folder}/checkpoint", upsert_batch
        )

    def read(self) -> DataFrame:
        """Return one row per non-deleted path, with `modified_at`, `upload_id`, `body` and a `valid` flag."""
        return self._versions.read().filter("NOT deleted").drop("deleted")

    def _validated(self, versions_df: DataFrame) -> DataFrame:
        return parse_specs(versions_df, self._catalog).selectExpr(
            *versions_df.columns, "failed_check IS NULL AS valid"
        )


class FolderTotals:
    """Daily counts of files, broken files and rows per output folder, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._totals = MergeOnReadTable(
            TransactionalTable(spark, f"{folder}/totals", _TOTALS_SCHEMA),
            _latest_totals,
        )

    def follow(self, files_df: DataFrame) -> DataStreamWriter:
        """Aggregate a stream of delivered files. Each micro-batch upserts only the totals that changed."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._totals.upsert(f"batch-{batch_id}", batch_df)

        return for_each_batch(
            compute_daily_totals(files_df), f"{self._folder}/checkpoint", upsert_batch
        ).outputMode("update")

    def read(self) -> DataFrame:
        """Return one row per folder and day, as produced by `compute_daily_totals`."""
        return self._totals.read()


def _latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per folder and day. Every update adds files, so the latest has the highest count."""
    latest = F.expr(
        "max(struct(file_count, broken_files, row_count, last_written_at)) AS latest"
    )
    return (
        totals.groupBy("output_loc", "written_on")
        .agg(latest)
        .select("output_loc", "written_on", "latest.*")
    )
