"""Process a request backlog, writing one file per valid request and a status for every request."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint import storage
from rowmint.functions.draws import DEFAULT_SEED, cell_seed
from rowmint.functions.identifiers import uuid4_from_seed
from rowmint.functions.layouts import FORMATS
from rowmint.functions.locations import folder_of
from rowmint.operators.cells import generate_file_fragments
from rowmint.plans.requests import (
    STATUS_FAILURE,
    STATUS_SUCCESS,
    plan_requests,
    build_spec_orders,
)
from rowmint.session import get_core_count, estimate_task_count
from rowmint.sinks.documents import write_named_files
from rowmint.sinks.stores import TransactionalTable, store
from rowmint.sources.catalog import Catalog
from rowmint.sources.files import parse_files
from rowmint.sources.folders import fetch_files, get_case_variants
from rowmint.sources.specs import parse_specs

# Broadcast the spec paths for up to this many requests, so that small batches avoid shuffling all specs.
MAX_BROADCAST_PATHS = 100_000
NUM_SPEC_SALT_BUCKETS = 256
# Roughly one terabyte of output between commits to the status table.
MAX_CELLS_PER_BATCH = 50_000_000_000

WRITE_FAILURE = "write"

_FILES_PER_TASK = 2000
_REQUEST_FIELDS = "request_id BIGINT, called_from STRING, config_file STRING, folder STRING, failure STRING"
_FILE_FIELDS = (
    "output_format STRING, file_name STRING, rows_asked BIGINT, reduced BOOLEAN"
)
STATUS_SCHEMA = (
    f"{_REQUEST_FIELDS}, status INT, error STRING, {_FILE_FIELDS}, rows_written BIGINT"
)
_PLAN_SCHEMA = (
    f"{_REQUEST_FIELDS}, {_FILE_FIELDS}, locale STRING, rows BIGINT, column_count INT, "
    "columns ARRAY<STRUCT<col_no INT, column_name STRING, method_name STRING>>"
)


class RequestDesk:
    """Writes request output to folders under `root` and tracks request statuses in the `state` folder.

    `specs_df` holds each stored spec's `config_file` and `body`. `folder_for` maps a location expression to
    an expression for its folder under `root`.

    Each request's plan, including its file name, is persisted in `state` before any output is written.
    An interrupted run resumes from that plan, even if the specs have changed, and skips files that already
    exist. A failed file write affects only its own request, which is marked with the failure `write`.

    The cell budget limits each file to a size that one task can write. Requests are partitioned by ID,
    so a frequently requested spec or folder does not cause skew.
    """

    def __init__(
        self,
        specs_df: DataFrame,
        catalog: Catalog,
        root: str,
        state: str,
        seed: int = DEFAULT_SEED,
        folder_for: Callable[[str], str] = folder_of,
    ) -> None:
        self._spark = specs_df.sparkSession
        self._specs = specs_df.select("config_file", "body")
        self._catalog = catalog
        self._root = storage.qualify_uri(self._spark, root)
        self._seed = seed
        self._path = f"concat({folder_for('folder')}, '/', file_name) AS path"
        state = storage.qualify_uri(self._spark, state)
        self._backlog = TransactionalTable(
            self._spark, f"{state}/backlog", _PLAN_SCHEMA
        )
        self._batches = TransactionalTable(
            self._spark, f"{state}/batches", _PLAN_SCHEMA
        )
        self._record = TransactionalTable(
            self._spark, f"{state}/statuses", STATUS_SCHEMA
        )

    def statuses(self) -> DataFrame:
        """Return one `STATUS_SCHEMA` row per completed request. `reduced` means the cell budget capped its row count."""
        return self._record.read()

    def reconcile(self) -> DataFrame:
        """Return each completed request's `status`, with counts of the files (any format) and rows found under its UUID."""
        named_df = self.statuses().filter("file_name IS NOT NULL")
        stems_df = named_df.withColumn(
            "file_name", F.substring_index("file_name", ".", 1)
        )
        extensions = [
            f".{variant}"
            for file_format in FORMATS
            for variant in get_case_variants(file_format)
        ]
        num_tasks = max(
            get_core_count(self._spark), named_df.count() // _FILES_PER_TASK
        )
        file_counts_df = (
            parse_files(
                fetch_files(
                    stems_df.repartition(num_tasks).selectExpr(
                        "request_id", self._path
                    ),
                    self._root,
                    extensions,
                )
            )
            .groupBy("request_id")
            .agg(
                F.expr("int(count(*)) AS files_found"),
                F.sum("row_count").alias("rows_found"),
            )
        )
        return (
            self.statuses()
            .select("request_id", "status")
            .join(file_counts_df, "request_id", "left")
            .fillna(0)
        )

    def serve_new(self, requests_df: DataFrame, batch_id: str) -> None:
        """Process a batch of requests known to be new. Calling again with the same `batch_id` resumes the batch."""
        if self._record.has(batch_id):
            return
        is_resumed = self._batches.has(batch_id)
        if not is_resumed:
            self._batches.replace(batch_id, self.plan_batch(requests_df))
        plan_df = self._batches.read(batch_id)
        self._record.append(
            batch_id, self._deliver(plan_df, is_resumed, _count_planned_cells(plan_df))
        )
        self._record.compact()

    def plan_batch(self, requests_df: DataFrame) -> DataFrame:
        """Build the output plan for a batch of requests, parsing only the specs it references."""
        paths_df = requests_df.select("config_file")
        paths_df = (
            F.broadcast(paths_df)
            if requests_df.count() <= MAX_BROADCAST_PATHS
            else paths_df.distinct()
        )
        return self._plan(
            requests_df,
            self._specs.join(paths_df, "config_file", "left_semi"),
            NUM_SPEC_SALT_BUCKETS,
        )

    def serve_backlog(
        self,
        requests_df: DataFrame,
        instalments: int | None = None,
        on_delivered: Callable[[int], None] | None = None,
    ) -> None:
        """Resume any unfinished work and process the requests that are not yet in the status table.

        Progress is committed after each batch. `instalments` sets the batch count, which is otherwise derived from the cell count.
        `on_delivered` is called with the batch index after its files are written, just before its statuses are committed.
        """
        is_resumed = self._add_to_backlog(
            requests_df.join(self.statuses(), "request_id", "left_anti")
        )
        self._work_off_backlog(is_resumed, instalments, on_delivered)

    def retry_failed_writes(self) -> None:
        """Retry only the requests marked as write failures in the status table."""
        is_write_failure = F.col("failure").eqNullSafe(WRITE_FAILURE)
        self._add_to_backlog(
            self.statuses()
            .filter(is_write_failure)
            .withColumnRenamed("folder", "output_loc")
        )
        self._record.replace(
            uuid.uuid4().hex, self.statuses().filter(~is_write_failure)
        )
        self._work_off_backlog(is_resumed=True)

    def _add_to_backlog(self, requests_df: DataFrame) -> bool:
        """Plan the requests and merge them into the pending backlog. Return whether a previous plan existed."""
        had_plan = self._backlog.count_parts() > 0
        pending_df = self._backlog.read().join(
            self.statuses(), "request_id", "left_anti"
        )
        new_plan_df = self._plan(
            requests_df.join(pending_df, "request_id", "left_anti"), self._specs
        )
        self._backlog.replace(uuid.uuid4().hex, pending_df.unionByName(new_plan_df))
        return had_plan

    def _work_off_backlog(
        self,
        is_resumed: bool,
        instalments: int | None = None,
        on_delivered: Callable[[int], None] | None = None,
    ) -> None:
        plan_df = self._backlog.read()
        num_cells = _count_planned_cells(plan_df)
        instalments = instalments or 1 + num_cells // MAX_CELLS_PER_BATCH
        for batch_index in range(instalments):
            batch_df = plan_df.filter(
                f"pmod(hash(request_id, {instalments}), {instalments}) = {batch_index}"
            )
            statuses_df = self._deliver(batch_df, is_resumed, num_cells // instalments)
            if on_delivered:
                on_delivered(batch_index)
            self._record.append(uuid.uuid4().hex, statuses_df)
            self._record.compact()

    def _plan(
        self, requests_df: DataFrame, specs_df: DataFrame, num_salt_buckets: int = 1
    ) -> DataFrame:
        uuid_expr = uuid4_from_seed(
            cell_seed(self._seed, uuid.uuid4().hex, "request_id")
        )
        plan_df = plan_requests(
            requests_df,
            build_spec_orders(parse_specs(specs_df, self._catalog)),
            num_salt_buckets,
        )
        return plan_df.selectExpr(
            "* EXCEPT (schema_digest)",
            f"concat({uuid_expr}, '.', output_format) AS file_name",
        )

    def _deliver(
        self, plan_df: DataFrame, is_resumed: bool, num_cells: int
    ) -> DataFrame:
        """Write the planned files that do not exist yet, and return the request statuses."""
        valid_df = plan_df.filter("failure IS NULL").selectExpr("*", self._path)
        pending_df = valid_df
        num_tasks = estimate_task_count(self._spark, num_cells)
        if is_resumed:
            existing_df = fetch_files(
                valid_df.select("path").repartition(num_tasks, "path"),
                self._root,
                with_content=False,
            )
            pending_df = valid_df.join(
                store(existing_df, storage.new_scratch_dir(self._spark, "present")),
                "path",
                "left_anti",
            )

        column_seed = cell_seed(self._seed, "request_id", "request_id", "c.col_no")
        files_df = pending_df.repartition(num_tasks, "request_id").selectExpr(
            "path",
            "output_format",
            "locale",
            "1 AS first_row",
            "rows AS last_row",
            f"transform(columns, c -> struct(c.column_name, c.method_name, {column_seed} AS column_seed)) AS columns",
        )
        written_df = write_named_files(
            generate_file_fragments(files_df, self._catalog), self._root, isolated=True
        )
        written_df = store(
            written_df.withColumnRenamed("rows", "written"),
            storage.new_scratch_dir(self._spark, "written"),
        )

        # Pre-existing files are always complete, so they have the planned row count.
        results_df = valid_df.join(written_df, "path", "left").withColumn(
            "failure", F.when(F.isnotnull("error"), WRITE_FAILURE)
        )
        return results_df.unionByName(
            plan_df.filter("failure IS NOT NULL"), allowMissingColumns=True
        ).selectExpr(
            *("request_id", "called_from", "config_file", "folder", "failure"),
            f"IF(failure IS NULL, {STATUS_SUCCESS}, {STATUS_FAILURE}) AS status",
            "error",
            "lower(output_format) AS output_format",
            *("file_name", "rows_asked", "reduced"),
            "coalesce(written, rows, 0) AS rows_written",
        )


def process_requests(
    requests_df: DataFrame,
    specs_df: DataFrame,
    catalog: Catalog,
    root: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Process each distinct request once in a standalone run, and return the statuses."""
    processor = RequestDesk(
        specs_df,
        catalog,
        root,
        storage.new_scratch_dir(requests_df.sparkSession, "requests"),
        seed,
    )
    processor.serve_backlog(requests_df)
    return processor.statuses()


def upload_specs(specs_df: DataFrame, root: str) -> None:
    """Write each spec's `body` under `root`, at the path derived from its `config_file`."""
    objects_df = specs_df.selectExpr(
        f"{folder_of('config_file')} AS path", "coalesce(body, '') AS text", "0 AS rows"
    )
    write_named_files(
        objects_df, storage.qualify_uri(specs_df.sparkSession, root)
    ).count()


def fetch_specs(requests_df: DataFrame, root: str) -> DataFrame:
    """Return the `config_file` and `body` of the uploaded specs that the requests reference, fetching each once."""
    paths_df = (
        requests_df.filter("config_file IS NOT NULL").select("config_file").distinct()
    )
    objects_df = fetch_files(
        paths_df.selectExpr("*", f"{folder_of('config_file')} AS path"), root
    )
    return objects_df.selectExpr("config_file", "content AS body")


def _count_planned_cells(plan_df: DataFrame) -> int:
    return plan_df.selectExpr("coalesce(sum(rows * column_count), 0)").first()[0]
