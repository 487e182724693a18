"""Parquet tables that store job results, rejected records and progress."""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmint import storage

REMEMBERED_LABELS = 64
PARTS_PER_MERGE = 16

# Spark packs small files into one task by size, regardless of row count. This setting gives each file its own task.
FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1g"}

_CELL_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    # Random text has few long repeats, so compressing it requires entropy coding, which Snappy lacks.
    "compression": "zstd",
    # With dictionary encoding disabled, Parquet v2 delta-encodes row numbers, which then take almost no space.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#row_no": "false",
}


def store(
    table: DataFrame, folder: str, *partition_by: str, **options: str
) -> DataFrame:
    """Materialize a table in a new folder and read it back, so that downstream steps never have to recompute it."""
    table.write.options(**options).parquet(folder, partitionBy=list(partition_by))
    return table.sparkSession.read.schema(table.schema).parquet(
        storage.unglobbed(folder)
    )


def store_cells(cells_df: DataFrame, folder: str) -> DataFrame:
    """Materialize the output of `generate_cells` with compact encoding, since it is far larger than its input."""
    return store(cells_df, folder, **_CELL_WRITE_OPTIONS)


def store_with_quarantine(table: DataFrame, folder: str, is_rejected: str) -> DataFrame:
    """`store` in one pass into the subfolders `shelf=accepted` and `shelf=quarantine`. Returns both."""
    tagged_df = table.selectExpr(
        "*", f"IF({is_rejected}, 'quarantine', 'accepted') AS shelf"
    )
    return store(tagged_df, folder, "shelf")


class _TableSnapshot(NamedTuple):
    """The table's parts with their compaction levels, and the part committed under each label."""

    parts: list[tuple[str, int]]
    labels: dict[str, str]


class TransactionalTable:
    """A single-writer Parquet table with atomic commits.

    Each commit writes to its own folder and is then published through a small versioned manifest of the table's
    parts, so no directory listing is needed. An interrupted commit is never visible. A commit that reuses the label
    of the first commit or of a recent one is skipped, which makes job restarts and micro-batch replays idempotent.
    Nothing is ever deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = storage.qualify_uri(spark, folder)
        self._schema = schema
        self._number = 0

    def has(self, label: str) -> bool:
        """Return whether the first commit, or one of the last `REMEMBERED_LABELS` commits, used this label."""
        return label in self._latest().labels

    def append(self, label: str, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._commit(label, rows, self._latest().parts)

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        self._commit(label, rows, [])

    def compact(self) -> None:
        """Merge the newest `PARTS_PER_MERGE` parts for as long as they share a compaction level.

        Calling this after each append keeps both the part count and write amplification logarithmic.
        """
        parts, labels = self._latest()
        while (
            len(parts) >= PARTS_PER_MERGE and parts[-PARTS_PER_MERGE][1] == parts[-1][1]
        ):
            merged_part = self._write(
                self._read([part for part, _ in parts[-PARTS_PER_MERGE:]])
            )
            parts = [*parts[:-PARTS_PER_MERGE], (merged_part, parts[-1][1] + 1)]
            self._publish(_TableSnapshot(parts, labels))

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest snapshot, or only the rows committed under `label`, for which `has` must be true."""
        parts, labels = self._latest()
        return self._read(
            [part for part, _ in parts] if label is None else [labels[label]]
        )

    def count_parts(self) -> int:
        """Return the number of parts in the latest snapshot."""
        return len(self._latest().parts)

    def _commit(self, label: str, rows: DataFrame, kept: list[tuple[str, int]]) -> None:
        labels = list(self._latest().labels.items())
        if label not in dict(labels):
            part = self._write(rows)
            retained_labels = dict(
                [*labels[:1], *labels[-REMEMBERED_LABELS:], (label, part)]
            )
            self._publish(_TableSnapshot([*kept, (part, 0)], retained_labels))

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self._folder}/parts/{part}")
        return part

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        part_dirs = (
            storage.unglobbed(f"{self._folder}/parts/{part}") for part in parts
        )
        return self._spark.read.schema(self._schema).parquet(*part_dirs)

    def _publish(self, snapshot: _TableSnapshot) -> None:
        storage.write_text(self._file(self._number + 1), json.dumps(snapshot))
        self._number += 1

    def _latest(self) -> _TableSnapshot:
        """Find the latest snapshot by exponential search from the last seen version. Versions have no gaps."""
        step = 1
        while step:
            if storage.exists(self._file(self._number + step)):
                self._number, step = self._number + step, 2 * step
            else:
                step //= 2
        return (
            _TableSnapshot(*json.loads(storage.read_bytes(self._file(self._number))))
            if self._number
            else _TableSnapshot([], {})
        )

    def _file(self, number: int) -> str:
        return f"{self._folder}/versions/{number}.json"
