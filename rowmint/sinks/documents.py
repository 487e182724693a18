"""Stream rendered text to files from executor tasks.

Spark's writers choose their own file names and cannot wrap a file's rows in a single array or document. The
text is therefore rendered by SQL expressions, and these tasks only copy its Arrow buffers to files. No file is
ever fully buffered in memory.

The input has one row per text fragment, in file order within each partition:

- `path`: the fragment's destination; NULL means the same path as the previous fragment.
- `text`: the fragment's content.
- `rows`: the number of table rows the fragment completes.
"""

import math
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, suppress
from itertools import batched, groupby, starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rowmint.functions.layouts import NO_ENVELOPE, FileEnvelope
from rowmint.functions.sql import literal
from rowmint.storage import (
    open_output_stream,
    delete_temp_path,
    hidden_sibling_uri,
    is_permanent_error,
    move_if_absent,
)

# Subfolder, hidden from readers, for rows that the output format cannot represent.
QUARANTINE_DIR = "_quarantine"

_STAGED_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "rows": pa.int64(),
        "error": pa.string(),
        "draft": pa.string(),
    }
)
_RECEIPT_BATCH_SIZE = 1000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Chunk(NamedTuple):
    path: str
    offset: int
    text: pa.Buffer
    rows: int


def write_named_files(
    fragments_df: DataFrame,
    root: str,
    frame: FileEnvelope = NO_ENVELOPE,
    isolated: bool = False,
) -> DataFrame:
    """Lazily write each file to `root/path`, returning a DataFrame with each file's `path` and `rows`.

    A file is renamed to its final path only once it is complete, and existing files are never overwritten.
    Retried and speculative tasks are therefore safe, provided that a path always maps to the same content.

    With `isolated`, a file that hits a permanent storage error is cleaned up without affecting the others, and
    the result includes an `error` column. Transient errors always fail the task so that Spark retries it.

    Renaming is a separate step because a Python worker cannot distinguish end of input from a killed task.
    Only a task that is still running passes its hidden temporary files on to that step.
    """
    envelope_bytes = [text.encode() for text in frame]

    def handle_write_error(receipt: dict, error: OSError) -> None:
        with suppress(OSError):
            delete_temp_path(receipt["draft"])
        if not (isolated and is_permanent_error(error)):
            raise error
        receipt.update(rows=0, error=str(error))

    def write_temp_file(path: str, chunks: Iterator[_Chunk]) -> dict:
        receipt = {"path": path, "draft": hidden_sibling_uri(f"{root}/{path}")}
        try:
            with open_output_stream(receipt["draft"]) as stream:
                receipt["rows"] = _write_file(stream, chunks, *envelope_bytes)
        except OSError as error:
            handle_write_error(receipt, error)
        return receipt

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_path = groupby(_iter_chunks(batches), lambda chunk: chunk.path)
        for receipts in batched(
            starmap(write_temp_file, chunks_by_path), _RECEIPT_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(receipts, _STAGED_FILE_SCHEMA)

    def rename_temp_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for receipts in (batch.to_pylist() for batch in batches):
            for receipt in (receipt for receipt in receipts if not receipt["error"]):
                try:
                    if not move_if_absent(
                        receipt["draft"], f"{root}/{receipt['path']}"
                    ):
                        delete_temp_path(receipt["draft"])
                except OSError as error:
                    handle_write_error(receipt, error)
            yield pa.RecordBatch.from_pylist(receipts, _STAGED_FILE_SCHEMA)

    schema = from_arrow_schema(_STAGED_FILE_SCHEMA)
    receipts_df = (
        _prepend_separators(fragments_df, frame)
        .mapInArrow(write_partition, schema)
        .mapInArrow(rename_temp_files, schema)
    )
    return receipts_df.drop("draft") if isolated else receipts_df.select("path", "rows")


def stage_files(
    records: DataFrame, staging: str, frame: FileEnvelope, max_bytes: float = math.inf
) -> DataFrame:
    """Lazily write randomly named files to `staging`, each wrapped in the `frame` envelope.

    Here `path` is a record's destination folder, and files roll over at about `max_bytes`. Records routed to
    `QUARANTINE_DIR` may appear anywhere in the input and go to a separate file without an envelope. The result has
    one row per file: its destination `folder`, `staged` URI and `rows`. Files from failed task attempts are not
    listed, so they are never published.
    """
    envelope_bytes = [text.encode() for text in frame]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipts = []
        valid_chunks = _iter_chunks(
            _divert_quarantined_records(batches, staging, receipts)
        )
        for (folder, _), chunks in groupby(
            valid_chunks, lambda chunk: (chunk.path, chunk.offset // max_bytes)
        ):
            staged_uri = f"{staging}/{uuid.uuid4().hex}"
            with open_output_stream(staged_uri) as stream:
                receipts.append(
                    {
                        "folder": folder,
                        "staged": staged_uri,
                        "rows": _write_file(stream, chunks, *envelope_bytes),
                    }
                )
        yield from pa.Table.from_pylist(receipts).to_batches()

    return _prepend_separators(records, frame).mapInArrow(
        write_partition, "folder STRING, staged STRING, rows BIGINT"
    )


def commit_staged_files(receipts_df: DataFrame) -> DataFrame:
    """Lazily move each `staged` file to its `target`, returning the input rows unchanged. Idempotent."""

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for staged_uri, target_uri in zip(
                batch["staged"].to_pylist(), batch["target"].to_pylist()
            ):
                move_if_absent(staged_uri, target_uri)
            yield batch

    return receipts_df.mapInArrow(move_files, receipts_df.schema)


def _prepend_separators(fragments_df: DataFrame, frame: FileEnvelope) -> DataFrame:
    text_expr = (
        f"concat({literal(frame.separator)}, text) AS text"
        if frame.separator
        else "text"
    )
    return fragments_df.selectExpr("path", text_expr, "rows")


def _divert_quarantined_records(
    batches: Iterator[pa.RecordBatch], staging: str, receipts: list
) -> Iterator[pa.RecordBatch]:
    """Yield the valid records, writing any quarantined ones to a separate file that is added to `receipts`."""
    with ExitStack() as open_files:
        stream = None
        for batch in batches:
            is_rejected = pc.equal(batch["path"], QUARANTINE_DIR).fill_null(False)
            if not is_rejected.true_count:
                yield batch
                continue
            if stream is None:
                receipts.append(
                    {
                        "folder": QUARANTINE_DIR,
                        "staged": f"{staging}/{uuid.uuid4().hex}",
                        "rows": 0,
                    }
                )
                stream = open_files.enter_context(
                    open_output_stream(receipts[-1]["staged"])
                )
            stream.write(
                "".join(batch["text"].filter(is_rejected).to_pylist()).encode()
            )
            if is_rejected.false_count:
                yield batch.filter(pc.invert(is_rejected))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Yield the concatenated text of each run of fragments with the same path, and its byte offset in that path."""
    path, offset = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        bounds = [0, *runs.run_ends.to_pylist()]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, batch["text"]),
            pa.scalar("", batch["text"].type),
        )
        for run_path, text, start, end in zip(
            runs.values.to_pylist(), texts, bounds, bounds[1:]
        ):
            if run_path not in (None, path):
                path, offset = run_path, 0
            chunk = _Chunk(
                path, offset, text.as_buffer(), pc.sum(batch["rows"][start:end]).as_py()
            )
            offset += chunk.text.size
            yield chunk


def _write_file(
    stream: pa.NativeFile,
    chunks: Iterable[_Chunk],
    header: bytes,
    separator: bytes,
    footer: bytes,
) -> int:
    """Write the chunks between `header` and `footer`, skipping the leading separator, and return the row count."""
    row_count, skip_bytes = 0, len(separator)
    stream.write(header)
    for chunk in chunks:
        stream.write(chunk.text.slice(skip_bytes))
        row_count, skip_bytes = row_count + chunk.rows, 0
    stream.write(footer)
    return row_count
