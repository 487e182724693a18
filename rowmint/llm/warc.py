"""Write pages to `.warc.gz` web archives and read archives back, reassembling segmented records.

An oversized record is split into a first segment and `continuation` records, which may appear in any file and in
any order. Only segments are shuffled, keyed by the first segment's ID. Files are streamed, never fully loaded.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowmint.llm.frames import broadcast_if_small, clean_text, materialize
from rowmint.llm.warc_records import (
    FramingError,
    encode_chunked_body,
    has_digest_mismatch,
    build_http_header,
    extract_http_payload,
    compute_warc_digest,
    serialize_record,
    read_records,
)
from rowmint.llm.words import slice_batches
from rowmint.sinks.documents import commit_staged_files
from rowmint.storage import (
    open_output_stream,
    exists,
    open_input_stream,
    qualify_uri,
    unglobbed,
)

# A custom header field, and the standard WARC profile for revisit records with an identical payload.
PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2000
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "n_segments": pa.int32(),
        "fault": pa.string(),
    }
)


class ArchiveLayout(NamedTuple):
    """Size thresholds, in bytes, for revisit deduplication, chunked encoding, segmentation and file rollover."""

    revisit_bytes: int = 1000
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 128 << 20


def write_archives(
    pages_df: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row of `pages_df` (`page_id`, `url`, `html`) to new `.warc.gz` files in `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `revisit_bytes` are deduplicated:
    the page with the highest ID becomes the `response`, and the others become `revisit` records that refer to it.
    A null ID sorts lowest and gets no `Page-ID` field; a null URL becomes `about:blank`. Duplicate rows each get a
    record. Files are committed only after every task succeeds, so readers never see output from a failed attempt.
    Empty input writes no files, and extra columns are ignored.
    """
    output_dir = qualify_uri(pages_df.sparkSession, output_dir)
    run = uuid.uuid4()
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = clean_text("html").cast("binary").alias("payload")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), clean_text("url"), payload
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates_df = (
        payloads_df.where(F.length("payload") >= layout.revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", F.xxhash64("url").alias("url_hash"))).alias(
                "original"
            ),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .selectExpr(
            "content",
            "original.page_id AS original_id",
            "original.url_hash AS original_url_hash",
        )
    )
    payloads_df = payloads_df.join(
        broadcast_if_small(materialize(duplicates_df, "payloads")), "content", "left"
    )

    write_partition = partial(
        _write_files, f"{output_dir}/_staging-{run.hex}", run, date, layout
    )
    staged_df = payloads_df.withColumn("url_hash", F.xxhash64("url")).mapInArrow(
        write_partition, "staged string, name string"
    )
    staged_df = materialize(staged_df, "archive-receipts").withColumn(
        "target", F.concat(F.lit(f"{output_dir}/"), "name")
    )
    commit_staged_files(staged_df).write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `input_dir`, returning one row per logical record.

    Columns: `record_id`, `record_type`, `target_uri`, `refers_to`, `file`, `fields` (keyed by lowercase name),
    `payload`, `n_segments` and `fault`. The payload is the dechunked body for an HTTP response, null for a revisit,
    and the content block for any other record. Duplicate records, segmented or not, produce one row per copy.
    A missing directory produces an empty DataFrame.

    Corrupt data never fails the job. Instead, the payload is null and `fault` is `missing_segment`,
    `conflicting_segments`, `total_length`, `block_digest`, `payload_digest`, `http_framing`, or `too_large` (over
    `max_record_bytes`). A truncated or malformed file yields the records before the error, plus a row with the
    fault `broken_file`.
    """
    input_dir = qualify_uri(spark, input_dir)
    if exists(input_dir):
        listing_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(unglobbed(input_dir))
        )
        files_df = listing_df.select(F.col("_metadata.file_path").alias("uri"))
    else:
        files_df = spark.createDataFrame([], "uri string")

    # Scanning the files twice is cheaper than persisting or shuffling unsegmented records along with the segments.
    unsegmented_df = files_df.mapInArrow(
        partial(_read_unsegmented_records, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    reassembled_df = (
        files_df.mapInArrow(
            partial(_read_segments, max_record_bytes),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(
            partial(_reassemble, max_record_bytes), from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    return unsegmented_df.union(reassembled_df).selectExpr(
        "fields['warc-record-id'] AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS target_uri",
        "fields['warc-refers-to'] AS refers_to",
        "*",
    )


def _write_files(
    staging: str,
    run: uuid.UUID,
    date: str,
    layout: ArchiveLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (
        record
        for page in _assign_record_ids(pages, run)
        for record in _serialize_page(page, date, layout)
    )
    for first_record in records:
        file_name = f"{uuid.uuid4()}.warc.gz"
        with open_output_stream(f"{staging}/{file_name}") as stream:
            for record in chain([first_record], records):
                stream.write(record)
                if stream.tell() >= layout.file_bytes:
                    break
        yield pa.record_batch(
            {"staged": [f"{staging}/{file_name}"], "name": [file_name]}
        )


def _assign_record_ids(pages: Iterable[dict], run: uuid.UUID) -> Iterator[dict]:
    """Yield each page with a `record_id` and, for revisits, the original record's ID in `refers_to`.

    The ID of a revisited response is derived from its payload hash, so any task can compute it. A task assigns it
    at most once, even if the row is duplicated. All other IDs are random, so duplicates do not collide when
    segments are reassembled.
    """
    assigned_ids = set()
    for page in pages:
        record_id, refers_to = _generate_record_id(), None
        if page["original_id"] is not None:
            original_record_id = f"<{uuid.uuid5(run, page['content']).urn}>"
            if page["page_id"] != page["original_id"]:
                refers_to = original_record_id
            elif (
                page["url_hash"] == page["original_url_hash"]
                and original_record_id not in assigned_ids
            ):
                assigned_ids.add(record_id := original_record_id)
        yield page | {"record_id": record_id, "refers_to": refers_to}


def _generate_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def _serialize_page(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    """Serialize a page as a WARC record, splitting it into segments if needed."""
    payload = page["payload"]
    is_chunked = len(payload) > layout.chunk_bytes
    target_uri = (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
        yield serialize_record(fields, build_http_header(is_chunked, len(payload)))
        return

    block = build_http_header(is_chunked, len(payload)) + (
        encode_chunked_body(payload, layout.chunk_bytes) if is_chunked else payload
    )
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _generate_record_id(),
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = page["record_id"]
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = segment_number
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(offsets) else None
            )
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _read_raw_records(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, dict, bytes | None]]:
    """Yield (path, fields, block) per record. A truncated or malformed file ends with an entry that has no fields."""
    for path in (unquote(uri) for batch in batches for uri in batch["uri"].to_pylist()):
        with open_input_stream(path) as raw_stream:
            stream = io.BufferedReader(raw_stream, 1 << 20)
            try:
                for fields, block in read_records(
                    gzip.open(stream) if path.endswith(".gz") else stream, max_bytes
                ):
                    yield path, fields, block
            except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
                yield path, {}, None


def _read_unsegmented_records(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        _decode_record(
            path,
            fields,
            block,
            1,
            _check_block_digest(fields, block) if fields else "broken_file",
        )
        for path, fields, block in _read_raw_records(max_bytes, batches)
        if "warc-segment-number" not in fields
    )
    return _to_record_batches(rows, _RECORD_SCHEMA, "payload")


def _read_segments(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": fields.get("warc-segment-origin-id")
            or fields.get("warc-record-id"),
            "number": (
                int(segment_number)
                if re.fullmatch("[0-9]{1,18}", segment_number)
                else None
            ),
            "file": path,
            "fields": fields,
            "block": block,
        }
        for path, fields, block in _read_raw_records(max_bytes, batches)
        if (segment_number := fields.get("warc-segment-number")) is not None
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _reassemble(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )
    records = (
        _merge_segments(group, max_bytes)
        for _, group in groupby(segments, lambda segment: segment["origin"])
    )
    return _to_record_batches(chain.from_iterable(records), _RECORD_SCHEMA, "payload")


def _merge_segments(segments: Iterator[dict], max_bytes: int) -> list[dict]:
    """Merge the sorted segments of one origin ID into a record, returned once per copy of its first segment."""
    first = last = next(segments)
    block = bytearray()
    num_segments = 0
    num_copies = 1
    error = None
    for segment in chain([first], segments):
        if num_segments and segment["number"] == last["number"]:
            num_copies += segment["number"] == 1 and segment["block"] == last["block"]
            error = error or (
                None if segment["block"] == last["block"] else "conflicting_segments"
            )
            continue
        num_segments, last = num_segments + 1, segment
        error = error or (
            None if segment["number"] == num_segments else "missing_segment"
        )
        error = error or _check_block_digest(dict(segment["fields"]), segment["block"])
        error = error or (
            None if len(block) + len(segment["block"]) <= max_bytes else "too_large"
        )
        if not error:
            block += segment["block"]

    total_length = dict(last["fields"]).get("warc-segment-total-length")
    if not error and (total_length or "").lstrip("0") != str(len(block)):
        error = "missing_segment" if total_length is None else "total_length"
    return [
        _decode_record(
            first["file"], dict(first["fields"]), bytes(block), num_segments, error
        )
    ] * num_copies


def _check_block_digest(fields: dict[str, str], block: bytes | None) -> str | None:
    if block is None:
        return "too_large"
    return (
        "block_digest"
        if has_digest_mismatch(block, fields.get("warc-block-digest"))
        else None
    )


def _decode_record(
    path: str,
    fields: dict[str, str],
    block: bytes | None,
    num_segments: int,
    error: str | None,
) -> dict:
    payload = None if error or fields.get("warc-type") == "revisit" else block
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    if payload is not None and is_http and fields.get("warc-type") == "response":
        try:
            payload = extract_http_payload(block)
        except FramingError:
            payload, error = None, "http_framing"
        if not error and has_digest_mismatch(
            payload, fields.get("warc-payload-digest")
        ):
            payload, error = None, "payload_digest"
    return {
        "file": path,
        "fields": fields,
        "payload": payload,
        "n_segments": num_segments,
        "fault": error,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[binary_column] or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
