"""Filesystem-agnostic helpers for folders, small files and scratch space shared by all executors."""

import atexit
import errno
import re
import shutil
import sys
import tempfile
import uuid
import warnings
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rowmint.errors import RowmintError

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)

# Path-specific, non-retryable errors from local disks and object stores.
_PERMANENT_ERRNOS = (
    errno.EACCES,
    errno.EPERM,
    errno.EROFS,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
)
_PERMANENT_ERROR_PATTERN = re.compile(
    "ACCESS_DENIED|PERMISSION_DENIED|NO_SUCH_BUCKET|InvalidBucketName|KeyTooLong"
)

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}

# Tasks call this module. Pickle it by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location to a fully qualified URI as Spark would. `s3://` (case-insensitive) becomes `s3a://`."""
    location = re.sub("(?i)^s3://", "s3a://", location)
    if not _URI.fullmatch(location):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        location = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
    return location.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder under `spark.checkpoint.dir`.

    Only a local session may leave that unset. It then gets a temporary folder that ends with the process.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    is_cluster = not re.fullmatch(r"local(\[.*\])?", context.master)
    if is_cluster and not root:
        raise RowmintError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    root = qualify_uri(spark, root or _temporary_root())
    if is_cluster and root.startswith("file:"):
        warnings.warn(
            f"{CHECKPOINT_DIR_CONF_KEY} is {root}, which must be one mount on all machines",
            stacklevel=1,
        )
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def unglobbed(uri: str) -> str:
    """Escape glob characters in a URI, because Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def get_file_sizes(uris: Sequence[str]) -> list[tuple[str, int]]:
    """Return the URI and size in bytes of each file that exists. All URIs must be on the same filesystem."""
    filesystems, paths = zip(*map(_resolve_filesystem, uris))
    return [
        (uri, info.size)
        for uri, info in zip(uris, filesystems[0].get_file_info(list(paths)))
        if info.is_file
    ]


def is_permanent_error(error: OSError) -> bool:
    """Return whether the error is path-specific and not worth an immediate retry. A full disk does not count."""
    return error.errno in _PERMANENT_ERRNOS or bool(
        _PERMANENT_ERROR_PATTERN.search(str(error))
    )


def file_names(folder: str) -> list[str]:
    """Return the sorted names of the files directly in `folder`, excluding those Spark treats as hidden."""
    filesystem, path = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        info.base_name
        for info in entries
        if info.is_file and not info.base_name.startswith(("_", "."))
    )


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential binary reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None)


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    with open_input_stream(uri) as stream:
        return stream.read()


def read_contents(uris: Sequence[str]) -> pa.BinaryArray:
    """Read files into an Arrow binary array. A single file is wrapped zero-copy, using only its own size in memory."""
    contents = []
    for filesystem, path in map(_resolve_filesystem, uris):
        with filesystem.open_input_file(path) as file:
            contents.append(file.read())
    _, offsets = pa.array([0, *accumulate(map(len, contents))], pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(contents), [None, offsets, pa.py_buffer(b"".join(contents))]
    )


def read_tail(uri: str, count: int) -> bytes:
    """Read up to the last `count` bytes of a file of any size."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(count, max(0, file.size() - count))


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(uri)
    _create_parent_dir(filesystem, path)
    return filesystem.open_output_stream(path, compression=None)


def hidden_sibling_uri(uri: str) -> str:
    """Return a unique temporary file URI in the same folder as `uri`, hidden from readers."""
    return f"{uri.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"


def write_text(uri: str, text: str) -> None:
    """Atomically write a small UTF-8 file, unless it already exists."""
    temp_uri = hidden_sibling_uri(uri)
    try:
        with open_output_stream(temp_uri) as stream:
            stream.write(text.encode())
        move_if_absent(temp_uri, uri)
    finally:
        delete_temp_path(temp_uri)


def read_or_create_text(uri: str, initial_text: str) -> str:
    """Read a small text file, first creating it with `initial_text` if it does not exist."""
    if not exists(uri):
        write_text(uri, initial_text)
    return read_bytes(uri).decode()


def move_if_absent(source: str, target: str) -> bool:
    """Move a file unless the target exists, which makes the call idempotent. Return whether it was moved."""
    if exists(target):
        return False
    filesystem, path = _resolve_filesystem(target)
    _create_parent_dir(filesystem, path)
    filesystem.move(_resolve_filesystem(source)[1], path)
    return True


def delete_temp_path(uri: str) -> None:
    """Delete a temporary file or folder. Use only on a uniquely named path that the caller just created."""
    filesystem, path = _resolve_filesystem(uri)
    file_type = filesystem.get_file_info(path).type
    if file_type == fs.FileType.Directory:
        filesystem.delete_dir(path)
    elif file_type == fs.FileType.File:
        filesystem.delete_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def _create_parent_dir(filesystem: fs.FileSystem, path: str) -> None:
    if filesystem.type_name not in ("s3", "gcs"):
        filesystem.create_dir(path.rpartition("/")[0] or "/")


@cache
def _temporary_root() -> str:
    folder = tempfile.mkdtemp(prefix="rowmint-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
