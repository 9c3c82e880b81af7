"""File utilities that resolve the file system from the path. Each operation deletes only what it created."""

import errno
import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow.fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Error codes returned by volumes that do not support hard links, such as mounted buckets.
_LINK_UNSUPPORTED_ERRNOS = {errno.EPERM, errno.ENOSYS, errno.ENOTSUP, errno.EOPNOTSUPP}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subdirectory names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a marker file, failing if it already exists. Only one concurrent writer succeeds.

    On object stores and volumes without hard links, an existing file is detected but simultaneous writers can race.
    """
    (fs, hadoop_path), (_, temp_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.part")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    try:
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
        local_paths = (
            fs.makeQualified(p).toUri().getPath() for p in (temp_path, hadoop_path)
        )
        if fs.getUri().getScheme() == "file" and _try_link(*local_paths):
            return
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has created {path}")
    finally:
        fs.delete(temp_path, False)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def get_task_filesystem(folder_uri: str) -> pyarrow.fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at ``folder_uri`` for use in tasks, which cannot access the Hadoop API."""
    scheme, _, path = folder_uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.SubTreeFileSystem(path, pyarrow.fs.LocalFileSystem())
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}"
    )
    return pyarrow.fs.SubTreeFileSystem(root, fs)


def supports_task_filesystem(folder_uri: str) -> bool:
    """Return whether :func:`get_task_filesystem` supports the storage backend of ``folder_uri``."""
    try:
        get_task_filesystem(folder_uri)
    except (OSError, pyarrow.ArrowException):
        return False
    return True


@contextmanager
def open_whole(
    folder: pyarrow.fs.SubTreeFileSystem, path: str
) -> Iterator[pyarrow.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate tasks never expose partial output."""
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    folder.base_fs.create_dir(f"{folder.base_path}{path}".rpartition("/")[0])
    with folder.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    folder.move(temp_path, path)


def write_atomic(
    folder: pyarrow.fs.SubTreeFileSystem, path: str, content: bytes
) -> None:
    """Write ``content`` atomically using :func:`open_whole`."""
    with open_whole(folder, path) as stream:
        stream.write(content)


def read_bytes(folder: pyarrow.fs.SubTreeFileSystem, path: str) -> bytes | None:
    """Return a file's contents, or None if it does not exist."""
    try:
        with folder.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _try_link(source: str, target: str) -> bool:
    """Create a hard link. Return True on success, or False if the volume does not support hard links."""
    try:
        os.link(source, target)
    except OSError as error:
        if error.errno not in _LINK_UNSUPPORTED_ERRNOS:
            raise
        return False
    return True


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
