"""File-level I/O on any file system that Spark supports, for cases that need control over file names and contents.

Tables always go through Spark's readers and writers. The driver accesses remote files through Hadoop, using Spark's
own connectors and credentials. Executor tasks cannot do this, so they use PyArrow file systems instead.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


class _HadoopFile:
    """A file or directory accessed through the active Spark session's Hadoop file system."""

    def __init__(self, path: str) -> None:
        spark = SparkSession.active()
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.path = self._hadoop.fs.Path(path)
        self.system = self.path.getFileSystem(self._settings)

    def size(self) -> int:
        return self.system.getFileStatus(self.path).getLen()

    def read(self, offset: int, length: int) -> bytes:
        with closing(self.system.open(self.path)) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))

    def write(self, content: bytes) -> None:
        """Write to a temporary file and rename it, falling back to a copy if the rename cannot overwrite the target."""
        temp_path = self._hadoop.fs.Path(self.path.getParent(), _new_temp_file_name())
        with closing(self.system.create(temp_path)) as stream:
            stream.write(content)
        if not self.system.rename(temp_path, self.path):
            self._hadoop.fs.FileUtil.copy(
                self.system, temp_path, self.system, self.path, True, self._settings
            )


def _is_local(qualified_path: str) -> bool:
    return qualified_path.startswith("file:") or not _SCHEME.match(qualified_path)


def _get_remote_file(path: str) -> _HadoopFile | None:
    """Return a Hadoop handle for a remote path, or None if the path is local or this is running in a task."""
    return (
        None
        if TaskContext.get() is not None or _is_local(qualify_path(path))
        else _HadoopFile(path)
    )


def qualify_path(path: str) -> str:
    """Return the fully qualified path. As in Spark, a path with no scheme resolves to Hadoop's default file system.

    Tasks have no access to Hadoop and treat such paths as local, so qualify a path before passing it to a task.
    """
    if _SCHEME.match(path) or TaskContext.get() is not None:
        return path
    file = _HadoopFile(path)
    return file.system.makeQualified(file.path).toString()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    path = qualify_path(path)
    if _is_local(path):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))
    return fs.FileSystem.from_uri(
        quote(path.rstrip("/").replace("s3a://", "s3://", 1), safe=":/@")
    )


def to_url(path: str) -> str:
    """Convert a Spark path to an absolute, percent-encoded URL."""
    path = qualify_path(path)
    return quote(
        (
            f"file://{resolve_filesystem(path)[1]}"
            if _is_local(path)
            else path.rstrip("/")
        ),
        safe=":/@",
    )


def exists(path: str) -> bool:
    if remote := _get_remote_file(path):
        return remote.system.exists(remote.path)
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def make_folder(path: str) -> None:
    if remote := _get_remote_file(path):
        remote.system.mkdirs(remote.path)
    else:
        filesystem, fs_path = resolve_filesystem(path)
        filesystem.create_dir(fs_path)


def list_names(folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    if remote := _get_remote_file(folder):
        entries = (
            remote.system.listStatus(remote.path)
            if remote.system.exists(remote.path)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)
    filesystem, fs_path = resolve_filesystem(folder)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
    )


def write_atomic(
    filesystem: fs.FileSystem, path: str, content: bytes | Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partially written file."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/{_new_temp_file_name()}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in [content] if isinstance(content, bytes) else content:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def _new_temp_file_name() -> str:
    return f".{uuid.uuid4().hex}.draft"


def is_temp_file(name: str) -> bool:
    """Return whether ``name`` matches the temporary files that ``write_atomic`` leaves behind when a task fails."""
    return re.fullmatch(r"\.[0-9a-f]{32}\.draft", name) is not None


def write_bytes(path: str, content: bytes) -> None:
    if remote := _get_remote_file(path):
        remote.write(content)
    else:
        write_atomic(*resolve_filesystem(path), content)


def read_bytes(path: str, max_bytes: int | None = None) -> bytes:
    def validate_size(size: int) -> int:
        if max_bytes is not None and size > max_bytes:
            raise ValueError(
                f"{path} holds {size} bytes, more than the limit of {max_bytes}"
            )
        return size

    if remote := _get_remote_file(path):
        return remote.read(0, validate_size(remote.size()))
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read(validate_size(file.size()))


def read_parquet_footer(path: str) -> parquet.FileMetaData:
    """Read the Parquet footer. A file ends with the footer, its 4-byte length and a 4-byte magic number."""
    if remote := _get_remote_file(path):
        size = remote.size()
        tail_size = int.from_bytes(remote.read(size - 8, 4), "little") + 8
        return parquet.read_metadata(
            pa.BufferReader(remote.read(size - tail_size, tail_size))
        )
    filesystem, fs_path = resolve_filesystem(path)
    return parquet.read_metadata(fs_path, filesystem=filesystem)


def write_json(path: str, value: Any) -> None:
    write_bytes(path, json.dumps(value).encode())


def read_json(path: str) -> Any:
    return json.loads(read_bytes(path))


class ScratchFolder:
    """A uniquely named folder under ``parent``. It cannot contain pre-existing data, so it is safe to delete."""

    def __init__(self, parent: str, label: str) -> None:
        self._path = f"{parent}/{label}_{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only its direct subfolder ``child`` if given."""
        if child is not None and (child in ("", ".", "..") or "/" in child):
            raise ValueError(f"{child!r} is not a name inside {self._path}")
        path = self._path if child is None else f"{self._path}/{child}"
        if remote := _get_remote_file(path):
            remote.system.delete(remote.path, True)
        else:
            filesystem, fs_path = resolve_filesystem(path)
            filesystem.delete_dir(fs_path)
