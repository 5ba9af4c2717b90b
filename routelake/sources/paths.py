"""Utilities for Spark-style paths, used by Spark readers and by Python code running in tasks."""

import io
import os
import posixpath
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BUFFER_BYTES = 1 << 20
_LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "path": pa.string(),
    }
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def unescape_glob(pattern: str) -> str:
    """Reverse the escaping applied by ``escape_glob``."""
    return re.sub(r"\\(.)", r"\1", pattern)


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to an Arrow file system and the path within that file system."""
    uri_match = _URI.fullmatch(path)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(path)
    scheme, authority, fs_path = uri_match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(fs_path)}")


def open_file(path: str) -> io.BufferedReader:
    """Open a file on any shared storage for random access."""
    filesystem, fs_path = resolve(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _READ_BUFFER_BYTES)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing on any shared storage, creating its directory if needed."""
    filesystem, fs_path = resolve(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path)


def move_file(path: str, new_path: str) -> str:
    """Move a file within a file system and return its new path. No-op if it was already moved."""
    (filesystem, source), (_, destination) = resolve(path), resolve(new_path)
    if not filesystem.get_file_info(destination).is_file:
        filesystem.create_dir(posixpath.dirname(destination))
        filesystem.move(source, destination)
    return new_path


def list_files(location: str, suffix: str) -> pa.Table:
    """List files ending in ``suffix``, given a single file or a directory (non-recursively).

    Returns (file_id, file_name, size_bytes, path), with IDs assigned in name order. Unlike Spark's
    file listing, this includes empty files and names that start with ``_`` or ``.``.
    """
    filesystem, fs_path = resolve(location)
    entry = filesystem.get_file_info(fs_path)
    if entry.is_file:
        entries, parent_dir = [entry], location.removesuffix(entry.base_name)
    else:
        entries = filesystem.get_file_info(fs.FileSelector(fs_path))
        parent_dir = location.rstrip("/") + "/"
    all_files = sorted((e.base_name, e.size) for e in entries if e.is_file)
    matching_files = [(name, size) for name, size in all_files if name.endswith(suffix)]
    rows = (
        (file_id, name, size, parent_dir + name)
        for file_id, (name, size) in enumerate(matching_files, 1)
    )
    return pa.Table.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
    )


def has_entries(directory: str) -> bool:
    """Return whether the directory exists and is not empty."""
    filesystem, fs_path = resolve(directory)
    return bool(
        filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    )
