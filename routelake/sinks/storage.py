"""Small-file I/O, links and renames on any Spark-writable storage, using Spark's configuration."""

import json
import os
import posixpath
import secrets
import uuid
from collections.abc import Collection
from itertools import count
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# On storage without symlinks, a pointer file with this suffix stores the link target.
LINK_SUFFIX = ".link"


def next_free_version_dir(parent_dir: str, in_use: Collection[str]) -> str:
    """Return the first version directory (``v0``, ``v1``, ...) that is not in use.

    Directories are reused, so outdated versions are overwritten instead of accumulating.
    """
    candidates = (f"{parent_dir}/v{version}" for version in count())
    return next(candidate for candidate in candidates if candidate not in in_use)


def unique_attempt_options() -> dict[str, int]:
    """Return write options with a random attempt ID, to avoid committing a killed job's output.

    Jobs with the same attempt ID share a temporary directory, and a commit publishes all its files.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


class Storage:
    """Hadoop FileSystem wrapper that uses the session's configuration. Globs are not expanded."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._settings = self._context._jsc.hadoopConfiguration()
        self._path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        filesystem, hadoop_path = self._locate(path)
        filesystem.mkdirs(hadoop_path)

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if the path does not exist."""
        filesystem, hadoop_path = self._locate(path)
        entries = (
            filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        filesystem, hadoop_path = self._locate(path)
        if not filesystem.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Only use this on one the caller has just written."""
        filesystem, hadoop_path = self._locate(directory)
        filesystem.delete(hadoop_path, True)

    def read_json(self, path: str) -> object | None:
        """Parse a JSON file, or return None if it does not exist."""
        filesystem, hadoop_path = self._locate(path)
        if not filesystem.exists(hadoop_path):
            return None
        stream = filesystem.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: object) -> None:
        """Atomically create or replace a JSON file by writing a temporary file and renaming it."""
        data = json.dumps(content, indent=1).encode()
        if local_path := _local_path(self.qualified(path)):
            # On a mounted file system, Hadoop would replace the file and its checksum separately.
            temp_path = Path(_temp_path_for(local_path))
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path.write_bytes(data)
            temp_path.replace(local_path)
            return
        filesystem, temp_path = self._locate(_temp_path_for(path))
        stream = filesystem.create(temp_path)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
        hadoop = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            filesystem.getUri(), self._settings
        )
        file_context.rename(temp_path, self._path(path), options)

    def read_link(self, path: str) -> str | None:
        """Return the fully qualified link target, or None if the path is not a link."""
        path = self.qualified(path)
        if local_path := _local_path(path):
            target = os.readlink(local_path) if os.path.islink(local_path) else None
        else:
            target = self.read_json(path + LINK_SUFFIX)
        return target and self.qualified(
            posixpath.join(posixpath.dirname(path), target)
        )

    def write_link(self, path: str, target: str) -> None:
        """Atomically create or update a link to a directory under the link's parent."""
        path = self.qualified(path)
        target = (
            self.qualified(target).removeprefix(posixpath.dirname(path)).lstrip("/")
        )
        if local_path := _local_path(path):
            temp_path = _temp_path_for(local_path)
            os.symlink(target, temp_path, target_is_directory=True)
            os.replace(temp_path, local_path)
        else:
            self.write_json(path + LINK_SUFFIX, target)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def _local_path(qualified_path: str) -> str | None:
    return (
        qualified_path.removeprefix("file:")
        if qualified_path.startswith("file:")
        else None
    )


def _temp_path_for(path: str) -> str:
    return f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
