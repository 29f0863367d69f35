"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage backend that Spark can read.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class FileInfo(NamedTuple):
    name: str
    size: int
    modified_millis: int


class Folder:
    """A folder on a local or shared file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        file_system, path = self._open(self.path)
        return file_system.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        file_system, path = self._open(f"{self.path}/{name}")
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        file_system, path = self._open(f"{escape_glob(self.path)}/{pattern}")
        if not (statuses := file_system.globStatus(path)):
            return []
        # Fetch all paths as a single string to avoid one Py4J call per path.
        hadoop_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        matches = (
            self._java("scala.Predef")
            .genericWrapArray(hadoop_paths)
            .mkString("\0")
            .split("\0")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def files_below(self, name: str) -> Iterator[FileInfo]:
        """Recursively list a subfolder's files, including the hidden and empty files that Spark's readers skip."""
        file_system, path = self._open(f"{self.path}/{name}")
        for status in file_system.listStatus(path):
            child_path = f"{name}/{status.getPath().getName()}"
            if status.isDirectory():
                yield from self.files_below(child_path)
            else:
                yield FileInfo(
                    child_path, status.getLen(), status.getModificationTime()
                )

    def read_text(self, name: str) -> str:
        file_system, path = self._open(f"{self.path}/{name}")
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        file_system, path = self._open(f"{self.path}/{temp_name}")
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def note(self, name: str) -> None:
        """Create an empty marker file, if missing, to record completed work for later runs."""
        if not self.has(name):
            self.write_text(name, "")

    def move(
        self, name: str, new_name: str, target_folder: "Folder | None" = None
    ) -> None:
        """Move a file within this folder or to another on the same file system, without overwriting."""
        new_path = f"{(target_folder or self).path}/{new_name}"
        file_system, source = self._open(f"{self.path}/{name}")
        _, target = self._open(new_path)
        if file_system.exists(target):
            raise FileExistsError(new_path)
        if not file_system.exists(target.getParent()):
            file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"could not move {self.path}/{name} to {new_path}")

    def remove_file(self, name: str) -> None:
        """Delete a single file. Callers must only delete files they wrote."""
        file_system, path = self._open(f"{self.path}/{name}")
        if not file_system.delete(path, False):
            raise OSError(f"could not remove {self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _open(self, location: str):
        path = self._java("org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent` that is deleted when the `with` block exits."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def remove(self) -> None:
        file_system, path = self._open(self.path)
        file_system.delete(path, True)
