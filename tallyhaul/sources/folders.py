"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder of data files and small JSON records, on local or distributed storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate())
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each top-level file, keyed by name."""
        entries = self._files.listStatus(self._locate())
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def read_record(self, name: str) -> dict[str, Any]:
        """Read and parse the named JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically, failing if the file already exists."""
        self.add_file(name, json.dumps(record, indent=2).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder, failing if the target exists. Paths are relative to this folder."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._locate(name), target):
            raise FileExistsError(
                f"another run has already written {self.path}/{new_name}"
            )

    @cached_property
    def _files(self) -> JavaObject:
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ".") -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path, name)


class OwnedFolder(Folder):
    """A uniquely named folder owned by this run. A run may delete only the folders it owns."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}{uuid4().hex}").path)

    def remove(self, name: str = ".") -> None:
        """Recursively delete the named entry, or the whole folder by default."""
        self._files.delete(self._locate(name), True)


class TemporaryFolder(OwnedFolder):
    """A temporary folder, deleted when its `with` block exits or otherwise on Spark shutdown."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent, f"{prefix}-")
        self._files.mkdirs(self._locate())
        self._files.deleteOnExit(self._locate())

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the folder immediately."""
        self.remove()
        self._files.cancelDeleteOnExit(self._locate())
