"""File operations and atomic folder publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_VERSION_PREFIX = "version-"
_SETTINGS_FILE = "settings.json"

# URIs of the versions published by the current run. No other version may be deleted.
_own_versions: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A path accessible from every node in the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small new file."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to a new file."""
        self.write_bytes(json.dumps(document, indent=2).encode())

    def read_json(self) -> Any:
        """Read a small JSON document."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename the folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"another writer has made {target.path}")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Atomically publish the subfolder ``name``.

        ``write_fn`` writes to a hidden staging folder, which Spark's readers skip, and a single
        rename commits it. If ``write_fn`` raises, the staging folder is deleted.
        """
        staging = self / f"_staged-{uuid4().hex}"
        target = self / name
        try:
            write_fn(staging)
        except Exception:
            staging._file_system.delete(staging._hadoop_path, True)
            raise
        staging.move_to(target)
        return target

    def versions(self) -> list[Location]:
        """List the published versions in this folder, oldest first."""
        return [self / name for name in self.names(_VERSION_PREFIX)]

    def current_version(self) -> Location:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved in {self.path}")
        return versions[-1]

    def publish_version(self, write_fn: Callable[[Location], None]) -> Location:
        """Publish the next version, retaining earlier ones for active readers."""
        numbers = [
            int(version.name.removeprefix(_VERSION_PREFIX))
            for version in self.versions()
        ]
        version = self.publish(
            f"{_VERSION_PREFIX}{max(numbers, default=0) + 1:09d}", write_fn
        )
        _own_versions.add(version.uri)
        return version

    def retire(self) -> None:
        """Delete this folder only if it is a version published by the current run."""
        if self.uri in _own_versions:
            _own_versions.remove(self.uri)
            self._file_system.delete(self._hadoop_path, True)

    def publish_settings(self, settings: dict[str, Any]) -> None:
        """Publish ``settings`` as a JSON file in a new version."""
        self.publish_version(
            lambda folder: (folder / _SETTINGS_FILE).write_json(settings)
        )

    def current_settings(self) -> dict[str, Any]:
        """Return the latest published settings, or an empty dict if there are no versions."""
        versions = self.versions()
        return (versions[-1] / _SETTINGS_FILE).read_json() if versions else {}

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder:
    """A uniquely named temporary folder, deleted on ``discard`` or application exit."""

    def __init__(self, parent: Location):
        self.location = parent / f"scratch-{uuid4().hex}"
        self.location.make_folder()
        self._file_system = self.location._file_system
        self._hadoop_path = self.location._hadoop_path
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)
