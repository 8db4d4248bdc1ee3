"""Folder operations and atomic writes on any Hadoop filesystem.

Output is written to a hidden staging folder and renamed into place. Like streaming checkpoints,
this requires a filesystem with atomic rename. Existing data is never deleted.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A wrapper around a Hadoop path and its filesystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for use with non-Hadoop libraries."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def child(self, name: str) -> "Folder":
        """Return the named subfolder, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def make(self) -> None:
        """Create the folder and its parents if they don't exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not make {self.path}")

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def move_into(self, parent: "Folder", name: str) -> None:
        """Rename this folder to ``parent/name``, which must not exist."""
        target = parent.child(name)
        if target.exists():
            raise FileExistsError(target.path)
        parent.make()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging path, rename it to ``name`` and return the final path.

        Existing output with that name is moved to ``_superseded``, which readers ignore.
        """
        unique_name = f"{name}-{uuid.uuid4().hex}".replace("=", "-")
        staged = self.child(f"_staging/{unique_name}")
        write_fn(staged.path)
        target = self.child(name)
        if target.exists():
            target.move_into(self.child("_superseded"), unique_name)
        staged.move_into(self, name)
        return target.path


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
