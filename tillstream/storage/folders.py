"""Folder utilities for marker files, listings and renames on any file system Spark can access."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.session import get_listing_settings, tuned


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and attempts."""
    return uuid.uuid4().hex


def read_files_recursive(
    spark: SparkSession,
    locations: str | list[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Recursively read non-hidden files under the given folders, without partition discovery."""
    with tuned(spark, get_listing_settings(spark)):
        return spark.read.load(
            locations, file_format, schema, recursiveFileLookup=True, **options
        )


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to its location."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._path(name))

    def resolved(self) -> str:
        """Return the location on the underlying file system, resolving any mount table."""
        path, missing_suffix = self._path(""), ""
        while path.getParent() and not self._fs.exists(path):
            path, missing_suffix = (
                path.getParent(),
                f"/{path.getName()}{missing_suffix}",
            )
        return self._fs.resolvePath(path).toString().rstrip("/") + missing_suffix

    def make(self, name: str = "") -> None:
        """Create a folder and its parents if they don't exist."""
        self._fs.mkdirs(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's non-hidden entry names, sorted, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it exists."""
        temp_name = f".draft-{generate_unique_name()}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


def resolve_location(spark: SparkSession, location: str) -> str:
    """Resolve a location as Spark would, for code that lacks the cluster's file system settings.

    A bare scheme such as `gs://` refers to all buckets and is returned unchanged.
    """
    return (
        location
        if str(location).endswith("://")
        else Folder(spark, location).resolved()
    )


class OwnedFolder(Folder):
    """A uniquely named folder created by this instance, and so the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{generate_unique_name()}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def discard(self, name: str = "") -> None:
        """Recursively delete the folder, or an entry in it."""
        path = self._path(name)
        self._fs.delete(path, True)
        self._fs.cancelDeleteOnExit(path)

    def discard_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(""))
