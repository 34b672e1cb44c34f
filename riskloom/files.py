"""List directories and manage small control files on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API for a Spark session. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_complete(self, directory: str) -> bool:
        """Return whether the directory has the `_SUCCESS` marker of a committed Spark write."""
        return self.exists(f"{directory}/_SUCCESS")

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def completed_by(self, pattern: str, cutoff: datetime) -> list[str]:
        """Return directories matching the glob pattern whose Spark write committed at or before `cutoff`."""
        fs, hadoop_path = self._locate(f"{pattern}/_SUCCESS")
        markers = fs.globStatus(hadoop_path) or []
        eligible_markers = (
            marker
            for marker in markers
            if marker.getModificationTime() <= cutoff.timestamp() * 1000
        )
        return [marker.getPath().getParent().toString() for marker in eligible_markers]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def create_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self._create_unique_folder(parent)
        fs, hadoop_path = self._locate(directory)
        fs.deleteOnExit(hadoop_path)
        return directory

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, uniquely named directory that is deleted only if the `with` block succeeds."""
        directory = self._create_unique_folder(parent)
        yield directory
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def _create_unique_folder(self, parent: str) -> str:
        directory = f"{parent.rstrip('/')}/riskloom-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        return directory
