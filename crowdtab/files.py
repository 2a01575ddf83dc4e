"""File utilities built on the Hadoop FileSystem API; the file system is resolved from the path."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this directory's entries, skipping those Spark treats as hidden; empty if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_with_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        with self.drafted() as temp_file, closing(
            self._system.create(temp_file._path, False)
        ) as stream:
            stream.write(text.encode())

    def can_join_files(self) -> bool:
        return self._without_checksums().hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def create_by_joining(self, parts: Iterable[Location]) -> None:
        """Create this file by concatenating files in the same directory. HDFS moves their blocks without copying."""
        non_empty_paths = [part._path for part in parts if part.size()]
        sources = self._spark.sparkContext._gateway.new_array(
            self._spark._jvm.org.apache.hadoop.fs.Path, len(non_empty_paths)
        )
        sources[:] = non_empty_paths
        raw_fs = self._without_checksums()
        raw_fs.create(self._path, False).close()
        raw_fs.concat(self._path, sources)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        target.require_absent()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[Location]:
        """Yield a new staging subdirectory and delete it recursively on exit."""
        staging_dir = self._new_folder(prefix)
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden staging path to write to, and rename it to this path if the block succeeds."""
        self.require_absent()
        with self.parent.staging() as staging_dir:
            yield staging_dir / "draft"
            (staging_dir / "draft").move_to(self)

    def folder_for_this_run(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    def _without_checksums(self) -> JavaObject:
        """Return the raw file system. The local file system supports concat, but its checksum wrapper does not."""
        return (
            self._system.getRawFileSystem()
            if "getRawFileSystem" in dir(self._system)
            else self._system
        )

    def _new_folder(self, prefix: str) -> Location:
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(subdir._path)
        return subdir
