"""List folders and manage small metadata files on any Hadoop-compatible file system."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's file sources ignore files and folders with these name prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on a session's Hadoop file system. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_empty(self) -> bool:
        """Check if the folder is missing or has no visible entries, stopping at the first one."""
        if not self.exists():
            return True
        entries = self._file_system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(HIDDEN_PREFIXES):
                return False
        return True

    def names(self) -> list[str]:
        """Return the sorted names of visible direct children, or [] if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def hidden_files(self) -> list[tuple[str, int]]:
        """Return the name and size of each top-level hidden file, excluding .crc checksums."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            "[_.]*"
        )
        entries = self._file_system.listStatus(self._hadoop_path, glob_filter)
        files = (
            (entry.getPath().getName(), entry.getLen())
            for entry in entries
            if entry.isFile()
        )
        return [(name, size) for name, size in files if not name.endswith(".crc")]

    def try_copy(self, target: "Folder") -> bool:
        """Copy this file to `target` without overwriting. Return False if the source is missing."""
        if not self.exists():
            return False
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *(
                self._file_system,
                self._hadoop_path,
                target._file_system,
                target._hadoop_path,
            ),
            *(False, False, self.spark._jsc.hadoopConfiguration()),
        )

    def _try_rename(self, target: "Folder") -> bool:
        is_available = not target.exists()
        return is_available and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )

    def move_files_into(self, target: "Folder") -> None:
        """Move the visible files into an existing folder. Rerunning resumes an interrupted move."""
        for name in self.names():
            source, destination = self / name, target / name
            if not source._try_rename(destination):
                raise OSError(f"{source.path} cannot be moved to {destination.path}")

    def read_note(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_note(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not temp_file._try_rename(target):
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
