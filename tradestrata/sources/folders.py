"""File system operations that the DataFrame API does not provide.

These use the Hadoop FileSystem API, so they work on any file system the cluster can read.
"""

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        root = self._hadoop_path(path)
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._file_system.makeQualified(root)
        self.path: str = self._root.toString()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self._file_system.exists(self._root):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._root)
        )
        # Fetch all paths as a single string to avoid several JVM calls per path.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of the directory or file at this path."""
        return self._file_system.getContentSummary(self._root).getLength()

    def holds(self, name: str) -> bool:
        """Return whether a relative path exists in this directory."""
        return self._file_system.exists(self._child(name))

    def create(self) -> None:
        """Create the directory and its parents if the path does not exist."""
        if not self._file_system.exists(self._root):
            self._file_system.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._file_system.createNewFile(self._child(name))

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        if not self._file_system.rename(self._child(name), target._child(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._root, True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
