"""Directory operations and small text file I/O on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on the local file system, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._spark = spark
        self._hadoop_path = hadoop.Path
        self._glob_filter = hadoop.GlobFilter
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def split(self) -> tuple["Folder", str]:
        """Return the parent directory and this path's base name."""
        qualified_path = self._fs.makeQualified(self._locate(""))
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._locate(relative_path))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._locate(""))

    def names(self, pattern: str, subdir: str = "") -> list[str]:
        """Return the sorted entry names matching a glob pattern in this directory or ``subdir``."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._locate(subdir), self._glob_filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._locate(subdir))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target_path = self._locate(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._locate(source), target_path
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._fs.create(self._locate(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
