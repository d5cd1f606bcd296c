"""Path operations on any file system that Spark can read."""

import re

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._to_path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def is_local(self) -> bool:
        """Return whether the path is on a local disk or mount, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self, prefix: str, depth: int = 0) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or [] if the directory doesn't exist.

        With `depth`, return the relative paths of the partition directories that many levels below them.
        """
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            self._to_path(f"{escaped_path}/{prefix}*{'/*=*' * depth}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM: transferring one string is much faster than a Py4J call per entry.
        jvm = self._gateway.jvm
        paths = self._gateway.new_array(self._gateway.jvm.Object, len(statuses))
        hadoop_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        jvm.System.arraycopy(hadoop_paths, 0, paths, 0, len(paths))
        listing = getattr(jvm, "org.apache.commons.lang3.StringUtils").joinWith(
            "\0", paths
        )
        return sorted(
            "/".join(path.split("/")[-1 - depth :])
            for path in listing.split("\0")
            if path
        )

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        self._files.deleteOnExit(self._path)

    def rename(self, new_path: str) -> None:
        """Move this directory to `new_path`, which must not exist."""
        target = self._to_path(new_path)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"cannot rename {self.path} to {new_path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
