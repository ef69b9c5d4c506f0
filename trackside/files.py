"""File utilities for any file system accessible through the session's Hadoop configuration."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Names of the folder's direct children; none if it does not exist."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as a single string to avoid a Py4J round trip per path.
        statuses = self._system.listStatus(self._root)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Use only for paths created by the current run."""
        self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(self._root, name)
