"""Directory listing and small text file I/O on any Spark-supported file system, plus direct access from executors."""

from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a percent-encoded URL on a shared mount, HDFS, S3 or GCS."""
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@%"))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._path_of(path))

    def url(self) -> str:
        """Return the fully qualified URL. A catalog would resolve a relative path against its own location."""
        return self._path.toString()

    def encoded_url(self) -> str:
        """Return the fully qualified URL, percent-encoded to match ``_metadata.file_path`` in a file scan."""
        return self._path_of(self.url()).toUri().toString()

    def opens_in_tasks(self) -> bool:
        """Return whether ``resolve_filesystem`` supports the directory's file system."""
        try:
            return bool(resolve_filesystem(self.encoded_url()))
        except (OSError, ValueError):
            return False

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        return self._path.depth()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the calling job."""
        self._system.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def sizes(self, pattern: str) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each file at or under a glob match, keyed by encoded URL."""
        file_stats = {}
        pending = list(
            self._system.globStatus(self._path_of(self._path, pattern)) or []
        )
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._system.globStatus(
                    self._path_of(status.getPath(), "[^_.]*")
                )
            else:
                url = self._path_of(status.getPath().toString()).toUri().toString()
                file_stats[url] = status.getLen(), status.getModificationTime()
        return file_stats

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise ``OSError`` if the target exists or the rename fails."""
        source, target = (
            self._path_of(self._path, child_name) for child_name in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"{source.toString()} cannot be renamed to {new_name}.")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file in the directory, or an empty string if it does not exist."""
        if not self._system.exists(self._path_of(self._path, name)):
            return ""
        stream = self._system.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in the directory."""
        stream = self._system.create(self._path_of(self._path, name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
