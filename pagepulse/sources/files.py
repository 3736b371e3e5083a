"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a local disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def has_name_starting(self, prefix: str) -> bool:
        """Return whether any entry name starts with ``prefix``. Listing stops at the first match."""
        if not self.exists():
            return False
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            if statuses.next().getPath().getName().startswith(prefix):
                return True
        return False

    def remove_file(self) -> None:
        self._files.delete(self._path, False)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fails if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file. Fails if the path already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())
