"""File system helpers for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktrail.session import is_local


class Folder:
    """A directory on any Hadoop-compatible file system. Intended only for path operations and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._fs.makeQualified(self._location).toString()

    def fresh(self, prefix: str) -> "OwnPath":
        """Return a unique subdirectory path."""
        return OwnPath(self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than in a storage service."""
        return self._fs.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._fs.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """List the entry names that start with ``prefix``, in sorted order."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in entries if name.startswith(prefix))

    def move_to(self, target: "Folder") -> None:
        """Rename the directory so that all its files become visible under the new path at once."""
        self._fs.mkdirs(target._location.getParent())
        self._rename(self._location, target._location)

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> "OwnPath":
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._location, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self._rename(temp_path, self._hadoop_path(self._location, name))
        return OwnPath(self.spark, f"{self.path}/{name}")

    def _rename(self, source, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )


class OwnPath(Folder):
    """A path this run created via :meth:`Folder.fresh` or :meth:`Folder.write_note`. Only these can be deleted."""

    def discard(self) -> None:
        """Delete the file or directory recursively."""
        self._fs.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Mark the path for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._location)

    def __truediv__(self, name: str) -> "OwnPath":
        return OwnPath(self.spark, f"{self.path}/{name}")


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back on a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage for one run's tables and checkpoints."""
    return get_shared_root(spark).fresh(f"{purpose}-").path


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary directory on shared storage and delete it on exit."""
    folder = get_shared_root(spark).fresh(f"{purpose}-")
    try:
        yield folder.path
    finally:
        folder.discard()


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new Parquet table and read it back, which truncates lineage and survives executor loss."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table on shared storage so a plan can reuse it without recomputation.

    Unlike a checkpoint, the table gives the planner accurate size statistics and supports column pruning.
    It is deleted when the application exits.
    """
    folder = get_shared_root(df.sparkSession).fresh("step-")
    stored_df = store(df, folder.path)
    folder.discard_at_exit()
    return stored_df
