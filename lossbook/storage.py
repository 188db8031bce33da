"""Shared storage utilities: Hadoop file system paths and scratch tables that truncate lineage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Most stored bytes are IDs and hexadecimal keys, which Snappy compresses poorly.
COMPRESSION = "zstd"


class SharedPath:
    """A file or directory on the cluster's file system, for listings and small marker files."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        parent, separator, name = self.uri.rpartition("/")
        temp_file = SharedPath(
            self.spark, f"{parent}{separator}.{name}.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise FileExistsError(self.uri)

    def publish_as(self, target: "SharedPath") -> None:
        """Rename this fully written file to ``target`` on the same file system, overwriting it."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileUtil.rename(self._files, self._path, target._path, options)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory that is deleted when the session ends.

    It is created under ``spark.checkpoint.dir`` or, if ``within`` is given, as a subdirectory of
    that path that is hidden from readers.
    """

    def __init__(self, spark: SparkSession, within: SharedPath | None = None) -> None:
        prefix = (
            f"{within.uri}/.draft"
            if within
            else f"{_get_checkpoint_root(spark)}/lossbook"
        )
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now instead of at the end of the session."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the directory as Parquet and return a DataFrame that reads it back."""
        path = f"{self.uri}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows`` from its source files, without running a job."""
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage so that the result survives executor loss.

    The checkpoint is Parquet, so downstream plans get column pruning and size statistics.
    """
    return ScratchFolder(rows.sparkSession).hold(rows)


@contextmanager
def scratch_space(
    spark: SparkSession, within: SharedPath | None = None
) -> Iterator[ScratchFolder]:
    """Yield a scratch directory for temporary tables and delete it after the ``with`` block."""
    scratch_dir = ScratchFolder(spark, within)
    try:
        yield scratch_dir
    finally:
        scratch_dir.discard()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossbook-"))
    return sc.getCheckpointDir()
