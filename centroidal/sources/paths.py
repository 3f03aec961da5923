"""Paths on the cluster's shared file system, and the scratch space under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without the URI scheme or authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which limits its scan parallelism."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            self._files.getConf(), self._path
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory by writing and renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not create {self._child(new_name).toString()}")

    def archive(self, name: str) -> None:
        """Move a superseded file, if it exists, to the `_earlier/` subdirectory, which readers ignore."""
        if self.has(name):
            self._files.mkdirs(self._child("_earlier"))
            self.rename(name, f"_earlier/{uuid.uuid4().hex[:8]}-{name}")


class _ScratchFolder(SharedPath):
    """A uniquely named temporary directory under the shared root. Hadoop deletes it on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_root(spark)}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def fill(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        df.write.parquet(self._child("rows").toString(), partitionBy=list(partition_by))
        return self.scan(df)

    def scan(self, template: DataFrame, **options: bool) -> DataFrame:
        return (
            template.sparkSession.read.schema(template.schema)
            .options(**options)
            .parquet(self._child("rows").toString())
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="centroidal-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique output path under the shared root."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_root(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    Downstream steps then see the same rows on every scan, benefit from column pruning, and avoid
    recomputation after executor loss.
    """
    return _ScratchFolder(df.sparkSession).fill(df, partition_by)


class Scratch:
    """Context manager that writes intermediate tables like `materialize` and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, _ScratchFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        scratch_dir = _ScratchFolder(df.sparkSession)
        table = scratch_dir.fill(df, partition_by)
        self._folders[table] = scratch_dir
        return table

    def surviving(self, table: DataFrame) -> DataFrame:
        """Re-read a scratch table ignoring missing files, for callers that can recover from the lost rows."""
        return (
            self._folders[table].scan(table, ignoreMissingFiles=True)
            if table in self._folders
            else table
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early, once they will not be read again. Tables not written by this instance are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()
