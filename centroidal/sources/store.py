"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new subdirectory, `commit=<number>-<full|part>-<id>`, which becomes visible once its
marker file exists. A table consists of its latest `full` commit and the `part` commits after it. Overwriting
or truncating a table therefore deletes no files and does not affect concurrent readers. Each table supports
one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from centroidal.session import create_local_dataframe
from centroidal.sources.paths import SharedPath, output_folder

_COMMIT_MARKER = "_COMMITTED"


class Commit(NamedTuple):
    number: int
    is_full: bool
    name: str


class Table:
    """A Parquet table updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._folder = SharedPath(spark, self.path)

    def _attempts(self) -> list[Commit]:
        """List all commits, including incomplete ones, newest first."""
        names = (name for name in self._folder.names() if name.startswith("commit="))
        parts = ((name, *name.removeprefix("commit=").split("-")) for name in names)
        return sorted(
            (
                Commit(int(number), kind == "full", name)
                for name, number, kind, _ in parts
            ),
            reverse=True,
        )

    def _is_complete(self, commit: Commit) -> bool:
        return self._folder.has(f"{commit.name}/{_COMMIT_MARKER}")

    def commits(self, before: int | None = None) -> list[Commit]:
        """List the active commits, oldest first, optionally as of just before commit number `before`."""
        active_commits = []
        for commit in self._attempts():
            if (before is None or commit.number < before) and self._is_complete(commit):
                active_commits.append(commit)
                if commit.is_full:
                    break
        return active_commits[::-1]

    def last_commit(self) -> Commit | None:
        """Return the latest complete commit without checking older ones, or None if the table was never written."""
        return next(filter(self._is_complete, self._attempts()), None)

    def folders(self) -> list[str]:
        """List the directories containing the table's current files, oldest first."""
        return [f"{self.path}/{commit.name}" for commit in self.commits()]

    def superseded_folders(self) -> list[str]:
        """List the directories older than the active commits, which a retention job may delete."""
        oldest_active = min((commit.number for commit in self.commits()), default=0)
        return [
            f"{self.path}/{commit.name}"
            for commit in self._attempts()
            if commit.number < oldest_active
        ]

    def has_commit(self, number: int) -> bool:
        return any(
            self._is_complete(commit)
            for commit in self._attempts()
            if commit.number == number
        )

    @contextmanager
    def commit(
        self, schema: StructType, *, replace: bool, number: int | None = None
    ) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block exits without an error."""
        if number is None:
            number = max((commit.number for commit in self._attempts()), default=-1) + 1
        commit_dir = f"{self.path}/commit={number:010d}-{'full' if replace else 'part'}-{uuid.uuid4().hex[:8]}"
        yield commit_dir
        SharedPath(self.spark, commit_dir).publish(
            _COMMIT_MARKER, schema.json().encode()
        )

    def write(
        self,
        df: DataFrame,
        *,
        replace: bool,
        partition_by: Sequence[str] = (),
        number: int | None = None,
    ) -> DataFrame:
        """Commit `df` as an overwrite or an append, and return the written rows read back from storage."""
        with self.commit(df.schema, replace=replace, number=number) as commit_dir:
            df.write.parquet(commit_dir, partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(commit_dir).select(*df.columns)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return self.write(df, replace=True, partition_by=partition_by)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return self.write(df, replace=False, partition_by=partition_by)

    def write_small(
        self, arrow_table: pa.Table, *, replace: bool, number: int | None = None
    ) -> None:
        """Commit a small Arrow table, such as a model, as a single file without running a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(arrow_table, buffer)
        with self.commit(
            from_arrow_schema(arrow_table.schema), replace=replace, number=number
        ) as commit_dir:
            SharedPath(self.spark, commit_dir).publish(
                "part-00000.parquet", buffer.getvalue().to_pybytes()
            )

    def schema_of(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read(f"{commit.name}/{_COMMIT_MARKER}"))
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding a `commit` column that sorts in write order."""
        schema = self.schema_of(commits[-1]).add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{commit.name}" for commit in commits)
        ).select(*schema.names)

    def read(
        self, schema: StructType | str | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table. If it has no commits, return an empty DataFrame when `schema` is given, otherwise raise."""
        commits = self.commits(before)
        if commits:
            return self.read_commits(commits).drop("commit")
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return create_local_dataframe(self.spark, [], schema)


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return the named table in a job's output directory."""
    return Table(spark, f"{output_folder(spark, output_dir)}/{name}")


def with_disposition(df: DataFrame) -> DataFrame:
    """Add a `disposition` column: `accepted` where `reason` is null, otherwise `quarantined`."""
    return df.withColumn(
        "disposition", when(col("reason").isNull(), "accepted").otherwise("quarantined")
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.where(col("disposition") == "accepted").drop("disposition", "reason")


def filter_quarantined(df: DataFrame) -> DataFrame:
    return df.where(col("disposition") == "quarantined").drop("disposition")


def write_with_quarantine(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table, writing accepted and quarantined rows to separate partitions.

    Both are written in a single scan and commit, so every row ends up in exactly one partition.
    """
    return table.replace(with_disposition(df), partition_by=["disposition"])
