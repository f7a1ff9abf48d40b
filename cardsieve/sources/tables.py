"""Parquet tables with atomic writes that are safe to retry after a failure.

A table is a folder with one `load=...` subfolder per commit. Spark writes each commit to a hidden staging folder
that is then renamed into place, so commits are atomic and stored files are immutable. A commit may have a label;
writing the same label again is a no-op, which makes micro-batch replays idempotent.

A table supports one writer at a time and requires a file system with atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.joins import filter_new_rows
from cardsieve.runtime import tuning
from cardsieve.runtime.folders import Folder, TempFolder
from cardsieve.schemas import TableSchema

_APPEND = "append"
_UPSERT = "upsert"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"load=(\d+)-({_APPEND}|{_UPSERT}|{_MERGED}|{_SNAPSHOT})-([\w-]+)"
)

# Upserts since the last snapshot are merged on read, so after this many they are compacted into one commit. The
# full table is rewritten only once the ratio of upserted rows to its other rows reaches the threshold.
_UPSERTS_PER_FOLD = 32
_SNAPSHOT_THRESHOLD_RATIO = 0.25

# Unlike Spark's default encoding, this one has the statistics needed for data skipping on timestamps.
_PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class ConstraintError(ValueError):
    """Raised when a write is rejected because some rows violate the table's constraints."""


class BaseSnapshot(NamedTuple):
    """A table's initial rows, conforming to its schema, and a glob for their data files."""

    rows: DataFrame
    files: str


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"load={self.number:010d}-{self.kind}-{self.label}"


class WriteResult:
    """The rows added to a table by a single write."""

    def __init__(
        self, table: Table, commits: Sequence[_Commit], count: int | None = None
    ) -> None:
        self._table = table
        self._loads = commits
        self._count = count

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        return self._table._scan(self._loads).drop("load")

    @cached_property
    def count(self) -> int:
        return self.rows.count() if self._count is None else self._count


class Table:
    """A Parquet table at `path`, which starts empty or with the rows of `base`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSchema,
        base: BaseSnapshot | None = None,
        *,
        regroups: bool = True,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.base = base
        self.regroups = regroups
        self.folder = Folder(spark, path)
        # Per-column cache for `next_id`: the last commit scanned and the high-water mark as of that commit.
        self._greatest_seen: dict[str, tuple[int, int]] = {}

    def is_empty(self) -> bool:
        """Return whether the table has no base snapshot and no commits."""
        return self.base is None and not self._loads()

    def without_base(self) -> Table:
        """Return the same table without its base snapshot."""
        return Table(self.spark, self.folder.path, self.layout)

    def without_regrouping(self) -> Table:
        """Return the same table with no shuffle on write, for input already clustered by the partition columns."""
        return Table(
            self.spark, self.folder.path, self.layout, self.base, regroups=False
        )

    def read(
        self, before: str | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current table, or its state before the commit labelled `before`. Later writes are not visible.

        `where` is a predicate on the key. Unlike a downstream filter, it also lets the upsert merge skip files.
        """
        return self._rows(*self._live(before), where)

    def read_chosen(
        self, filter_rows: Callable[[DataFrame], DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        """Read `columns` for the rows selected by `filter_rows`.

        Unlike with a downstream join, only the selected rows are shuffled and merged. The table must have one row
        per key. `filter_rows` may add columns but not drop any, and must keep either all versions of a row or none.
        """
        settled, upserts = self._live()
        if len(upserts) < 2:
            return filter_rows(self._rows(settled, upserts)).select(*columns)
        versions_df = self._scan(upserts)
        if settled or self.base:
            versions_df = versions_df.unionByName(
                self._rows(settled, []), allowMissingColumns=True
            )
        return first_per_key(
            filter_rows(versions_df), self.layout.key, [F.desc_nulls_last("load")]
        ).select(*columns)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and future appends. Rows rewritten by a snapshot are not redelivered."""
        return stream_files(
            self.spark,
            self.folder.child(f"load=*-{_APPEND}-*"),
            self.layout,
            files_per_batch,
        )

    def stream_everything(self) -> DataFrame:
        """Stream every row the table has ever held, at least once. All historical rows arrive in the first batch."""
        stream_df = stream_files(self.spark, self.files, self.layout)
        return (
            stream_df.union(stream_files(self.spark, self.base.files, self.layout))
            if self.base
            else stream_df
        )

    @property
    def files(self) -> str:
        """A glob matching all commit folders."""
        return self.folder.child("load=*")

    def next_id(self, column: str = "id") -> int:
        """Return an id greater than every stored id. Later calls on this instance scan only new commits."""
        commits = self._loads()
        if column in self._greatest_seen:
            last_scanned, max_id = self._greatest_seen[column]
            if new_commits := [
                commit for commit in commits if commit.number > last_scanned
            ]:
                max_id = _get_high_water_mark(self._scan(new_commits), column, max_id)
        else:
            # The latest commit usually holds the maximum id, so filtering on it lets the scan skip other commits.
            lower_bound = (
                _get_high_water_mark(self._scan(commits[-1:]), column, 0)
                if commits
                else 0
            )
            max_id = (
                0
                if self.is_empty()
                else _get_high_water_mark(self.read(), column, lower_bound)
            )
        self._greatest_seen[column] = commits[-1].number if commits else 0, max_id
        return max_id + 1

    def append(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Append rows, matching columns by name. Extra columns are ignored and missing ones are set to null."""
        return self._write(df, _APPEND, label)

    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> WriteResult:
        """Append the rows whose `keys` are not yet in the table. `df` must be unique on `keys`."""
        return self.append(
            df if self.is_empty() else filter_new_rows(df, self.read(), keys), label
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Insert rows, replacing any existing row with the same key. `df` must have one row per key."""
        if not self.layout.key:
            raise ValueError(f"{self.layout.name} has no key to upsert by")
        result = self._write(df, _UPSERT, label)
        settled, upserts = self._live()
        if len(upserts) >= _UPSERTS_PER_FOLD:
            if (
                self._scan(upserts).count()
                >= _SNAPSHOT_THRESHOLD_RATIO * self._rows(settled, []).count()
            ):
                self.compact()
            else:
                self._write(self._latest(upserts), _MERGED, None)
        return result

    def replace(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Overwrite the table with `df`. Earlier commits are retained for active readers but ignored by new reads."""
        return self._write(df, _SNAPSHOT, label)

    def compact(self) -> WriteResult:
        """Rewrite the table as one snapshot of well-sized files."""
        return self.replace(self.read().hint("rebalance"))

    def _loads(self) -> list[_Commit]:
        commits = []
        for name in self.folder.names():
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(name):
                commits.append(_Commit(int(match[1]), match[2], match[3]))
            elif not name.startswith(("_", ".")):
                raise ValueError(
                    f"{self.folder.child(name)} is no load; give existing data as the table's base"
                )
        return commits

    def _live(self, before: str | None = None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the active commits as two lists: snapshot and append commits, then upsert and merged commits."""
        active = _commits_from_last(
            _SNAPSHOT,
            list(takewhile(lambda commit: commit.label != before, self._loads())),
        )
        upserts = _commits_from_last(
            _MERGED, [commit for commit in active if commit.kind in (_UPSERT, _MERGED)]
        )
        return [
            commit for commit in active if commit.kind in (_APPEND, _SNAPSHOT)
        ], upserts

    def _rows(
        self,
        settled: Sequence[_Commit],
        upserts: Sequence[_Commit],
        where: Column | str = "true",
    ) -> DataFrame:
        if self.base and not any(commit.kind == _SNAPSHOT for commit in settled):
            stored_df = (
                self.base.rows.unionByName(self._scan(settled).drop("load"))
                if settled
                else self.base.rows
            )
        else:
            stored_df = self._scan(settled).drop("load")
        if not upserts:
            return stored_df.filter(where)
        join_condition = F.expr(
            " AND ".join(
                f"stored.{name} <=> changed.{name}" for name in self.layout.key
            )
        )
        changed_df = self._scan(upserts).filter(where).alias("changed")
        unchanged_df = (
            stored_df.filter(where)
            .alias("stored")
            .join(changed_df, join_condition, "left_anti")
        )
        return self._latest(upserts, where).unionByName(unchanged_df)

    def _latest(
        self, upserts: Sequence[_Commit], where: Column | str = "true"
    ) -> DataFrame:
        df = self._scan(upserts).filter(where)
        return (
            first_per_key(df, self.layout.key, [F.desc("load")])
            if len(upserts) > 1
            else df
        ).drop("load")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the given commits, with a trailing `load` column that sorts in commit order."""
        if not commits:
            return (
                conform_to_schema(self.spark.range(0).select(), self.layout)
                .withColumn("load", F.lit(""))
                .filter("false")
            )
        reader = self.spark.read.schema(self.layout.ddl).option(
            "basePath", self.folder.path
        )
        stored_df = reader.parquet(
            *(self.folder.child(commit.folder) for commit in commits)
        )
        return stored_df.selectExpr(*self.layout.columns, "load")

    def _write(self, df: DataFrame, kind: str, label: str | None) -> WriteResult:
        commits = self._loads()
        if already_committed := [commit for commit in commits if commit.label == label]:
            return WriteResult(self, already_committed)
        commit = _Commit(
            commits[-1].number + 1 if commits else 1, kind, label or uuid.uuid4().hex
        )
        if not _COMMIT_FOLDER_PATTERN.fullmatch(commit.folder):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', unlike {label!r}"
            )

        staging = TempFolder(self.folder, "_staging")
        try:
            count = self._write_checked(df, staging.child("rows"))
            if count == 0 and kind != _SNAPSHOT:
                return WriteResult(self, [], 0)
            staging.publish("rows", self.folder.child(commit.folder))
        finally:
            staging.remove()
        return WriteResult(self, [commit], count)

    def _write_checked(self, df: DataFrame, path: str) -> int:
        """Write rows with the table's schema, validating its constraints in the same pass."""
        schema = self.layout
        typed_df = conform_to_schema(df, schema)
        if schema.partition_by and self.regroups:
            # Unlike a repartition, a rebalance also splits skewed partitions.
            typed_df = typed_df.hint("rebalance", *schema.partition_by)
        violations = [f"{name} IS NULL" for name in schema.required] + [
            f"NOT ({check})" for check in schema.checks
        ]
        observation = Observation()
        invalid_count = F.expr(f"count_if({' OR '.join(violations) or 'false'})")
        observed_df = typed_df.observe(
            observation, F.count("*").alias("rows"), invalid_count.alias("broken")
        )
        with tuning.preferred(df.sparkSession, _PARQUET_TIMESTAMP_CONF):
            observed_df.write.partitionBy(*schema.partition_by).parquet(path)
        if observation.get["broken"]:
            raise ConstraintError(
                f"{observation.get['broken']} rows break the constraints of {schema.name}"
            )
        return observation.get["rows"]


def conform_to_schema(df: DataFrame, layout: TableSchema) -> DataFrame:
    """Select and cast columns to match the schema exactly. Missing columns are set to null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in layout.columns.items()
        )
    )


def stream_files(
    spark: SparkSession,
    path: str,
    layout: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder or glob, oldest first."""
    reader = spark.readStream.schema(layout.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _commits_from_last(kind: str, commits: list[_Commit]) -> list[_Commit]:
    """Return the last commit of the given `kind` and all later commits, or all commits if none matches."""
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind == kind),
            default=0,
        ) :
    ]


def _get_high_water_mark(df: DataFrame, column: str, lower_bound: int) -> int:
    return (
        df.filter(F.col(column) > lower_bound).agg(F.max(column)).first()[0]
        or lower_bound
    )
