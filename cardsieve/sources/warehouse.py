"""A directory of related tables and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsieve.runtime.folders import Folder
from cardsieve.runtime.scratch import create_scratch_folder
from cardsieve.schemas import TableSchema
from cardsieve.sources.tables import BaseSnapshot, Table, stream_files


def load(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read a table from a data directory that either contains `<name>.parquet` or is itself a warehouse."""
    return Warehouse(spark, data_dir, base_dir=data_dir).read(schema)


class Warehouse:
    """A collection of tables stored by name under `root`.

    Args:
        base_dir: A read-only data directory that provides each table's initial rows.
        locations: Path overrides, by table name, for tables stored outside `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_dir: str | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.base_dir = None if base_dir is None else Folder(spark, base_dir)
        self.locations = dict(locations or {})

    @classmethod
    def temporary(cls, spark: SparkSession, base_dir: str | None = None) -> Warehouse:
        """Create a warehouse in shared scratch storage that is retained until the application exits."""
        return cls(spark, create_scratch_folder(spark).path, base_dir)

    def path(self, name: str) -> str:
        return self.locations.get(name, self.root.child(name))

    def table(self, schema: TableSchema) -> Table:
        """Return a writable handle to the table, which need not exist yet."""
        return Table(self.spark, self.path(schema.name), schema, self._base(schema))

    def read(self, schema: TableSchema) -> DataFrame:
        """Read a job's input table. A missing table raises `FileNotFoundError` rather than reading as empty."""
        table = self.table(schema)
        if table.base is None and not table.folder.exists():
            raise FileNotFoundError(f"no table at {table.folder.path}")
        return table.read()

    def read_for_features(self, schema: TableSchema) -> DataFrame:
        """Like `read`, but drop `user_id` if the source lacks it, so that features use one global history."""
        df = self.read(schema)
        return df if "user_id" in self.as_stored(schema).columns else df.drop("user_id")

    def as_stored(self, schema: TableSchema) -> DataFrame:
        """Read the plain Parquet base with its inferred schema, falling back to the table if there is none."""
        path = self._plain_base(schema)
        return self.spark.read.parquet(path) if path else self.read(schema)

    def stream(
        self, schema: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table's plain Parquet base together with all existing and future appends."""
        appends = self.table(schema).stream(files_per_batch)
        path = self._plain_base(schema)
        if path is None:
            return appends
        return stream_files(self.spark, _as_glob(path), schema, files_per_batch).union(
            appends
        )

    def checkpoint(self, stream_name: str) -> str:
        return self.root.child(f"checkpoints/{stream_name}")

    def _plain_base(self, schema: TableSchema) -> str | None:
        name = f"{schema.name}.parquet"
        return (
            self.base_dir.child(name)
            if self.base_dir and self.base_dir.has(name)
            else None
        )

    def _base(self, schema: TableSchema) -> BaseSnapshot | None:
        if path := self._plain_base(schema):
            return BaseSnapshot(
                self.spark.read.schema(schema.ddl)
                .parquet(path)
                .selectExpr(*schema.columns),
                _as_glob(path),
            )
        if (
            self.base_dir
            and self.base_dir.path != self.root.path
            and self.base_dir.has(schema.name)
        ):
            base_table = Table(self.spark, self.base_dir.child(schema.name), schema)
            return BaseSnapshot(base_table.read(), base_table.files)
        return None


def _as_glob(path: str) -> str:
    """Convert a path to a glob, since a file stream accepts a directory or a glob but not a single file."""
    return f"{path[:-1]}[{path[-1]}]"
