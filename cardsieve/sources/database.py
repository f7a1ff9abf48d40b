"""Read and write relational database tables in parallel over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    all_failed_rules,
    as_column,
    quoted,
    string_array_literal,
)
from cardsieve.operators.joins import filter_new_rows
from cardsieve.runtime.scratch import materialize, is_local_mode

logger = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.cardsieve.jdbc.url"

_NON_FINITE_COLUMN = "non_finite_values"
_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database whose driver is on Spark's classpath.

    Attributes:
        properties: Connection properties, such as `user` and `password`.
        connections: Number of concurrent read or write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured on the session, falling back to in-memory Derby in local mode."""
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_URL_KEY} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:cardsieve;create=true", connections=4)

    def has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def drop(self, table: str) -> None:
        self._execute(f"DROP TABLE {table}")

    def read(self, table: str, partition_col: str) -> DataFrame:
        """Read a full table, range-partitioned on a numeric or temporal `partition_col`. Nulls are included."""
        column = self._identifier(self._columns(table)[partition_col.lower()])
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) bounds"
        lower, upper = (
            self._reader(bounds_query)
            .load()
            .selectExpr("string(lowest)", "string(highest)")
            .first()
        )
        reader = self._reader(table)
        if lower is not None:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return _decode_non_finite(reader.load())

    def write(
        self,
        df: DataFrame,
        table: str,
        key: str,
        mode: str = "append",
        partition_col: str | None = None,
    ) -> int:
        """Insert rows whose unique `key` is not yet in the table and return the row count. Empty input is a no-op.

        `mode` is the Spark save mode for an existing table; appending never alters its schema. A new table gets
        a unique constraint on `key`, so a task retried after committing fails instead of inserting duplicates,
        and the write resumes with the missing rows. Null keys never conflict, so those rows are always written.
        `partition_col` is passed to `read` and defaults to `key`.
        """
        table_exists = self.has_table(table)
        if df.isEmpty() or (table_exists and mode == "ignore"):
            return 0
        is_new_table = not table_exists or mode == "overwrite"
        if self._is_derby and (
            is_new_table or _NON_FINITE_COLUMN in self._columns(table)
        ):
            df = _encode_non_finite(df)
        self._prepare(df, table, key, mode)
        if is_new_table:
            self._execute(f"ALTER TABLE {table} ADD UNIQUE ({self._identifier(key)})")
        keyed_df, null_key_df = (
            df.filter(F.col(key).isNull() == is_null) for is_null in (False, True)
        )

        def find_missing_rows() -> DataFrame:
            # Materialize the keys first so that only Spark compares them, exactly and regardless of database type.
            return materialize(
                filter_new_rows(
                    keyed_df,
                    materialize(self.read(table, partition_col or key).select(key)),
                    [key],
                )
            )

        pending_df = keyed_df if is_new_table else find_missing_rows()
        keyed_count = pending_df.count()
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            try:
                # Key ranges are balanced, unlike hourly partitions, and keep writers on different index pages.
                self._save(
                    pending_df.repartitionByRange(
                        self.connections, key
                    ).sortWithinPartitions(key),
                    table,
                    "append",
                )
                break
            except Py4JJavaError:
                if not attempts_left:
                    raise
                logger.warning(
                    "writing to %s was interrupted; resuming with the rows still missing",
                    table,
                )
                pending_df = find_missing_rows()
        if null_key_count := null_key_df.count():
            self._save(null_key_df.coalesce(self.connections), table, "append")
        return keyed_count + null_key_count

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their exact names in the database."""
        return {name.lower(): name for name in self._reader(table).load().columns}

    def _options(self, table: str) -> dict[str, str]:
        batch_options = {"batchsize": _JDBC_BATCH_SIZE, "fetchsize": _JDBC_BATCH_SIZE}
        return {**batch_options, **self.properties, "url": self.url, "dbtable": table}

    def _reader(self, table: str):
        return self.spark.read.format("jdbc").options(**self._options(table))

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        for subset_df in _split_by_null_string_columns(df) if self._is_derby else [df]:
            subset_df.write.format("jdbc").options(**self._options(table)).mode(
                mode
            ).save()

    def _prepare(self, df: DataFrame, table: str, key: str, mode: str) -> None:
        """Apply the save mode without writing rows. A string key is created as VARCHAR so it can be indexed."""
        type_options = (
            {"createTableColumnTypes": f"{quoted(key)} VARCHAR(255)"}
            if (key, "string") in df.dtypes
            else {}
        )
        df.limit(0).write.format("jdbc").options(
            **self._options(table), **type_options
        ).mode(mode).save()

    def _identifier(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().execute(statement)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _split_by_null_string_columns(df: DataFrame) -> list[DataFrame]:
    """Split rows by which string columns are null, and drop those columns from each subset.

    Spark sends a null string to Derby as a CLOB, which a VARCHAR column rejects.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    null_cols = all_failed_rules(
        {name: as_column(name).isNull() for name in string_cols}
    ).cast("array<string>")
    null_patterns = df.select(null_cols).distinct().collect()
    return [
        df.filter(null_cols == string_array_literal(names)).drop(*names)
        for (names,) in null_patterns
    ]


def _get_double_columns(df: DataFrame) -> dict[str, str]:
    return {name: quoted(name) for name, dtype in df.dtypes if dtype == "double"}


def _encode_non_finite(df: DataFrame) -> DataFrame:
    """Move NaN and infinities, which Derby cannot store, into a JSON column that is otherwise null."""
    double_cols = _get_double_columns(df)
    if not double_cols:
        return df
    non_finite_sql = ", ".join(
        f"if(abs({sql}) < double('inf'), NULL, {sql}) AS {sql}"
        for sql in double_cols.values()
    )
    finite_cols = {
        name: F.expr(f"if(abs({sql}) < double('inf'), {sql}, NULL)")
        for name, sql in double_cols.items()
    }
    return df.withColumns(
        {
            **finite_cols,
            _NON_FINITE_COLUMN: F.expr(
                f"nullif(to_json(struct({non_finite_sql})), '{{}}')"
            ),
        }
    )


def _decode_non_finite(df: DataFrame) -> DataFrame:
    if _NON_FINITE_COLUMN not in df.columns:
        return df
    double_cols = _get_double_columns(df)
    parsed_df = df.withColumn(
        _NON_FINITE_COLUMN,
        F.from_json(
            _NON_FINITE_COLUMN,
            ", ".join(f"{sql} double" for sql in double_cols.values()),
        ),
    )
    restored_cols = {
        name: F.expr(f"coalesce({sql}, {_NON_FINITE_COLUMN}.{sql})")
        for name, sql in double_cols.items()
    }
    return parsed_df.withColumns(restored_cols).drop(_NON_FINITE_COLUMN)
