"""Scratch storage that survives executor loss, for intermediate results that are read more than once."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsieve.runtime.folders import Folder, TempFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where every task runs in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty directory under the checkpoint root. It is deleted when the application exits."""
    folder = _create_temp_folder(spark)
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate the lineage. The result is kept until the application exits.

    The data is written as Parquet rather than checkpointed, so later reads benefit from column pruning
    and counts come from the file footers.
    """
    return _copy_into(create_scratch_folder(rows.sparkSession), rows, compression)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit so that long-running streams do not accumulate files."""
    folder = _create_temp_folder(rows.sparkSession)
    try:
        yield _copy_into(folder, rows)
    finally:
        folder.remove()


def _create_temp_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(Folder(spark, get_checkpoint_root(spark)), "cardsieve")


def _copy_into(
    folder: Folder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    path = folder.child("rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
