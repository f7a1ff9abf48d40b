from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    create_documents_df(spark, EDGE_CASE_ROWS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.filter("doc_id = 0")
