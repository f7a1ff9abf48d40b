"""Adapters for user-supplied models: Python estimators and Spark ML models.

Each model is stored on shared storage at its registry row's `model_path`. The row's JSON metadata specifies its
`format` and `inputs`, which is all that a job needs to load it.
"""

from __future__ import annotations

import json
import pickle
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.columns import as_column
from cardsieve.models.base import outputs
from cardsieve.runtime.folders import Folder

_CALL_METRIC_FIELDS = ("started", "n_rows", "latency_seconds", "error")
_PREDICTION_SCHEMA = (
    "prediction double, probability array<double>, margin double, "
    "started double, n_rows bigint, latency_seconds double, error string, opens_call boolean"
)


@dataclass(frozen=True)
class PythonEstimatorModel:
    """Adapter for any picklable object with `predict` and, optionally, `predict_proba` or `decision_function`.

    The estimator is called on the executors with a pandas DataFrame of the `inputs`, once per Arrow batch.
    No other column leaves the JVM.
    """

    FORMAT: ClassVar[str] = "python_object"

    estimator: Any
    inputs: Sequence[str]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, inputs: Sequence[str]
    ) -> PythonEstimatorModel:
        """Load a pickled estimator. Unpickling runs code, so the file must come from a trusted source."""
        content = spark.read.format("binaryFile").load(path).first()["content"]
        return cls(pickle.loads(content), inputs)

    def save(self, folder: Folder) -> str:
        """Pickle the estimator into `folder` and return the path to pass to `load`."""
        folder.write("model.pickle", cloudpickle.dumps(self.estimator))
        return folder.child("model.pickle")

    def predict(self, df: DataFrame) -> DataFrame:
        return self._apply(df, keep_errors=False).drop("_answer")

    def predict_timed(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but also add a `call` struct of inference metrics to the first row of each batch.

        If the estimator raises, the outputs are null and the `error` is captured, so failed calls can be logged too.
        """
        call_metrics = F.when(
            F.col("_answer.opens_call"),
            F.struct(*(f"_answer.{name}" for name in _CALL_METRIC_FIELDS)),
        )
        return (
            self._apply(df, keep_errors=True)
            .withColumn("call", call_metrics)
            .drop("_answer")
        )

    def _apply(self, df: DataFrame, *, keep_errors: bool) -> DataFrame:
        estimator = self.estimator

        @F.pandas_udf(_PREDICTION_SCHEMA)
        def predict_udf(features: pd.DataFrame) -> pd.DataFrame:
            return _predict_with_timing(estimator, features, keep_errors)

        scored_df = df.withColumn(
            "_answer",
            predict_udf.asNondeterministic()(F.struct(*map(as_column, self.inputs))),
        )
        raw_outputs = {
            name: F.col(f"_answer.{name}") for name in _get_output_methods(estimator)
        }
        return scored_df.withColumns(outputs(**raw_outputs))


@dataclass(frozen=True)
class SparkMlModel:
    """Adapter for a fitted Spark ML pipeline that reads the `inputs` and writes the standard output columns."""

    FORMAT: ClassVar[str] = "spark_ml"

    transformer: Transformer
    inputs: Sequence[str]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, inputs: Sequence[str]
    ) -> SparkMlModel:
        return cls(PipelineModel.load(path), inputs)

    def save(self, folder: Folder) -> str:
        """Save all pipeline stages into `folder` and return the path to pass to `load`."""
        is_pipeline = isinstance(self.transformer, PipelineModel)
        (self.transformer if is_pipeline else PipelineModel([self.transformer])).save(
            folder.child("pipeline")
        )
        return folder.child("pipeline")

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.transformer.transform(
            df.select(*map(as_column, self.inputs), F.struct("*").alias("_row"))
        )
        raw_outputs = {"prediction": F.col("prediction")}
        if "probability" in scored_df.columns:
            raw_outputs["probability"] = vector_to_array(F.col("probability"))
        elif "rawPrediction" in scored_df.columns:
            raw_outputs["margin"] = F.element_at(
                vector_to_array(F.col("rawPrediction")), -1
            )
        output_cols = outputs(**raw_outputs)
        return scored_df.withColumns(output_cols).select("_row.*", *output_cols)


def load_supplied_model(
    spark: SparkSession, path: str, metadata: str | None
) -> PythonEstimatorModel | SparkMlModel | None:
    """Load the model at `path`. Return None if `metadata` describes no user-supplied model or the path is missing."""
    try:
        parsed_metadata = json.loads(metadata or "null")
    except ValueError:
        return None
    adapters = {
        adapter.FORMAT: adapter for adapter in (PythonEstimatorModel, SparkMlModel)
    }
    match parsed_metadata:
        case {"format": str(name), "inputs": list(inputs)} if (
            name in adapters and Folder(spark, path).exists()
        ):
            return adapters[name].load(spark, path, inputs)
    return None


def _get_output_methods(estimator: Any) -> dict[str, str]:
    """Map each output name to the estimator method that produces it."""
    if hasattr(estimator, "predict_proba"):
        return {"prediction": "predict", "probability": "predict_proba"}
    if hasattr(estimator, "decision_function"):
        return {"prediction": "predict", "margin": "decision_function"}
    return {"prediction": "predict"}


def _predict_with_timing(
    estimator: Any, features: pd.DataFrame, keep_errors: bool
) -> pd.DataFrame:
    batch_size = len(features)
    batch_outputs = dict.fromkeys(("prediction", "probability", "margin", "error"))
    started_at = time.time()
    timer_start = time.perf_counter()
    try:
        results = {
            name: np.asarray(getattr(estimator, method)(features), dtype=float).reshape(
                batch_size, -1
            )
            for name, method in _get_output_methods(estimator).items()
        }
    except Exception as error:
        if not keep_errors:
            raise
        batch_outputs["error"], results = repr(error), {}
    latency = time.perf_counter() - timer_start
    batch_outputs.update(
        {
            name: list(matrix) if name == "probability" else matrix[:, -1]
            for name, matrix in results.items()
        }
    )
    call_metrics = {
        "started": started_at,
        "n_rows": batch_size,
        "latency_seconds": latency,
        "opens_call": np.arange(batch_size) == 0,
    }
    return pd.DataFrame({**batch_outputs, **call_metrics})
