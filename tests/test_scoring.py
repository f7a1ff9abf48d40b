"""Tests for each model type, the model catalog, and inference logging."""

from __future__ import annotations

import json
import math
import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Row
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.models.base import ModelVersion
from cardsieve.models.catalog import (
    ModelNotFound,
    load_model,
    load_previous_version,
    look_up,
)
from cardsieve.models.comparison import score_with_models
from cardsieve.models.forest import ForestModel
from cardsieve.models.linear import LinearModel
from cardsieve.models.naive_bayes import NaiveBayes
from cardsieve.models.supplied import PythonEstimatorModel, SparkMlModel
from cardsieve.plans.registration import save_model
from cardsieve.plans.scoring import (
    ScoringError,
    backfill_predictions,
    score_table,
    score_with_object_model,
)
from cardsieve.streaming.runner import Schedule
from cardsieve.streaming.scoring import stream_transaction_scores
from tests.support import (
    assert_same_rows,
    timestamp_at,
    configured,
    create_df,
    collect_sorted_tuples,
)

MODEL = ModelVersion("m", "1", LinearModel("logistic", -1.0, {"v1": 1.0}))


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "id bigint, transaction_hash string, v1 double, is_fraud int",
        [(1, "a", -1.5, 0), (2, None, 3.0, 1), (3, "c", 0.0, 0)],
    )


@pytest.fixture
def log(warehouse):
    return warehouse.table(schemas.INFERENCE_LOGS)


@pytest.fixture
def requests(warehouse):
    return warehouse.table(schemas.INFERENCE_REQUESTS)


def test_inference_log_is_append_only_and_optional(rows, log, requests):
    for log_table in (log, log, None):
        assert collect_sorted_tuples(
            score_table(rows, MODEL, log_table, requests, timestamp_at()), "prediction"
        ) == [(0,), (0,), (1,)]
    assert collect_sorted_tuples(log.read(), "transaction_id", "predicted_at") == [
        (transaction_id, timestamp_at()) for transaction_id in (1, 1, 2, 2, 3, 3)
    ]
    assert len(set(collect_sorted_tuples(log.read(), "id"))) == 6
    assert json.loads(
        collect_sorted_tuples(log.read(), "transaction_id", "features")[0][1]
    ) == {"v1": -1.5}
    assert collect_sorted_tuples(
        requests.read().filter("latency_seconds > 0"), "request_id", "n_rows", "failed"
    ) == [(request_id, 3, False) for request_id in (1, 2, 3)]


def test_missing_feature_raises_and_records_failed_request(rows, log, requests):
    with pytest.raises(ValueError, match="v1"):
        score_table(rows.drop("v1"), MODEL, log, requests)
    assert collect_sorted_tuples(requests.read(), "failed") == [(True,)]
    assert log.is_empty()


def test_backfill_adds_only_missing_predictions(rows, log):
    assert [
        collect_sorted_tuples(
            backfill_predictions(input_df, MODEL, log), "transaction_hash"
        )
        for input_df in (rows.filter("id = 1"), rows, rows)
    ] == [[("a",)], [("c",)], []]


@pytest.mark.parametrize(
    ("methods", "expected"),
    [
        (
            {
                "predict_proba": lambda x: np.tile([0.2, 0.8], (len(x), 1)),
                "decision_function": None,
            },
            (0.8, [0.2, 0.8]),
        ),
        ({"predict_proba": lambda x: np.ones((len(x), 1))}, (1.0, [1.0])),
        ({"decision_function": lambda x: x["v1"]}, (-1.5, None)),
        ({}, (1.0, None)),
    ],
)
def test_estimator_score_prefers_probability_then_margin_then_prediction(
    rows, methods, expected
):
    estimator = SimpleNamespace(
        predict=lambda x: [int(list(x.columns) == ["v1"])] * len(x), **methods
    )
    scored_df = PythonEstimatorModel(estimator, ["v1"]).predict(rows)
    assert collect_sorted_tuples(
        scored_df, "id", "transaction_hash", "prediction", "score", "probability"
    )[0] == (1, "a", 1, *expected)


def test_records_one_request_per_estimator_call(spark, log, requests):
    model = ModelVersion(
        "m",
        "1",
        PythonEstimatorModel(SimpleNamespace(predict=lambda x: x["v1"] > 0), ["v1"]),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        score_with_object_model(
            spark.range(25, numPartitions=1).selectExpr("id", "id AS v1"),
            model,
            requests,
            log,
        )
    assert collect_sorted_tuples(requests.read(), "n_rows", "failed") == [
        (5, False),
        (10, False),
        (10, False),
    ]
    assert log.read().filter("prediction = 1").count() == 24


def test_estimator_error_records_failed_request_and_logs_no_predictions(
    rows, log, requests
):
    model = ModelVersion(
        "m", "1", PythonEstimatorModel(SimpleNamespace(predict=lambda x: 1 / 0), ["v1"])
    )
    with pytest.raises(ScoringError, match="ZeroDivisionError"):
        score_with_object_model(rows, model, requests, log)
    assert set(collect_sorted_tuples(requests.read(), "failed")) == {(True,)}
    assert log.is_empty()


def test_pickled_estimator_loads_and_predicts(spark, rows, tmp_path):
    (tmp_path / "model.pkl").write_bytes(pickle.dumps(NaiveBayes.fit(rows, ["v1"])))
    model = PythonEstimatorModel.load(spark, str(tmp_path / "model.pkl"), ["v1"])
    assert collect_sorted_tuples(model.predict(rows), "id", "prediction") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.parametrize("estimator", [LogisticRegression, LinearSVC])
def test_spark_ml_pipelines_are_scored_by_probability_or_margin(rows, estimator):
    pipeline_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["v1"], outputCol="features"),
            estimator(labelCol="is_fraud", maxIter=5),
        ]
    ).fit(rows)
    scored_df = SparkMlModel(pipeline_model, ["v1"]).predict(rows)
    assert scored_df.columns == [*rows.columns, "prediction", "score", "probability"]
    assert [row.id for row in scored_df.orderBy("score").collect()] == [1, 3, 2]
    assert (scored_df.first().probability is None) == (estimator is LinearSVC)


def test_forest_handles_deep_and_single_leaf_trees(spark):
    def make_node(node_id, **fields):
        return Row(
            **{
                "tree": 0,
                "node": node_id,
                **dict.fromkeys(("feature", "threshold", "low", "high", "leaf")),
                **fields,
            }
        )

    depth = 3_000
    splits = [
        make_node(
            2 * level,
            feature="v1",
            threshold=float(level),
            low=2 * level + 1,
            high=2 * level + 2,
        )
        for level in range(depth)
    ]
    leaves = [
        make_node(2 * level + 1, leaf=level / depth) for level in range(depth)
    ] + [make_node(2 * depth, leaf=1.0)]
    features_df = create_df(
        spark, "id int, v1 double", enumerate([None, math.nan, 1_500.0, math.inf])
    )
    assert collect_sorted_tuples(
        ForestModel(leaves + splits).predict(features_df), "id", "score", "prediction"
    ) == [(0, 0, 0), (1, 0, 0), (2, 0.5, 0), (3, 1, 1)]
    assert set(
        collect_sorted_tuples(
            ForestModel([make_node(0, leaf=0.75)]).predict(features_df), "score"
        )
    ) == {(0.75,)}


def test_scoring_with_no_models_returns_no_rows(rows):
    assert score_with_models(rows, []).select("id", "score").isEmpty()


def test_model_versions_are_ordered_lexicographically_and_immutable(warehouse):
    registry = warehouse.table(schemas.MODEL_REGISTRY)
    artifacts = warehouse.table(schemas.MODEL_ARTIFACTS)
    margin_model = LinearModel("margin", 1 / 3, {"v2": -1e-17})
    save_model(
        MODEL.model,
        "m",
        registry,
        artifacts,
        version="v9",
        metadata={"trained": timestamp_at()},
    )
    save_model(margin_model, "m", registry, artifacts, version="v10")
    with pytest.raises(FileExistsError):
        save_model(margin_model, "m", registry, artifacts, version="v9")

    catalog = registry.read(), artifacts.read()
    latest = load_model(*catalog, "m")
    assert (latest.version, latest.model) == ("v9", MODEL.model)
    assert (
        load_previous_version(*catalog, latest).model
        == load_model(*catalog, "m", "v10").model
        == margin_model
    )
    assert look_up(catalog[0], "m").deployed is False
    for args in (("M",), ("m", "v1"), ("m", "v10", "logistic")):
        with pytest.raises(ModelNotFound):
            load_model(*catalog, *args)
    assert (
        save_model(margin_model, "m", registry, artifacts, now=timestamp_at())
        == look_up(registry.read(), "m").version
    )


@pytest.mark.parametrize("kind", ["object", "pipeline"])
def test_custom_model_loads_by_version_for_batch_streaming_and_backfill(
    spark, rows, log, warehouse, kind
):
    if kind == "object":
        custom_model = PythonEstimatorModel(
            SimpleNamespace(predict=lambda x: x["v1"] > 0), ["v1"]
        )
    else:
        stages = [
            VectorAssembler(inputCols=["v1"], outputCol="features"),
            LinearSVC(labelCol="is_fraud", maxIter=2),
        ]
        custom_model = SparkMlModel(Pipeline(stages=stages).fit(rows), ["v1"])
    registry = warehouse.table(schemas.MODEL_REGISTRY)
    artifacts = warehouse.table(schemas.MODEL_ARTIFACTS)
    version = save_model(custom_model, "mine", registry, artifacts)
    model = load_model(registry.read(), artifacts.read(), "mine", version)

    source_table = warehouse.table(schemas.TableSchema("arriving", dict(rows.dtypes)))
    source_table.append(rows.filter("id = 2"))
    score_table(rows.filter("id = 1"), model, log)
    stream_transaction_scores(
        source_table.stream(), model, log, Schedule(warehouse.checkpoint("scores"))
    )
    backfill_predictions(rows, model, log)
    logged_df = log.read().selectExpr("transaction_id AS id", "score", "prediction")
    assert_same_rows(logged_df, custom_model.predict(rows).select(logged_df.columns))
    with pytest.raises(ModelNotFound):
        load_model(
            registry.read().withColumn("model_path", F.lit(warehouse.path("lost"))),
            artifacts.read(),
            "mine",
        )
