"""Tests that validate fitted models against NumPy reference implementations and holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.models import isotonic
from cardsieve.models.anomaly import NormalProfile
from cardsieve.models.catalog import look_up
from cardsieve.models.linear import LinearModel
from cardsieve.models.logistic import NotTrainable, fit_logistic, score_walk_forward
from cardsieve.models.segments import KMeansSegments
from cardsieve.plans.registration import save_model
from cardsieve.plans.training import review_model
from cardsieve.queries import evaluation, learning, scoring
from cardsieve.queries.periods import BASELINE_END
from cardsieve.schemas import PCA_FIELDS, MODEL_INPUTS
from cardsieve.sources.warehouse import load
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
)


def transactions(data_dir):
    return (
        pd.read_parquet(data_dir / "processed_transactions.parquet")
        .set_index("id")
        .sort_index()
    )


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("id").sort_index()


def filled(pdf, columns=MODEL_INPUTS):
    return np.nan_to_num(
        pdf[list(columns)].to_numpy(dtype=float), nan=0.0, posinf=0.0, neginf=0.0
    )


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def best_single_column_auc(train_pdf, holdout_pdf):
    train_features, holdout_features = (
        np.hstack([filled(pdf), -filled(pdf)]) for pdf in (train_pdf, holdout_pdf)
    )
    return auc(
        holdout_features[
            :,
            np.argmax([auc(column, train_pdf.is_fraud) for column in train_features.T]),
        ],
        holdout_pdf.is_fraud,
    )


def test_logistic_fit_matches_newtons_method(spark, either_dir):
    pdf = transactions(either_dir)
    features = filled(pdf)
    means = features.mean(axis=0)
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), 0)
    design_matrix = np.column_stack(
        [(features - means) / np.where(stddevs > 0, stddevs, np.inf), np.ones(len(pdf))]
    )
    penalty = np.diag([0.01] * len(MODEL_INPUTS) + [0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probabilities - pdf.is_fraud) / len(pdf)
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * (probabilities * (1 - probabilities)))
            @ design_matrix
            / len(pdf)
            + penalty,
            gradient,
        )

    coefficients_pdf = (
        learning.fit_logistic_model(spark, str(either_dir))
        .toPandas()
        .set_index("term")
        .loc[[*MODEL_INPUTS, "intercept"]]
    )
    np.testing.assert_allclose(coefficients_pdf.weight, weights, atol=1e-4)
    np.testing.assert_allclose(
        coefficients_pdf[["center", "spread"]].T,
        [[*means, np.nan], [*stddevs, np.nan]],
        atol=1e-9,
    )


def test_logistic_fit_requires_both_classes(spark):
    with pytest.raises(NotTrainable):
        fit_logistic(
            create_df(spark, "v1 double, is_fraud int", [(1.0, 0), (2.0, 0)]), ["v1"]
        )


def test_registered_classifier_meets_single_feature_baseline(spark, data_root):
    pdf = transactions(data_root / "sf0.01")
    train_pdf = pdf[pdf.created_at < BASELINE_END]
    holdout_pdf = pdf[pdf.created_at >= BASELINE_END]
    scored_pdf = to_pandas_by_id(
        learning.train_and_register_classifier(spark, str(data_root / "sf0.01"))
    )
    assert list(scored_pdf.index) == list(holdout_pdf.index)
    assert auc(scored_pdf.score, holdout_pdf.is_fraud) >= best_single_column_auc(
        train_pdf, holdout_pdf
    )
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def test_backtest_meets_single_feature_baseline_every_week(spark, data_root):
    pdf = transactions(data_root / "sf0.1")
    scores_by_week = to_pandas_by_id(
        learning.walk_forward_backtest(spark, str(data_root / "sf0.1"))
    ).groupby("week_start")
    assert len(scores_by_week) == 4
    for week_start, scored_pdf in scores_by_week:
        start = pd.Timestamp(week_start, tz="UTC")
        train_pdf = pdf[pdf.created_at < start]
        holdout_pdf = pdf[
            pdf.created_at.between(start, start + pd.Timedelta(days=7), "left")
        ]
        assert (list(scored_pdf.index), set(scored_pdf.training_rows)) == (
            list(holdout_pdf.index),
            {len(train_pdf)},
        )
        assert auc(scored_pdf.score, holdout_pdf.is_fraud) >= best_single_column_auc(
            train_pdf, holdout_pdf
        )


def test_walk_forward_scoring_has_no_label_leakage(spark, awkward_dir):
    df = load(spark, str(awkward_dir), schemas.PROCESSED).where(
        F.col("created_at") < timestamp_at(days=14)
    )
    relabelled_df = df.withColumn(
        "is_fraud",
        F.when(F.col("created_at") >= timestamp_at(days=7), 1).otherwise(
            F.col("is_fraud")
        ),
    )
    assert_same_rows(
        score_walk_forward(df).select("id", "score"),
        score_walk_forward(relabelled_df).select("id", "score"),
    )
    assert score_walk_forward(df.withColumn("is_fraud", F.lit(0))).isEmpty()


def test_example_model_exceeds_auc_threshold(spark, data_root):
    scored_pdf = to_pandas_by_id(
        scoring.score_with_supplied_model(spark, str(data_root / "sf0.01"))
    )
    assert list(scored_pdf.index) == list(transactions(data_root / "sf0.01").index)
    assert auc(scored_pdf.score, scored_pdf.is_fraud) > 0.8


def test_isotonic_calibration_matches_max_min_formula(
    spark, either_dir, as_if_huge, monkeypatch
):
    monkeypatch.setattr(isotonic, "_SLICES_PER_MERGE", 2)
    curves_pdf = (
        evaluation.fit_score_calibration(spark, str(either_dir))
        .toPandas()
        .sort_values("score")
    )
    assert len(curves_pdf) == evaluation.threshold_sweep(spark, str(either_dir)).count()
    for _, curve_pdf in curves_pdf.groupby(["model_name", "model_version"]):
        cumulative_rows, cumulative_frauds = (
            np.concatenate([[0], curve_pdf[name].cumsum()])
            for name in ("n_rows", "frauds")
        )
        with np.errstate(invalid="ignore"):
            fraud_rates = (cumulative_frauds - cumulative_frauds[:, None]) / (
                cumulative_rows - cumulative_rows[:, None]
            )
        expected = [
            fraud_rates[: index + 1, index + 1 :].min(axis=1).max()
            for index in range(len(curve_pdf))
        ]
        np.testing.assert_allclose(curve_pdf.calibrated, expected, atol=1e-12)


def test_anomaly_scores_are_mahalanobis_distances(spark, data_root):
    pdf = transactions(data_root / "sf0.01")
    baseline_pdf = pdf.loc[
        (pdf.is_fraud == 0) & (pdf.created_at < BASELINE_END), list(PCA_FIELDS)
    ].dropna()
    centered = (pdf[list(PCA_FIELDS)] - baseline_pdf.mean()).to_numpy()
    expected = ((centered @ np.linalg.inv(baseline_pdf.cov())) * centered).sum(axis=1)
    np.testing.assert_allclose(
        to_pandas_by_id(
            learning.anomaly_scores(spark, str(data_root / "sf0.01"))
        ).distance,
        expected,
        rtol=1e-9,
    )


def test_distances_are_affine_invariant_and_require_invertible_covariance(spark):
    df = spark.range(200).selectExpr(
        "id", "sin(id) AS a", "if(id = 5, double('inf'), cos(id * id)) AS b"
    )

    def compute_distances(input_df):
        return to_pandas_by_id(
            input_df.select(
                "id",
                NormalProfile.fit(input_df, ["a", "b"]).distance().alias("distance"),
            )
        ).distance

    original_distances = compute_distances(df)
    assert list(original_distances.index[original_distances.isna()]) == [5]
    np.testing.assert_allclose(
        compute_distances(df.selectExpr("id", "a * 1e-9 AS a", "b + 1e6 AS b")),
        original_distances,
        rtol=1e-6,
    )
    for degenerate_expr in ("0.1D", "3 * a + 1"):
        with pytest.raises(ValueError, match="no inverse"):
            compute_distances(df.withColumn("b", F.expr(degenerate_expr)))


def test_kmeans_converges_and_meets_quantile_binning_baseline(spark, either_dir):
    features_pdf = pd.DataFrame(filled(transactions(either_dir), PCA_FIELDS))
    assignments_pdf = to_pandas_by_id(
        learning.cluster_transactions(spark, str(either_dir))
    )
    cluster_ids = assignments_pdf.cluster_no.to_numpy()
    squared_distances = (
        (
            features_pdf.to_numpy()[:, None]
            - features_pdf.groupby(cluster_ids).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    np.testing.assert_allclose(
        assignments_pdf.squared_distance,
        squared_distances[np.arange(len(cluster_ids)), cluster_ids],
        rtol=1e-9,
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert (
        list(np.bincount(cluster_ids)) == sorted(np.bincount(cluster_ids), reverse=True)
        and len(set(cluster_ids)) == 5
    )
    quantile_bins = (
        (features_pdf[features_pdf.var().idxmax()].rank(method="first") - 1)
        * 5
        // len(features_pdf)
    )
    assert (
        assignments_pdf.squared_distance.sum()
        <= ((features_pdf - features_pdf.groupby(quantile_bins).transform("mean")) ** 2)
        .sum()
        .sum()
    )


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([], []),
        ([3.0, 0.1], [1, 1]),
        ([0.1] * 30 + [None, 0.0], [30, 2]),
        ([0.1] * 90 + [1.0, 1.0, 20.0, 300.0, 4000.0, 4001.0], [90, 2, 2, 1, 1]),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, values, sizes):
    df = create_df(spark, "id bigint, v1 double", enumerate(values))
    assignments_df = KMeansSegments.fit(df, ["v1"]).assign(df)
    clusters = collect_sorted_tuples(
        assignments_df.groupBy("cluster_no").agg(F.count("*"), F.min("id"))
    )
    assert [size for _, size, _ in clusters] == sizes
    assert clusters == sorted(clusters, key=lambda cluster: (-cluster[1], cluster[2]))


@pytest.mark.parametrize(
    ("shift", "current_input", "reported", "decision"),
    [
        (0, "v2", True, "no_drift"),
        (9, "v2", False, "too_few_labels"),
        (9, "v1", True, "kept_current"),
        (9, "v2", True, "registered_candidate"),
    ],
)
def test_candidate_registration_requires_drift_and_improvement(
    spark, warehouse, shift, current_input, reported, decision
):
    """Check the retraining decision when high v1 indicates fraud and only label reports carry positive labels."""
    noise_exprs = (
        f"pmod(hash(id, {index}), 1000) / 1000D AS {name}"
        for index, name in enumerate(MODEL_INPUTS)
    )
    df = spark.range(3_000).selectExpr(
        "id",
        "string(id) AS transaction_hash",
        "0S AS is_fraud",
        "timestamp_seconds(1704067200 + id) AS created_at",
        *noise_exprs,
    )
    df = df.withColumn("v3", F.expr(f"v3 + if(id >= 1500, {shift}, 0)"))
    reports_df = df.where(f"v1 > 0.9 AND {reported}").selectExpr(
        "id AS report_id",
        "transaction_hash",
        "1S AS is_fraud",
        "created_at AS reported_at",
    )
    registry = warehouse.table(schemas.MODEL_REGISTRY)
    artifacts = warehouse.table(schemas.MODEL_ARTIFACTS)
    save_model(
        LinearModel("logistic", 0.0, {current_input: 1.0}),
        "m",
        registry,
        artifacts,
        version="1",
    )

    review = review_model(
        df, reports_df, registry, artifacts, timestamp_at(seconds=1_500), name="m"
    )
    assert review.decision == decision
    assert look_up(registry.read(), "m").version == (review.registered_version or "1")


def test_retraining_on_sample_data_selects_model_by_average_precision(spark, data_root):
    [review] = learning.retrain_on_drift(spark, str(data_root / "sf0.01")).collect()
    assert (
        review.drifted_features > 0 and review.training_rows > review.held_out_rows > 0
    )
    is_better = review.candidate_average_precision > review.current_average_precision
    assert review.decision == ("registered_candidate" if is_better else "kept_current")
    assert (review.registered_version is not None) == is_better
