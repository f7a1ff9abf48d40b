"""Evaluation of logged predictions against ground-truth labels.

Ranking metrics are exact. They use cumulative counts over each model version's distinct scores. The counts are
computed in slices to avoid skew, so a version that dominates the log is not processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import is_finite
from cardsieve.operators.inference_log import get_latest_entries
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.labels import deduplicate_by_hash
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_KEY


def get_labelled_scores(logs_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return the latest log entry with a finite score per model version and known transaction, with its label."""
    return _with_labels(logs_df.filter(is_finite(F.col("score"))), transactions_df)


def compute_confusion_metrics(
    logs_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Compute confusion matrix metrics and caught and missed fraud amounts from each version's latest predictions."""
    labelled_df = _with_labels(logs_df.filter("prediction IN (0, 1)"), transactions_df)

    def is_outcome(prediction: int, label: int) -> Column:
        return (F.col("prediction") == prediction) & (F.col("is_fraud") == label)

    tp, fp, fn, tn = (
        F.count_if(is_outcome(*outcome)) for outcome in ((1, 1), (1, 0), (0, 1), (0, 0))
    )
    return labelled_df.groupBy(*MODEL_KEY).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.sum(F.when(is_outcome(1, 1), F.col("amount")).otherwise(0.0)).alias(
            "caught_amount"
        ),
        F.sum(F.when(is_outcome(0, 1), F.col("amount")).otherwise(0.0)).alias(
            "missed_amount"
        ),
    )


def count_by_score(
    labelled_df: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Count rows (`n_rows`) and fraud cases (`frauds`) per group and distinct `score`, and materialize the result."""
    aggregates = (
        F.count("*").alias("n_rows"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    )
    return materialize(labelled_df.groupBy(*keys, "score").agg(*aggregates))


def compute_ranking_metrics(
    score_counts_df: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute ROC AUC (ties count as half) and average precision per group from `count_by_score` output."""
    positives = F.col("frauds")
    negatives = F.col("n_rows") - F.col("frauds")
    concordant_pairs = F.sum(negatives * (F.col("caught") - positives / 2))
    return (
        _with_cumulative_alerts(score_counts_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(
                F.sum(positives * (F.col("caught") / F.col("alerts"))), F.sum(positives)
            ).alias("average_precision"),
        )
    )


def sweep_thresholds(
    score_counts_df: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute alert counts, precision, recall and false positive rate at each threshold.

    Each distinct score in the `count_by_score` output is used as an inclusive threshold.
    """
    totals_df = score_counts_df.groupBy(*keys).agg(
        F.sum("frauds").alias("positives"),
        (F.sum("n_rows") - F.sum("frauds")).alias("negatives"),
    )
    # Join the totals first so that a salted join does not compute the cumulative counts twice.
    cumulative_df = _with_cumulative_alerts(
        lookup_join(score_counts_df, totals_df, keys), keys, like=score_counts_df
    )
    alerts = F.col("alerts")
    true_positives = F.col("caught")
    return cumulative_df.select(
        *keys,
        F.col("score").alias("threshold"),
        alerts,
        true_positives,
        (true_positives / alerts).alias("precision"),
        F.try_divide(true_positives, "positives").alias("recall"),
        F.try_divide(alerts - true_positives, "negatives").alias("false_positive_rate"),
    )


def compute_calibration_bins(labelled_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed fraud rate per model version and probability bin."""
    score = F.col("score")
    bin_no = sum(
        ((score >= index / num_bins).cast("int") for index in range(1, num_bins)),
        F.lit(0),
    )
    probabilities_df = labelled_df.filter(
        F.col("probability").isNotNull() & score.between(0, 1)
    )
    return probabilities_df.groupBy(*MODEL_KEY, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg("is_fraud").alias("fraud_rate"),
        F.avg((score - F.col("is_fraud")) ** 2).alias("brier_score"),
    )


def _with_labels(logs_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    return get_latest_entries(logs_df, MODEL_KEY).join(
        deduplicate_by_hash(transactions_df, "is_fraud", "amount"), "transaction_hash"
    )


def _with_cumulative_alerts(
    score_counts_df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add cumulative counts of rows (`alerts`) and fraud cases (`caught`) at or above each score."""
    slice_spec = plan_group_slices(
        score_counts_df if like is None else like, keys, [-F.col("score")]
    )
    source_cols = {"alerts": "n_rows", "caught": "frauds"}
    lookback_df = with_lookback_aggregates(
        score_counts_df,
        slice_spec,
        totals={
            name: Measure(F.sum, source_col) for name, source_col in source_cols.items()
        },
    )
    return lookback_df.withColumns(
        {
            name: F.coalesce(name, F.lit(0)) + F.col(source_col)
            for name, source_col in source_cols.items()
        }
    )
