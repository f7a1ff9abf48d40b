"""Train and backtest logistic regression fraud models with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now, utc_date, week_start
from cardsieve.functions.numbers import to_zero_filled_array
from cardsieve.models.linear import LOGISTIC, LinearModel, sigmoid
from cardsieve.operators.joins import lookup_join
from cardsieve.schemas import MODEL_INPUTS

DEFAULT_PENALTY = 0.005

_MAX_ITERATIONS = 500
_WEEKLY_MODEL_SCHEMA = pa.schema(
    {
        "week_start": pa.date32(),
        "training_rows": pa.int64(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)


class NotTrainable(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class LogisticFit:
    """A fitted `model` that takes unscaled features, and its training row count."""

    model: LinearModel
    training_rows: int


def fit_logistic(
    df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 1e-6,
) -> LogisticFit:
    """Fit an L2-regularised logistic regression on `is_fraud`.

    Minimises the mean log loss plus `penalty` times the sum of squared standardised weights. Null and non-finite
    inputs are treated as 0, as in scoring. The default `tolerance` on the loss is enough for the scores to
    converge; use a smaller one if the coefficients will be interpreted.
    """
    row_count, fraud_count = df.agg(
        F.count("*"), F.count_if(F.col("is_fraud") == 1)
    ).first()
    if not 0 < fraud_count < row_count:
        raise NotTrainable(
            f"training needs both labels, but {fraud_count} of {row_count} rows are fraud"
        )
    train_df = df.select(
        F.col("is_fraud").alias("label"),
        array_to_vector(to_zero_filled_array(inputs)).alias("features"),
    )
    # Spark ML standardises the inputs itself, and its penalty is half of regParam times the squared weights.
    lr_model = LogisticRegression(
        regParam=2 * penalty, maxIter=_MAX_ITERATIONS, tol=tolerance
    ).fit(train_df)
    weights = dict(zip(inputs, lr_model.coefficients.toArray().tolist()))
    return LogisticFit(LinearModel(LOGISTIC, lr_model.intercept, weights), row_count)


def standardised_terms(model: LinearModel, df: DataFrame) -> DataFrame:
    """Return each term's weight for inputs standardised by their mean (`center`) and stddev (`spread`) in `df`."""
    summary = Summarizer.metrics("mean", "std").summary(
        array_to_vector(to_zero_filled_array(model.inputs))
    )
    means, stddevs = (vector.toArray() for vector in df.agg(summary).first()[0])
    weights = np.array(list(model.weights.values()))
    terms = {
        "term": [*model.inputs, "intercept"],
        "center": [*means, None],
        "spread": [*stddevs, None],
        "weight": [*(weights * stddevs), model.intercept + weights @ means],
    }
    return df.sparkSession.createDataFrame(pa.table(terms)).withColumn(
        "odds_ratio", F.exp("weight")
    )


def score_walk_forward(
    df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Score each week with a model trained on all prior weeks, provided that they contain both classes."""
    dated_df = df.filter(F.col("created_at").isNotNull()).withColumn(
        "week_start", week_start(utc_date("created_at"))
    )
    weekly_counts_df = dated_df.groupBy("week_start").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds")
    )
    weeks = sorted(weekly_counts_df.collect())
    prior_row_counts = accumulate((week.n_rows for week in weeks), initial=0)
    prior_fraud_counts = accumulate((week.frauds for week in weeks), initial=0)

    weekly_models = []
    for week, row_count, fraud_count in zip(
        weeks, prior_row_counts, prior_fraud_counts
    ):
        if 0 < fraud_count < row_count:
            train_df = df.filter(
                F.col("created_at")
                < timestamp_or_now(datetime.combine(week.week_start, time.min))
            )
            model = fit_logistic(train_df, inputs, penalty).model
            model_row = (
                week.week_start,
                row_count,
                model.intercept,
                list(model.weights.values()),
            )
            weekly_models.append(dict(zip(_WEEKLY_MODEL_SCHEMA.names, model_row)))

    # Join the models as a lookup table so that all weeks are scored in a single scan.
    models_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(weekly_models, _WEEKLY_MODEL_SCHEMA)
    )
    features_df = dated_df.select(
        "id", "week_start", "is_fraud", to_zero_filled_array(inputs).alias("point")
    )
    terms = F.zip_with("weights", "point", lambda weight, value: weight * value)
    margin = F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)
    return lookup_join(features_df, models_df, ["week_start"]).select(
        "id", "week_start", "is_fraud", "training_rows", sigmoid(margin).alias("score")
    )
