"""Feature attribution for flagged transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import as_column
from cardsieve.functions.numbers import finite_or_zero, to_zero_filled_array
from cardsieve.models.base import ModelVersion


def explain_flags(
    df: DataFrame, model_version: ModelVersion, max_reasons: int = 3
) -> DataFrame:
    """Explode each flagged row into its top positive feature contributions, ranked from 1 in `reason_no`.

    The model must be linear. A `feature`'s `contribution` is `weight * (value - mean)`, with the mean taken over
    all rows. Null and non-finite values are treated as 0, as in scoring. Ties are broken by feature name.
    """
    weights = model_version.model.weights
    mean_exprs = (
        F.avg(finite_or_zero(as_column(name).cast("double"))) for name in weights
    )
    means = df.agg(F.count("*"), *mean_exprs).first()[1:]
    terms = F.array(
        *(
            F.struct(*map(F.lit, (*term, mean or 0.0)))
            for term, mean in zip(weights.items(), means)
        )
    )

    def build_contribution_struct(term: Column, value: Column) -> Column:
        negated_contribution = (term["weight"] * (term["mean"] - value)).alias(
            "against"
        )
        return F.struct(
            negated_contribution, term["feature"].alias("feature"), value.alias("value")
        )

    typed_terms = terms.cast(
        "array<struct<feature: string, weight: double, mean: double>>"
    )
    positive_terms = F.filter(
        F.zip_with(
            typed_terms, to_zero_filled_array(weights), build_contribution_struct
        ),
        lambda term: term["against"] < 0,
    )
    top_terms = F.posexplode(
        F.slice(F.sort_array(positive_terms), 1, max_reasons)
    ).alias("_index", "_term")
    flagged_df = model_version.score(df).filter("prediction = 1").select("*", top_terms)
    reason_exprs = (
        "_index + 1 AS reason_no",
        "_term.feature",
        "_term.value",
        "-_term.against AS contribution",
    )
    return flagged_df.selectExpr("*", *reason_exprs).drop("_index", "_term")
