"""Linear models, applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import quoted
from cardsieve.models.base import outputs

LOGISTIC = "logistic"
LINEAR_KINDS = (LOGISTIC, "margin", "label", "one_class")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of columns, the margin, that predicts fraud where it exceeds 0.

    `kind` says what the model offers: `logistic` has probabilities, `margin` only the margin and `label` only
    the prediction. A `one_class` model has seen no fraud, and gives its one class the probability 1.
    """

    kind: str
    intercept: float
    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        if self.kind not in LINEAR_KINDS:
            raise ValueError(f"unknown kind of model: {self.kind}")

    @property
    def inputs(self) -> list[str]:
        return list(self.weights)

    def margin(self) -> Column:
        """The weighted sum, in which a null or non-finite input counts as 0."""
        terms = [f"{float(self.intercept)!r}D"]
        for name, weight in self.weights.items():
            value = f"double({quoted(name)})"
            terms.append(
                f"{float(weight)!r}D * if(abs({value}) < double('inf'), {value}, 0D)"
            )
        return F.expr(" + ".join(terms))

    def outputs(self, margin: Column) -> dict[str, Column]:
        """The model's outputs, given the column that holds its `margin()`."""
        if self.kind == "one_class":
            return outputs(F.lit(0), probability=F.array(F.lit(1.0)))
        if self.kind == LOGISTIC:
            return outputs(
                margin > 0, probability=F.array(1 - sigmoid(margin), sigmoid(margin))
            )
        return outputs(margin > 0, margin=margin if self.kind == "margin" else None)

    def predict(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_margin", self.margin())
            .withColumns(self.outputs(F.col("_margin")))
            .drop("_margin")
        )
