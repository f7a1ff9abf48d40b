"""The model interface used by scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now


class Model(Protocol):
    @property
    def inputs(self) -> Sequence[str]:
        """The names of the model's input columns."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Return `df` with the columns from `outputs` added."""


def outputs(
    prediction: Column, probability: Column | None = None, margin: Column | None = None
) -> dict[str, Column]:
    """Build the `prediction`, `score` and `probability` columns from a model's available outputs.

    The score is the probability of class 1 (or of the only class), falling back to the margin and then the prediction.
    """
    if probability is not None:
        score = F.coalesce(F.get(probability, 1), F.get(probability, 0))
    else:
        score = prediction if margin is None else margin
    return {
        "prediction": prediction.cast("smallint"),
        "score": score.cast("double"),
        "probability": (F.lit(None) if probability is None else probability).cast(
            "array<double>"
        ),
    }


@dataclass(frozen=True)
class ModelVersion:
    """A model with the name and version under which its predictions are logged."""

    name: str
    version: str
    model: Model

    def require_inputs(self, df: DataFrame) -> None:
        if missing := [name for name in self.model.inputs if name not in df.columns]:
            raise ValueError(
                f"{self.name} {self.version} needs the missing columns {', '.join(missing)}"
            )

    def stamp(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        return df.withColumns(
            {
                "model_name": F.lit(self.name),
                "model_version": F.lit(self.version),
                "predicted_at": timestamp_or_now(now),
            }
        )

    def score(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Add the model's outputs, its name and version, and `predicted_at`. Other columns pass through unchanged."""
        self.require_inputs(df)
        return self.stamp(self.model.predict(df), now)
