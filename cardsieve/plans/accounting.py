"""Row count reconciliation and reject tracking for job runs."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import SOURCE_KEY
from cardsieve.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Row counts for a run. Each row `read` is `written`, `rejected` (see `reasons`) or `skipped` as already stored."""

    job: str
    read: int = 0
    written: int = 0
    reasons: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, job: str, validated_df: DataFrame, written: int) -> RunCounts:
        """Build the counts from materialized rows whose `reason` is null unless they were rejected."""
        reason_counts = _count_by_reason(validated_df)
        read = sum(reason_counts.values())
        reason_counts.pop(None, None)
        return cls(job, read, written, reason_counts)

    @property
    def rejected(self) -> int:
        return sum(self.reasons.values())

    @property
    def skipped(self) -> int:
        return self.read - self.written - self.rejected

    def __add__(self, other: RunCounts) -> RunCounts:
        reason_counts = dict(Counter(self.reasons) + Counter(other.reasons))
        return RunCounts(
            self.job,
            self.read + other.read,
            self.written + other.written,
            reason_counts,
        )

    def as_dict(self) -> dict[str, object]:
        totals = {
            name: getattr(self, name)
            for name in ("job", "read", "written", "skipped", "rejected")
        }
        return {**totals, "reasons": dict(sorted(self.reasons.items()))}

    def logged(self) -> RunCounts:
        logger.info("%s", self.as_dict())
        return self


def write_rejects(
    rejected_df: DataFrame, table: Table, dedup_keys: Sequence[str] = SOURCE_KEY
) -> dict[str, int]:
    """Append the rejected rows not already in `table`, and return counts by reason for all input rows."""
    materialized_df = materialize(rejected_df.hint("rebalance"))
    table.append_unseen(materialized_df, dedup_keys)
    return _count_by_reason(materialized_df)


def _count_by_reason(validated_df: DataFrame) -> dict[str | None, int]:
    """Count rows per `reason`. Collecting is safe because each job has a small, fixed set of reasons."""
    return dict(validated_df.groupBy("reason").count().collect())
