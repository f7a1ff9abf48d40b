"""Validate and load landed batches, whose rows hold unparsed strings and are numbered by `row_id`."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import first_failed_rule
from cardsieve.functions.instants import timestamp_or_now, parse_instant
from cardsieve.functions.json_text import to_json_object
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.joins import salted_join, filter_new_rows
from cardsieve.operators.projection import with_computed_columns
from cardsieve.operators.records import (
    to_reject_rows,
    raw_value_columns,
    source_columns,
    with_raw_id,
)
from cardsieve.operators.validation import (
    with_validation_flags,
    raw_constraints,
    split_valid_invalid,
    with_storable_values,
)
from cardsieve.plans.accounting import RunCounts
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import RECORD_FIELDS, SOURCE_KEY
from cardsieve.sources.tables import Table, WriteResult


class LandedLoadResult(NamedTuple):
    counts: RunCounts
    checked: DataFrame
    inserted: WriteResult

    def outcomes(self) -> DataFrame:
        """Return each row's status: `inserted` (with the stored amount), `duplicate`, `already_present` or `rejected`."""
        stored = self.inserted.rows.selectExpr(
            *RECORD_FIELDS, "source_position AS stored_row", "amount AS stored_amount"
        )
        landed = self.checked.selectExpr(
            *RECORD_FIELDS, "source_position AS row_id", "reason"
        )
        is_inserted = F.col("stored_row") == F.col("row_id")
        status = (
            F.when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("stored_row").isNull(), "already_present")
            .when(is_inserted, "inserted")
            .otherwise("duplicate")
        )
        return salted_join(landed, stored, RECORD_FIELDS, "left").select(
            "row_id",
            status.alias("status"),
            F.when(is_inserted, F.col("stored_amount")).alias("stored_amount"),
        )


def validate_and_split_landed(
    landed: DataFrame, valid: Table, invalid: Table, label: str | None = None
) -> RunCounts:
    """Write valid rows to `valid` and invalid rows, with their flags, to `invalid`, leaving values unchanged."""
    valid_df, invalid_df = split_valid_invalid(
        materialize(with_validation_flags(landed))
    )
    valid_count = valid.append(valid_df, label).count
    invalid_count = invalid.append(invalid_df, label).count
    return RunCounts(
        "validate", valid_count + invalid_count, valid_count, {"invalid": invalid_count}
    ).logged()


def append_landed(
    landed: DataFrame,
    raw: Table,
    rejects: Table,
    batch_id: int = 0,
    now: datetime | None = None,
) -> LandedLoadResult:
    """Atomically append the new rows that satisfy the raw table's constraints.

    A missing or unparseable `created_at` defaults to the run timestamp. `batch_id` identifies this batch's rows
    in both the raw and rejects tables.
    """
    reason = first_failed_rule(raw_constraints().items())
    validated = materialize(
        with_computed_columns(with_storable_values(landed), reason=reason).select(
            *raw_value_columns(),
            *source_columns([F.lit(batch_id), "row_id"]),
            "user_id",
            F.coalesce(parse_instant(F.col("created_at")), timestamp_or_now(now)).alias(
                "created_at"
            ),
            "reason",
            F.when(F.col("reason").isNotNull(), to_json_object(landed.columns)).alias(
                "payload"
            ),
        )
    )
    rejects.append_unseen(
        to_reject_rows(validated, SOURCE_KEY, "payload", now).hint("rebalance"),
        SOURCE_KEY,
    )
    deduplicated = first_per_key(
        validated.filter(F.col("reason").isNull()), RECORD_FIELDS, SOURCE_KEY
    )
    write_result = raw.append(
        with_raw_id(filter_new_rows(deduplicated, raw.read(), RECORD_FIELDS))
    )
    return LandedLoadResult(
        RunCounts.of("append", validated, write_result.count).logged(),
        validated,
        write_result,
    )
