"""Per-user history summaries, used to compute features incrementally without rescanning past transactions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import nulls_last_sort_key
from cardsieve.operators.dedup import first_per_key, top_n_per_key
from cardsieve.operators.features import (
    history_order,
    default_history_features,
    with_history,
)
from cardsieve.operators.joins import can_broadcast, lookup_join, filter_new_rows
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.runtime.scratch import materialized
from cardsieve.schemas import HISTORY_FEATURES
from cardsieve.settings import FeatureSettings

logger = logging.getLogger(__name__)

OK = "ok"
LATE = "late"

EntryReader = Callable[[Callable[[DataFrame], DataFrame], Sequence[str]], DataFrame]

_PRIOR_STATE_COLUMNS = ("earlier_rows", "earlier_frauds", "earlier_amounts")


def resolve_history_settings(
    settings: FeatureSettings, df: DataFrame
) -> FeatureSettings:
    """Warn and pool all rows into one history if none has a user id. For streams, only the schema is checked."""
    if "user_id" in df.columns and (
        df.isStreaming or df.isEmpty() or df.filter("user_id IS NOT NULL").head()
    ):
        return settings
    logger.warning("the transactions name no user, so all of them share one history")
    return replace(settings, pool_unknown_users=True)


def has_history(settings: FeatureSettings) -> Column:
    return F.col("user_id").isNotNull() | F.lit(settings.pool_unknown_users)


def with_history_key(df: DataFrame) -> DataFrame:
    """Add `owner`, a non-null join key that is equal for rows that may share a history."""
    user_id = F.col("user_id") if "user_id" in df.columns else F.lit(None)
    return df.withColumn("owner", F.coalesce(user_id.cast("string"), F.lit("")))


def history_sort_key(timestamp_col: str = "created_at", id_col: str = "id") -> Column:
    """Return a struct that sorts rows in `history_order`."""
    return F.struct(
        nulls_last_sort_key(timestamp_col).alias("at"), F.col(id_col).alias("id")
    )


def summarize_users(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per history with its totals, recent amounts and the features for its next transaction."""
    return _summarize_entries(
        df.filter(has_history(settings)).withColumns(_single_row_weights()),
        history_order(),
        settings.window,
    )


def flag_late_rows(df: DataFrame) -> DataFrame:
    """Add `is_late`, which is true if a row for the same user arrived earlier but has a later timestamp."""
    slice_spec = plan_group_slices(df, ["user_id"], ["id"])
    with_latest = with_lookback_aggregates(
        df, slice_spec, totals={"_latest": Measure(F.max, "created_at")}
    )
    return with_latest.withColumn(
        "is_late", _arrival_status(FeatureSettings()) == LATE
    ).drop("_latest")


@contextmanager
def continue_histories(
    batch: DataFrame, histories: DataFrame, settings: FeatureSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Merge a batch into the stored `summarize_users` rows. Its ids must be greater than all previous ids.

    Yields the batch with `status` and history features, and the updated summaries of the affected users.
    Only rows with status `ok` use or update a history; the others are `no_user`, `no_time` or `late`.
    """
    affected_histories = lookup_join(
        with_history_key(histories),
        with_history_key(batch).select("owner").distinct(),
        ["owner"],
        "left_semi",
    )
    incoming = _with_arrival_columns(batch, F.col("id"))
    entries = incoming.unionByName(
        _explode_summaries(affected_histories), allowMissingColumns=True
    )
    order_by = [F.col("_arrived"), F.col("_place")]
    slice_spec = plan_group_slices(incoming, ["user_id"], order_by)
    with_latest = with_lookback_aggregates(
        entries, slice_spec, totals={"_latest": Measure(F.max, "created_at")}
    )

    with materialized(
        with_latest.withColumn("status", _arrival_status(settings))
    ) as with_status:
        in_history = ~F.col("_arrived") | (F.col("status") == OK)
        history = with_status.filter(in_history)
        enriched = with_history(
            history, slice_spec, settings.window, _weight_columns()
        ).filter("_arrived")
        excluded = with_status.filter(~in_history).withColumns(
            default_history_features()
        )
        columns = [*batch.columns, "status", *HISTORY_FEATURES]
        yield enriched.select(columns).union(
            excluded.select(columns)
        ), _summarize_entries(history, order_by, settings.window)


@contextmanager
def insert_into_histories(
    batch: DataFrame,
    histories: DataFrame,
    read_entries: EntryReader,
    settings: FeatureSettings,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Insert each row of a batch into its history in event-time order, however late it arrives.

    Yields the new or updated entries, and the updated summaries of their histories. An entry is a row with
    its history features, `is_new`, and its prior state: `earlier_rows`, `earlier_frauds` and
    `earlier_amounts`. A history resumes from its summary or, for a late row, from the first stored entry that
    sorts after that row. Earlier entries are never read, and the insert is idempotent.

    Args:
        batch: Evaluated several times, so it should be materialized or cheap to compute.
        read_entries: Reads the given columns of the stored entries that a filter function selects, like
            `Table.read_chosen`.
    """
    eligible = batch.filter(has_history(settings))
    insertion_points = (
        with_history_key(eligible)
        .groupBy("owner")
        .agg(
            F.min(history_sort_key()).alias("gap"),
            F.min(F.unix_micros("created_at")).alias("since"),
        )
    )
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        # Unlike an inner join, a semi join is pushed below the shuffle that merges a table's upserts.
        insertion_points = (
            F.broadcast(insertion_points)
            if can_broadcast(insertion_points)
            else insertion_points
        )
        base_summaries = materialize_scoped(
            with_history_key(histories)
            .join(insertion_points, "owner", "left_semi")
            .join(insertion_points, "owner")
        )
        pending = eligible.withColumn("is_new", F.lit(True))
        is_late = F.col("gap") <= history_sort_key("last_created_at", "last_id")
        late_history_count, since_micros = (
            base_summaries.filter(is_late).agg(F.count("*"), F.min("since")).first()
        )
        if late_history_count:
            created_at = F.col("created_at")
            is_recent = created_at.isNull() | (
                created_at >= F.timestamp_micros(F.lit(since_micros).cast("bigint"))
            )
            late_insertion_points = base_summaries.filter(is_late).select(
                "owner", "gap"
            )

            def filter_affected_entries(stored_entries: DataFrame) -> DataFrame:
                matched = lookup_join(
                    with_history_key(stored_entries.filter(is_recent)),
                    late_insertion_points,
                    ["owner"],
                )
                return matched.filter(history_sort_key() >= F.col("gap"))

            affected_entries = materialize_scoped(
                read_entries(
                    filter_affected_entries,
                    [*batch.columns, "owner", *_PRIOR_STATE_COLUMNS],
                )
            )
            base_summaries = materialize_scoped(
                base_summaries.filter(~is_late).unionByName(
                    _roll_back_summaries(base_summaries, affected_entries),
                    allowMissingColumns=True,
                )
            )
            # A batch rarely contains rows that are already stored, so check for overlap on the ids alone first.
            if (
                affected_entries.select("id")
                .join(batch.select("id"), "id", "left_semi")
                .count()
            ):
                affected_entries = materialize_scoped(
                    filter_new_rows(
                        affected_entries.select(batch.columns), batch, ["id"]
                    )
                )
            pending = pending.union(
                affected_entries.select(*batch.columns, F.lit(False))
            )

        incoming = _with_arrival_columns(pending, nulls_last_sort_key("created_at"))
        entries = incoming.unionByName(
            _explode_summaries(base_summaries), allowMissingColumns=True
        )
        order_by = [F.col("_arrived"), F.col("_place"), F.col("id")]
        slice_spec = plan_group_slices(entries, ["user_id"], order_by)
        enriched = with_history(
            entries, slice_spec, settings.window, _weight_columns(), list_amounts=True
        ).filter("_arrived")
        without_history = batch.filter(~has_history(settings)).withColumns(
            {"is_new": F.lit(True), **default_history_features()}
        )
        yield enriched.unionByName(
            without_history, allowMissingColumns=True
        ), _summarize_entries(entries, order_by, settings.window)


def _arrival_status(settings: FeatureSettings) -> Column:
    return (
        F.when(~has_history(settings), "no_user")
        .when(F.col("created_at").isNull(), "no_time")
        .when(F.col("created_at") < F.col("_latest"), LATE)
        .otherwise(OK)
    )


def _weight_columns() -> tuple[Column, Column]:
    return F.col("transactions"), F.col("frauds")


def _single_row_weights() -> dict[str, Column]:
    return {
        "transactions": F.lit(1).cast("bigint"),
        "frauds": F.col("is_fraud").cast("bigint"),
    }


def _with_arrival_columns(df: DataFrame, sort_key: Column) -> DataFrame:
    return df.withColumns(
        {**_single_row_weights(), "_arrived": F.lit(True), "_place": sort_key}
    )


def _explode_summaries(histories: DataFrame) -> DataFrame:
    """Explode each summary into one synthetic row per recent amount, with the totals on the first row."""
    is_first = F.col("_place") == 0
    return histories.select(
        "*", F.posexplode("recent_amounts").alias("_place", "amount")
    ).select(
        "user_id",
        "amount",
        "_place",
        F.lit(False).alias("_arrived"),
        F.col("last_id").alias("id"),
        F.col("last_seen_at").alias("created_at"),
        *(
            F.when(is_first, F.col(name)).otherwise(0).alias(name)
            for name in ("transactions", "frauds")
        ),
    )


def _roll_back_summaries(
    histories: DataFrame, affected_entries: DataFrame
) -> DataFrame:
    """Roll back each summary's totals and amounts to the state before its first affected entry."""
    prior_state = first_per_key(
        affected_entries, ["owner"], history_order()
    ).selectExpr(
        "owner",
        "earlier_rows AS transactions",
        "earlier_frauds AS frauds",
        "earlier_amounts AS recent_amounts",
    )
    return histories.select("owner", "user_id", "last_id", "last_seen_at").join(
        prior_state, "owner"
    )


def _summarize_entries(
    entries: DataFrame, order_by: Sequence[Column], window_size: int
) -> DataFrame:
    totals = entries.groupBy("user_id").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("frauds").alias("frauds"),
        F.max("created_at").alias("last_seen_at"),
    )
    last_rows = top_n_per_key(
        entries, ["user_id"], [column.desc() for column in order_by], window_size, "age"
    )
    recent = last_rows.groupBy("user_id").agg(
        F.min_by("id", "age").alias("last_id"),
        F.min_by("created_at", "age").alias("last_created_at"),
        F.sort_array(F.collect_list(F.struct("age", "amount")), asc=False)[
            "amount"
        ].alias("recent_amounts"),
        F.avg("amount").alias("rolling_amount_mean"),
        F.count("amount").cast("int").alias("rolling_tx_count"),
    )
    summaries = (
        with_history_key(totals)
        .join(with_history_key(recent).drop("user_id"), "owner")
        .drop("owner")
    )
    return summaries.withColumn(
        "historical_fraud_rate", F.try_divide("frauds", "transactions")
    )
