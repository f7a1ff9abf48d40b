"""Tests that late and duplicate input does not affect stored streaming results or micro-batch cost."""

from __future__ import annotations

import random

import pytest

from cardsieve import schemas
from cardsieve.models.base import ModelVersion
from cardsieve.models.linear import LinearModel
from cardsieve.operators.histories import summarize_users
from cardsieve.operators.store_audit import audit_store
from cardsieve.runtime import scratch
from cardsieve.settings import FeatureSettings
from cardsieve.sources import tables
from cardsieve.sources.tables import Table
from cardsieve.streaming.features import (
    LiveHistoryTables,
    stream_feature_store,
    stream_history_features,
)
from cardsieve.streaming.ingestion import Ingestion
from cardsieve.streaming.labels import stream_outcomes
from cardsieve.streaming.runner import Schedule
from cardsieve.streaming.scoring import stream_end_to_end
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    payload,
    make_record,
    collect_sorted_tuples,
)

POOLED_SETTINGS = FeatureSettings(window=2, pool_unknown_users=True)


def stream_batches(warehouse, layout, *batches):
    """Append each batch as a single file and return a stream that reads one file per micro-batch."""
    table = warehouse.table(layout)
    for rows in batches:
        table.append(create_df(warehouse.spark, layout, rows).coalesce(1))
    return table.stream(files_per_batch=1)


def insert(histories, users_by_id):
    """Insert rows using each ID as the hour and amount, and return the resulting rolling means by ID."""
    rows = [
        make_record(
            id=row_id,
            amount=float(row_id),
            user_id=user_id,
            created_at=timestamp_at(hours=row_id),
        )
        for row_id, user_id in users_by_id.items()
    ]
    with histories.insert(
        create_df(histories.entries.spark, schemas.PROCESSED, rows), None
    ) as features_df:
        return dict(collect_sorted_tuples(features_df, "id", "rolling_amount_mean"))


def test_late_message_uses_event_time_history_and_recomputes_later_rows(
    spark, warehouse
):
    def make_message(offset, hour, amount):
        return (
            0,
            offset,
            timestamp_at(hours=hour),
            payload(offset, user_id="7", Amount=str(amount)),
        )

    processed = warehouse.table(schemas.PROCESSED_WITH_LINEAGE)
    earlier_record = make_record(
        99,
        id=1,
        amount=10.0,
        user_id=7,
        created_at=timestamp_at(),
        transaction_hash="earlier",
    )
    processed.append(create_df(spark, schemas.PROCESSED, [earlier_record]))
    messages_df = stream_batches(
        warehouse,
        schemas.TOPIC_MESSAGES,
        [make_message(0, 5, 90)],
        [make_message(1, 1, 30), make_message(99, 6, 10)],
    )
    model = ModelVersion(
        "mean", "1", LinearModel("margin", 0.0, {"rolling_amount_mean": 1.0})
    )
    stream_end_to_end(
        messages_df, model, warehouse, Schedule(warehouse.checkpoint("all"))
    )

    store_df = warehouse.read(schemas.FEATURE_STORE)
    assert collect_sorted_tuples(store_df, "amount", "rolling_amount_mean") == [
        (10, None),
        (30, 10),
        (90, 20),
    ]
    assert audit_store(processed.read(), store_df).isEmpty()
    assert collect_sorted_tuples(
        warehouse.read(schemas.INFERENCE_LOGS), "source_position", "score"
    ) == [(0, 10), (0, 20), (1, 10)]


def test_ingestion_deduplicates_records_and_redeliveries_without_reading_target_tables(
    warehouse, monkeypatch
):
    def ingest(checkpoint, *batches):
        messages_df = stream_batches(warehouse, schemas.TOPIC_MESSAGES, *batches)
        with monkeypatch.context() as patch:
            patch.delattr(Table, "read")
            counts = Ingestion(raw, rejects).run(
                messages_df, Schedule(warehouse.checkpoint(checkpoint))
            )
        return counts.read, counts.written, counts.skipped, counts.rejected

    raw = warehouse.table(schemas.RAW)
    rejects = warehouse.table(schemas.MESSAGE_REJECTS)
    original = (0, 5, timestamp_at(days=9), payload(900))
    malformed = (0, 6, timestamp_at(days=9), "{")
    late = (1, 0, timestamp_at(), payload(1))
    duplicate = (1, 1, timestamp_at(days=10), payload(900, Amount="20.001"))
    assert ingest(
        "one", [original, malformed, original], [late], [duplicate, malformed, original]
    ) == (7, 2, 3, 2)
    assert ingest("one") == (0, 0, 0, 0)
    assert ingest("another") == (7, 0, 5, 2)
    assert collect_sorted_tuples(raw.read(), *schemas.SOURCE_KEY) == [(0, 5), (1, 0)]
    assert collect_sorted_tuples(rejects.read(), *schemas.SOURCE_KEY) == [(0, 6)]


@pytest.mark.parametrize(
    "settings", [FeatureSettings(), POOLED_SETTINGS], ids=["per_user", "pooled"]
)
def test_streaming_store_matches_batch_build_for_out_of_order_input(
    warehouse, settings
):
    rng = random.Random(2)
    rows = [
        make_record(
            id=row_id,
            amount=float(row_id),
            is_fraud=rng.randrange(2),
            user_id=rng.choice([None, 1, 1, 2, 3, row_id]),
            created_at=rng.choice(
                [None, *(timestamp_at(hours=hour) for hour in range(9))]
            ),
            transaction_hash=rng.choice([None, "repeated", *[str(row_id)] * 8]),
        )
        for row_id in rng.sample(range(90), 90)
    ]
    transactions_df = stream_batches(
        warehouse, schemas.PROCESSED, rows[:70], rows[70:85], rows[85:]
    )
    stream_feature_store(
        transactions_df, warehouse, Schedule(warehouse.checkpoint("store")), settings
    )
    processed_df = warehouse.read(schemas.PROCESSED)
    histories_df = warehouse.read(schemas.LIVE_HISTORIES)
    assert (
        collect_sorted_tuples(
            audit_store(processed_df, warehouse.read(schemas.FEATURE_STORE), settings)
        )
        == []
    )
    assert_same_rows(
        histories_df,
        summarize_users(processed_df, settings).select(histories_df.columns),
    )


def test_rows_affected_by_late_data_are_copied_to_scratch_once(warehouse, monkeypatch):
    histories = LiveHistoryTables(warehouse, POOLED_SETTINGS)
    original_copy = scratch._copy_into
    copied_row_counts = []

    def copy_spy(*args):
        df = original_copy(*args)
        copied_row_counts.append(df.count())
        return df

    insert(histories, dict.fromkeys(range(1, 100)))
    monkeypatch.setattr(scratch, "_copy_into", copy_spy)
    assert insert(histories, {0: None}) == {
        0: None,
        1: 0,
        **{row_id: row_id - 1.5 for row_id in range(2, 100)},
    }
    assert [count for count in copied_row_counts if count > 1] == [99]


def test_late_row_merges_only_later_entries_for_same_user(warehouse, monkeypatch):
    histories = LiveHistoryTables(warehouse, FeatureSettings())
    original_first_per_key = tables.first_per_key
    merged_ids = []

    def first_per_key_spy(df, keys, order):
        if keys == schemas.HISTORY_ENTRIES.key:
            merged_ids.extend(collect_sorted_tuples(df, "id"))
        return original_first_per_key(df, keys, order)

    insert(histories, {10: 1, 11: 2, 12: 2})
    insert(histories, {6: 1, 13: 2})
    monkeypatch.setattr(tables, "first_per_key", first_per_key_spy)
    assert insert(histories, {2: 1, 14: 2}) == {2: None, 6: 2, 10: 4, 14: 12}
    assert merged_ids == [(6,), (10,), (10,)]


def test_arrival_features_pool_history_without_user_id_column(warehouse):
    rows = [
        make_record(
            id=row_id, amount=10.0 * row_id, created_at=timestamp_at(hours=row_id)
        )
        for row_id in (1, 2, 3)
    ]
    output_tables = list(
        map(
            warehouse.table,
            (schemas.ARRIVAL_FEATURES, schemas.LATE_ARRIVALS, schemas.USER_HISTORIES),
        )
    )
    transactions_df = stream_batches(
        warehouse, schemas.PROCESSED, rows[:2], rows[2:]
    ).drop("user_id")
    stream_history_features(
        transactions_df, *output_tables, Schedule(warehouse.checkpoint("features"))
    )
    assert collect_sorted_tuples(
        output_tables[0].read(), "id", "rolling_amount_mean"
    ) == [(1, None), (2, 10), (3, 15)]


def test_predictions_join_labels_when_only_one_stream_has_new_data(warehouse):
    outcomes = warehouse.table(schemas.PREDICTION_OUTCOMES)
    events = warehouse.table(schemas.OUTCOME_EVENTS)
    log_entry = {
        "id": 1,
        "transaction_hash": "h",
        "prediction": 1,
        "predicted_at": timestamp_at(),
        "created_at": timestamp_at(),
    }
    log_entry |= dict.fromkeys(schemas.MODEL_KEY, "m")
    for log_batches, report_batches in (
        ([[log_entry]], []),
        ([], [[(5, "h", 1, timestamp_at(days=1))]]),
        ([[log_entry]], []),
    ):
        input_streams = stream_batches(
            warehouse, schemas.INFERENCE_LOGS, *log_batches
        ), stream_batches(warehouse, schemas.LABEL_REPORTS, *report_batches)
        stream_outcomes(
            *input_streams, outcomes, events, Schedule(warehouse.checkpoint("outcomes"))
        )
    assert collect_sorted_tuples(outcomes.read(), "log_id", "report_id") == [(1, 5)]
