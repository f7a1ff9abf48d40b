"""Tests that batch jobs account for every input row and are idempotent."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators.features import engineer_features
from cardsieve.plans import feature_store
from cardsieve.plans.labelling import upsert_labels
from cardsieve.plans.landing import append_landed
from cardsieve.plans.processing import process_lenient, process_strict
from cardsieve.plans.registration import apply_registrations
from cardsieve.schemas import HISTORY_FEATURES
from cardsieve.settings import FeatureSettings
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    make_staged_row,
    make_record,
    collect_sorted_tuples,
)

NOW = timestamp_at(days=50)


def counts_as_tuple(counts):
    return counts.read, counts.written, counts.skipped, counts.rejected


def create_raw_df(spark, *row_overrides):
    rows = (
        make_record(
            **{
                "id": f"raw-{index}",
                "amount": Decimal(20),
                "created_at": timestamp_at(hours=-index),
                **overrides,
            }
        )
        for index, overrides in enumerate(row_overrides)
    )
    return create_df(spark, schemas.RAW, rows)


def create_history_df(spark, user_id=7):
    """Create seven transactions with amounts 10 to 70, with the second and fifth labelled as fraud."""
    rows = [
        make_record(
            n,
            id=n,
            amount=10.0 * n,
            is_fraud=int(n in (2, 5)),
            created_at=timestamp_at(hours=n),
            user_id=user_id,
            transaction_hash=f"h{n}" if n < 7 else None,
        )
        for n in range(1, 8)
    ]
    return create_df(spark, schemas.PROCESSED, rows)


EXPECTED_HISTORY = [
    (1, None, 0, None),
    (2, 10, 1, 0),
    (3, 15, 2, 1 / 2),
    (4, 20, 3, 1 / 3),
    (5, 25, 4, 1 / 4),
    (6, 30, 5, 2 / 5),
    (7, 40, 5, 2 / 6),
]


def test_append_landed_deduplicates_and_rejects_invalid_rows(spark, warehouse):
    raw = warehouse.table(schemas.RAW)
    rejects = warehouse.table(schemas.LANDED_REJECTS)
    rows = [
        make_staged_row(1, created_at="2024-01-02"),
        make_staged_row(2, serial=1, amount="20.004"),
        make_staged_row(3, is_fraud="yes"),
        make_staged_row(4),
    ]
    landed_df = create_df(spark, schemas.STAGED, rows)
    assert counts_as_tuple(append_landed(landed_df, raw, rejects, now=NOW).counts) == (
        4,
        2,
        1,
        1,
    )
    assert counts_as_tuple(append_landed(landed_df, raw, rejects).counts) == (
        4,
        0,
        3,
        1,
    )
    assert collect_sorted_tuples(raw.read(), "source_position", "created_at") == [
        (1, timestamp_at(days=1)),
        (4, NOW),
    ]
    assert len(set(collect_sorted_tuples(raw.read(), "id"))) == 2
    assert collect_sorted_tuples(rejects.read(), "source_position", "reason") == [
        (3, "not_numeric")
    ]


def test_strict_processing_assigns_ascending_ids_and_records_rejects_once(
    spark, warehouse
):
    processed = warehouse.table(schemas.PROCESSED_WITH_LINEAGE)
    rejects = warehouse.table(schemas.RAW_REJECTS)
    row_overrides = [
        {"serial": 1},
        {"serial": 2},
        {"v1": math.nan, "time": -1.0},
        {"time": -1.0},
        {"serial": 3},
    ]
    first_run = process_strict(
        create_raw_df(spark, *row_overrides[:4]), processed, rejects
    )
    assert (counts_as_tuple(first_run), first_run.reasons) == (
        (4, 2, 0, 2),
        {"not_a_number": 1, "negative_time": 1},
    )
    assert counts_as_tuple(
        process_strict(create_raw_df(spark, *row_overrides), processed, rejects)
    ) == (5, 1, 2, 2)
    assert [
        raw_id for _, raw_id in collect_sorted_tuples(processed.read(), "id", "raw_id")
    ] == ["raw-1", "raw-0", "raw-4"]
    assert collect_sorted_tuples(rejects.read(), "id", "reason") == [
        ("raw-2", "not_a_number"),
        ("raw-3", "negative_time"),
    ]


def test_lenient_processing_deduplicates_after_imputation(spark, warehouse):
    features = warehouse.table(schemas.FILLED_FEATURES)
    raw_df = create_raw_df(
        spark,
        {"v1": 0.0},
        {"v1": math.nan},
        {"serial": 1, "is_fraud": 2},
        {"time": -1.0},
    )
    assert counts_as_tuple(process_lenient(raw_df.limit(0), features)) == (0, 0, 0, 0)
    assert features.is_empty()
    assert counts_as_tuple(process_lenient(raw_df, features)) == (4, 2, 1, 1)
    assert counts_as_tuple(process_lenient(raw_df, features)) == (4, 0, 3, 1)
    assert collect_sorted_tuples(features.read(), "id", "rolling_tx_count") == [
        ("raw-1", 1),
        ("raw-3", 0),
    ]


def test_history_is_per_user_or_pooled_without_user_id(spark):
    for df, settings in (
        (create_history_df(spark), FeatureSettings()),
        (create_history_df(spark).drop("user_id"), FeatureSettings()),
        (create_history_df(spark, None), FeatureSettings(pool_unknown_users=True)),
    ):
        assert (
            collect_sorted_tuples(
                engineer_features(df, settings), "id", *HISTORY_FEATURES
            )
            == EXPECTED_HISTORY
        )


def test_history_is_empty_for_null_user_or_missing_timestamp_column(spark):
    for df in (
        create_history_df(spark, None),
        create_history_df(spark).drop("created_at"),
    ):
        assert set(collect_sorted_tuples(engineer_features(df), *HISTORY_FEATURES)) == {
            (None, 0, None)
        }


def test_feature_settings_take_effect(spark):
    features_df = engineer_features(
        create_history_df(spark),
        FeatureSettings(amount_low=25, amount_high=70, window=2),
        NOW,
    )
    assert collect_sorted_tuples(
        features_df, "id", "amount_category", "rolling_amount_mean", "processing_ts"
    )[-1] == (7, "High", 55.0, NOW)


@pytest.mark.parametrize("dropped", [(), ("user_id",)])
def test_incremental_feature_load_uses_full_history(spark, warehouse, dropped):
    store = warehouse.table(schemas.FEATURE_STORE)
    df = create_history_df(spark).drop(*dropped)
    assert counts_as_tuple(feature_store.load_features(df.limit(0), store).counts) == (
        0,
        0,
        0,
        0,
    )
    assert warehouse.read(schemas.FEATURE_STORE).isEmpty()
    assert (
        feature_store.load_features(df.filter("id < 4"), store).input_statistics[
            "avg_amount"
        ]
        == 20
    )
    assert counts_as_tuple(feature_store.load_features(df, store).counts) == (
        7,
        4,
        3,
        0,
    )
    assert counts_as_tuple(feature_store.load_features(df, store).counts) == (
        7,
        0,
        7,
        0,
    )
    assert (
        collect_sorted_tuples(store.read(), "id", *HISTORY_FEATURES) == EXPECTED_HISTORY
    )


def test_late_row_repair_matches_full_rebuild(spark, warehouse):
    store = warehouse.table(schemas.FEATURE_STORE)
    df = create_history_df(spark).union(
        create_history_df(spark, None).withColumn("id", F.col("id") + 10)
    )
    store.append(
        feature_store.build_store_rows(df.filter("id NOT IN (5, 12)"), now=NOW)
    )
    assert collect_sorted_tuples(
        feature_store.repair_late_rows(df, store, now=NOW).rows, "id"
    ) == [(5,), (6,), (7,), (12,)]
    assert feature_store.repair_late_rows(df, store).count == 0
    assert_same_rows(
        store.read(),
        feature_store.build_store_rows(df, now=NOW).to(store.read().schema),
    )


def test_label_repair_matches_full_rebuild(spark, warehouse):
    store = warehouse.table(schemas.FEATURE_STORE)
    df = create_history_df(spark)
    store.append(feature_store.build_store_rows(df, now=NOW))
    reports_df = create_df(
        spark,
        schemas.LABEL_REPORTS,
        [
            (1, "h2", 0, timestamp_at()),
            (2, "h4", 1, timestamp_at()),
            (3, "h5", 1, timestamp_at()),
        ],
    )
    assert collect_sorted_tuples(
        feature_store.repair_labels(reports_df, store, now=NOW).rows, "id"
    ) == [(2,), (3,), (4,)]
    assert feature_store.repair_labels(reports_df, store).count == 0
    relabelled_df = df.withColumn("is_fraud", F.col("id").isin(4, 5).cast("smallint"))
    assert_same_rows(
        store.read(),
        feature_store.build_store_rows(relabelled_df, now=NOW).to(store.read().schema),
    )


def test_label_upsert_ignores_older_reports(spark, warehouse):
    labels = warehouse.table(schemas.LABELS)
    df = create_history_df(spark).filter("id = 1")
    newer_df, older_df = (
        create_df(spark, schemas.LABEL_REPORTS, [report])
        for report in [
            (1, "h1", 1, timestamp_at(days=5)),
            (2, "h1", 0, timestamp_at(days=4)),
        ]
    )
    assert [
        upsert_labels(df, reports_df, labels).count
        for reports_df in (newer_df, newer_df, older_df)
    ] == [1, 0, 0]
    assert collect_sorted_tuples(labels.read()) == [
        ("h1", 1, 0, 1, timestamp_at(hours=1), timestamp_at(days=5))
    ]


def test_registry_upsert_preserves_ids_and_creation_times(spark, warehouse):
    registry = warehouse.table(schemas.MODEL_REGISTRY)
    rejects = warehouse.table(schemas.REGISTRATION_REJECTS)
    registry.append(
        create_df(
            spark,
            schemas.MODEL_REGISTRY,
            [(40, "m", "1", "old", "{}", True, timestamp_at(), timestamp_at())],
        )
    )
    pending = [
        (1, "m", "1", "new", None, None, NOW),
        (2, "m", "2", "p", "{}", True, NOW),
        *[(3, "m", None, "p", None, None, NOW)] * 2,
    ]
    registrations_df = create_df(spark, schemas.MODEL_REGISTRATIONS, pending)
    assert counts_as_tuple(
        apply_registrations(registrations_df, registry, rejects)
    ) == (4, 2, 1, 1)
    assert apply_registrations(registrations_df, registry, rejects).written == 0
    updated, inserted = collect_sorted_tuples(registry.read())
    assert updated == (40, "m", "1", "new", None, False, timestamp_at(), NOW)
    assert inserted[0] > 40
    assert collect_sorted_tuples(rejects.read(), "source_position", "reason") == [
        (3, "no_version")
    ]
