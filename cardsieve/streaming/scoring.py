"""Score transactions streamed from the topic or from a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.hashing import transaction_hash
from cardsieve.models.base import ModelVersion
from cardsieve.operators.histories import has_history
from cardsieve.operators.messages import decode_and_validate, payload_if_rejected
from cardsieve.operators.projection import with_increasing_ids
from cardsieve.operators.records import to_reject_rows, source_columns
from cardsieve.plans.scoring import log_predictions
from cardsieve.schemas import MESSAGE_KEY, OFFSET_ORDER, SOURCE_KEY
from cardsieve.settings import FeatureSettings
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.features import LiveHistoryTables
from cardsieve.streaming.ingestion import Ingestion, message_key
from cardsieve.streaming.runner import Schedule, deduplicate_stream_by_key, run_stream

logger = logging.getLogger(__name__)


def stream_transaction_scores(
    transactions: DataFrame, model: ModelVersion, log: Table, config: Schedule
) -> None:
    """Log one prediction for each row of a stream of processed transactions."""
    model.require_inputs(transactions)
    input_df = transactions.select("id", "transaction_hash", *model.model.inputs)
    run_stream(
        input_df,
        lambda batch, label: log_predictions(model.score(batch), model, log, label),
        config,
    )


def stream_message_scores(
    messages: DataFrame,
    model: ModelVersion,
    log: Table,
    rejects: Table,
    config: Schedule,
) -> None:
    """Log one prediction per valid message and write invalid ones to `rejects`. Redeliveries are not rescored."""
    validated = (
        decode_and_validate(messages)
        .select(
            "numbers.*",
            *source_columns(MESSAGE_KEY),
            transaction_hash("numbers").alias("transaction_hash"),
            "reason",
            payload_if_rejected(),
        )
        .drop("is_fraud")
    )
    model.require_inputs(validated)

    def write_batch(batch: DataFrame, label: str) -> None:
        rejects.append(to_reject_rows(batch, SOURCE_KEY, "payload"), label)
        log_predictions(
            model.score(batch.filter(F.col("reason").isNull())), model, log, label
        )

    existing_keys = [
        table.stream_everything().select(message_key()) for table in (log, rejects)
    ]
    run_stream(
        deduplicate_stream_by_key(validated, message_key(), [], existing_keys),
        write_batch,
        config,
    )


def stream_end_to_end(
    messages: DataFrame,
    model: ModelVersion,
    warehouse: Warehouse,
    config: Schedule,
    settings: FeatureSettings = FeatureSettings(),
) -> None:
    """Load each batch of messages into the raw, processed and feature tables, then score it and log the predictions.

    After every batch, the feature store matches a batch build of the processed table. A late transaction is scored
    with its point-in-time history, and the later transactions it affects are recomputed and rescored, so a
    transaction's latest log entry is also independent of batch boundaries. Already processed records are skipped.
    """
    processed, features, log = map(
        warehouse.table,
        (schemas.PROCESSED_WITH_LINEAGE, schemas.FEATURE_STORE, schemas.INFERENCE_LOGS),
    )
    ingestion = Ingestion(
        *map(warehouse.table, (schemas.RAW, schemas.MESSAGE_REJECTS)),
        also_stored=[processed],
    )
    histories = LiveHistoryTables(warehouse, settings)

    # Backfill the histories with rows processed by other jobs.
    if not (
        backfill_df := processed.read().filter(
            F.col("id") >= histories.first_unseen_id()
        )
    ).isEmpty():
        with histories.insert(backfill_df, None) as features_df:
            features.upsert(features_df)

    def write_batch(batch: DataFrame, label: str) -> None:
        # Ingestion enforces a superset of the strict processing rules, so its rows need no further validation.
        raw_df = ingestion.store(batch, label).rows.withColumnRenamed("id", "raw_id")
        with_ids = with_increasing_ids(
            raw_df, processed.next_id(), ["created_at", *OFFSET_ORDER]
        )
        append_result = processed.append(
            with_ids.withColumn("transaction_hash", transaction_hash()), label
        )
        if not append_result.count:
            return
        if append_result.rows.filter(has_history(settings)).isEmpty():
            logger.warning(
                "no transaction of this batch names a user; pool unknown users to give them a history"
            )
        with histories.insert(append_result.rows, label) as features_df:
            features.upsert(features_df, label)
            log_predictions(model.score(features_df), model, log, label)

    run_stream(ingestion.arrivals(messages), write_batch, config)
