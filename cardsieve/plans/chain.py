"""End-to-end pipeline from CSV exports to the feature store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from cardsieve import schemas
from cardsieve.operators.exports import check_headers
from cardsieve.operators.histories import resolve_history_settings
from cardsieve.plans.accounting import RunCounts
from cardsieve.plans.feature_store import load_features
from cardsieve.plans.processing import process_strict
from cardsieve.plans.publishing import publish_exports
from cardsieve.settings import FeatureSettings
from cardsieve.sources.topic import Topic
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.ingestion import Ingestion
from cardsieve.streaming.runner import Schedule

STAGES = ("publish", "ingest", "process", "features")


@dataclass(frozen=True)
class Pipeline:
    """Four-stage incremental pipeline. Each stage reads the previous stage's output and writes only new records.

    An interrupted run can therefore be resumed by running either the remaining stages or all of them.

    Attributes:
        read_lines: Returns the export lines. Only called if the publish stage runs.
        now: Default load timestamp for records that do not have one.
        share_if_userless: Use a single shared history for all records if none of them has a user id.
    """

    read_lines: Callable[[], DataFrame]
    topic: Topic
    warehouse: Warehouse
    settings: FeatureSettings = FeatureSettings()
    now: datetime | None = None
    share_if_userless: bool = True

    def run(self, stages: Sequence[str] = STAGES) -> list[RunCounts]:
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
        stage_runners = zip(
            STAGES, (self.publish, self.ingest, self.process, self.features)
        )
        return [run_stage() for stage, run_stage in stage_runners if stage in stages]

    def publish(self) -> RunCounts:
        rejects_table, rejected_files_table = map(
            self.warehouse.table, (schemas.EXPORT_REJECTS, schemas.REJECTED_EXPORTS)
        )
        lines_df = self.read_lines()
        rejected_files_table.append_unseen(
            check_headers(lines_df).filter("NOT accepted"), ["file_id"]
        )
        return publish_exports(lines_df, self.topic, rejects_table, self.now)

    def ingest(self) -> RunCounts:
        raw_table, rejects_table = map(
            self.warehouse.table, (schemas.RAW, schemas.MESSAGE_REJECTS)
        )
        ingestion = Ingestion(
            raw_table, rejects_table, use_stated_time=True, order=schemas.SOURCE_KEY
        )
        return ingestion.run(
            self.topic.subscribe(), Schedule(self.warehouse.checkpoint("ingest"))
        )

    def process(self) -> RunCounts:
        processed_table, rejects_table = map(
            self.warehouse.table, (schemas.PROCESSED_WITH_LINEAGE, schemas.RAW_REJECTS)
        )
        return process_strict(
            self.warehouse.table(schemas.RAW).read(),
            processed_table,
            rejects_table,
            self.now,
        )

    def features(self) -> RunCounts:
        processed_table, store_table = map(
            self.warehouse.table,
            (schemas.PROCESSED_WITH_LINEAGE, schemas.FEATURE_STORE),
        )
        settings = (
            resolve_history_settings(self.settings, processed_table.read())
            if self.share_if_userless
            else self.settings
        )
        return load_features(
            processed_table.read(), store_table, settings, self.now
        ).counts
