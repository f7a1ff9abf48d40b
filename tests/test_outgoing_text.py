"""Tests for serializing JSON messages and Prometheus samples for downstream systems."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd

from cardsieve import schemas
from cardsieve.operators.requests import build_prometheus_samples
from cardsieve.queries.ingestion import encode_messages
from cardsieve.schemas import RECORD_FIELDS, WIRE_FIELDS
from tests.support import timestamp_at, create_df, collect_sorted_tuples


def test_raw_records_round_trip_through_json_messages(spark, either_dir):
    raw_pdf = pd.read_parquet(either_dir / "raw_transactions.parquet").sort_values("id")
    messages_pdf = pd.DataFrame(
        json.loads(text)
        for _, text in collect_sorted_tuples(encode_messages(spark, str(either_dir)))
    )
    assert list(messages_pdf.columns) == [*WIRE_FIELDS, "user_id"]
    np.testing.assert_array_equal(
        messages_pdf.astype(float), raw_pdf[[*RECORD_FIELDS, "user_id"]].astype(float)
    )


def test_prometheus_samples_aggregate_across_versions_and_escape_model_names(spark):
    model_name = 'a"b\\c\nd'
    requests = [
        (1, model_name, "1", timestamp_at(), 5, 0.25, False),
        *[(2, model_name, None, timestamp_at(), 5, 11.0, True)] * 2,
        (3, model_name, "1", timestamp_at(), 5, None, False),
    ]
    lines = {
        line
        for (line,) in collect_sorted_tuples(
            build_prometheus_samples(
                create_df(spark, schemas.INFERENCE_REQUESTS, requests)
            ),
            "line",
        )
    }
    model_label = r'model="a\"b\\c\nd"'
    assert len(lines) == 4 + 15
    assert lines >= {
        f"fraud_inference_requests_total{{{model_label}}} 3.0",
        f"fraud_inference_errors_total{{{model_label}}} 1.0",
        f"fraud_inference_latency_seconds_count{{{model_label}}} 2.0",
        f"fraud_inference_latency_seconds_sum{{{model_label}}} 11.25",
        f'fraud_inference_latency_seconds_bucket{{{model_label},le="0.1"}} 0.0',
        f'fraud_inference_latency_seconds_bucket{{{model_label},le="0.25"}} 1.0',
        f'fraud_inference_latency_seconds_bucket{{{model_label},le="+Inf"}} 2.0',
    }
