"""Small synthetic tables with far more skew, ties, missing values and edge cases than real data."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal
from pathlib import Path

from cardsieve import schemas
from cardsieve.schemas import PCA_FIELDS, RECORD_FIELDS, WIRE_FIELDS
from tests.support import timestamp_at, make_csv_line, payload, write_table

_EDGE_CASE_CELLS = (
    "",
    " ",
    "NaN",
    "abc",
    "1d",
    "0x1p3",
    "Infinity",
    "1e999",
    "٣",
    "-1",
    "-0.001",
    "2",
    "0.9",
    "1.0",
    "+1",
    "007",
    ".5",
    "5.",
    "1.005",
    "2e23",
    "9999999999.995",
    " 0\t",
    "1E-5",
)
_EDGE_CASE_JSON_VALUES = (
    "null",
    "NaN",
    '"NaN"',
    '"abc"',
    '"1"',
    '"1.005"',
    "1.005",
    "[1]",
    '{"Time": 1}',
    "true",
    "-1",
    "2",
    "0.9",
    "1.0",
    "1e10",
    "2e23",
    None,
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-01-06",
    " 2024-01-07T23:30:00-02:00\t",
    "2024-01-05 10:00:00.25",
    "2024-02-30 10:00:00",
    "2024-01-05T24:00:00",
)


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(5)
    raw_rows = _make_raw_rows(rng)
    processed_rows = _make_processed_rows(rng, raw_rows)
    for table, rows in (
        (schemas.RAW, raw_rows),
        (schemas.PROCESSED, processed_rows),
        (schemas.STAGED, _make_staged_rows(rng, raw_rows)),
        (schemas.CSV_LINES, _make_csv_lines(rng)),
        (schemas.TOPIC_MESSAGES, _make_messages(rng)),
        (schemas.LABEL_REPORTS, _make_label_reports(rng)),
        (schemas.INFERENCE_LOGS, _make_inference_logs(rng)),
        (schemas.INFERENCE_REQUESTS, _make_inference_requests(rng)),
        (schemas.MODEL_REGISTRY, _make_registry_rows()),
        (schemas.MODEL_ARTIFACTS, _make_model_artifacts()),
        (schemas.MODEL_REGISTRATIONS, _make_registrations(rng)),
        (schemas.BRANCH_TRANSACTIONS, processed_rows[50:]),
        (schemas.BRANCH_FEATURES, _make_feature_store_rows(processed_rows[:-50])),
    ):
        write_table(output_dir, table, rng.sample(rows, len(rows)))


def _random_user_id(rng: random.Random) -> int | None:
    return rng.choice([7, 7, 7, None, rng.randrange(20), rng.randrange(20)])


def _random_hash(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot", "hot", None, *(f"h{rng.randrange(300)}" for _ in range(3))]
    )


def _random_timestamp(rng: random.Random):
    return rng.choice(
        [
            timestamp_at(days=21),
            timestamp_at(days=rng.randrange(35)),
            timestamp_at(days=20, hours=rng.randrange(60)),
        ]
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _make_raw_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(40):
        values = {
            "time": float(i - 3),
            **dict.fromkeys(PCA_FIELDS, 0.5),
            "amount": Decimal(20),
            "is_fraud": 0,
        }
        variants = [
            {},
            {"is_fraud": 1},
            {"v3": math.nan},
            {"v3": 0.0},
            {"v4": math.inf},
            {"v5": 2e23},
            {"v6": 9e-4},
        ]
        for j, overrides in enumerate(rng.sample(variants, 4)):
            rows.append(
                {
                    "id": f"raw-{i}-{j}",
                    **values,
                    **overrides,
                    "created_at": _random_timestamp(rng),
                    "user_id": _random_user_id(rng),
                }
            )
    return rows


def _make_processed_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = []
    for i in range(600):
        created_at = rng.choice(
            [
                None,
                *[timestamp_at(hours=i * 1.4)] * 4,
                _random_timestamp(rng),
                timestamp_at(days=21),
            ]
        )
        pca_values = {name: round(rng.gauss(0, 1), 1) for name in PCA_FIELDS}
        overrides = {
            "v1": rng.choice(
                [None, math.nan, math.inf, -math.inf, rng.random(), rng.random()]
            ),
            "v2": 0.1,
            "v3": None,
            "v4": (
                rng.random()
                if created_at and created_at >= timestamp_at(days=21)
                else None
            ),
            "v5": (
                rng.random()
                if created_at and created_at < timestamp_at(days=21)
                else None
            ),
            "v6": 1 + rng.randrange(3) * 1e-12,
        }
        amount = rng.choice(
            [0.0, 0.0, 10.0, 100.0, round(rng.expovariate(0.02), 2), 5000.0]
        )
        values = {
            "time": float(i),
            **pca_values,
            **overrides,
            "amount": amount,
            "is_fraud": int(rng.random() < 0.3),
        }
        if i < 30:
            values = {
                name: float(raw_rows[i + 20][name]) for name in schemas.NUMERIC_FIELDS
            } | {"is_fraud": 0}
            created_at = None
        rows.append(
            {
                "id": i * 3 - 50,
                **values,
                "transaction_hash": _random_hash(rng),
                "created_at": created_at,
                "user_id": _random_user_id(rng),
            }
        )
    return rows


def _make_staged_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = []
    for row_id in range(400):
        cells = {
            name: str(raw_rows[0 if row_id % 3 == 0 else rng.randrange(60)][name])
            for name in RECORD_FIELDS
        }
        if row_id % 3 == 1:
            cells[rng.choice(["time", "v9", "amount", "amount", "is_fraud"])] = (
                rng.choice([None, *_EDGE_CASE_CELLS])
            )
        memo = rng.choice([None, "", " a  b　", "a  b"])
        rows.append(
            {
                "row_id": row_id,
                **cells,
                "user_id": _random_user_id(rng),
                "created_at": rng.choice(_EDGE_CASE_TIMESTAMPS),
                "memo": memo,
            }
        )
    return rows


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    required_header = ",".join(WIRE_FIELDS)
    headers = [
        f"{required_header},user_id,created_at,memo",
        f'{required_header},Amount,"odd, ""name""",memo',
        f" {required_header} ,user_id,created_at",
        required_header.replace("Class", "class"),
        f'{required_header},"broken',
        None,
    ]
    lines = [(9, 1, required_header)]
    for file_id, header in enumerate(headers):
        lines += [(file_id, 1, header)] if header else []
        for line_no in range(2, 250 if file_id == 0 else 30):
            overrides = {
                rng.choice(["Time", "V9", "Amount", "Class"]): rng.choice(
                    [*_EDGE_CASE_CELLS, '"3"', '"1,5"']
                )
            }
            extra_cells = [
                rng.choice(["7", "7", "+8", "7.0", ""]),
                rng.choice(_EDGE_CASE_TIMESTAMPS) or "",
                rng.choice(['"a,""b"""', "é\\", 'a"b', "x,y"]),
            ]
            line = ",".join(
                [
                    make_csv_line(rng.randrange(90), **rng.choice([overrides, {}])),
                    *extra_cells[: rng.choice([0, 2, 2, 3])],
                ]
            )
            lines.append((file_id, line_no, rng.choice([line] * 20 + ["", "1,2"])))
    return lines


def _make_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for offset in range(300):
        overrides = {
            rng.choice(["Time", "V9", "Amount", "Class"]): rng.choice(
                _EDGE_CASE_JSON_VALUES
            )
        }
        extra_fields = {
            "user_id": rng.choice(["7", "7", "8", '"7"', "7.0", None]),
            "memo": rng.choice([None, '"NaN \\" NaN"']),
        }
        text = payload(
            rng.randrange(150), **rng.choice([overrides, {}]), **extra_fields
        )
        text = rng.choice(
            [text] * 30
            + [
                None,
                "",
                "null",
                f"[{text}]",
                text[:-9],
                f"{text} x",
                text.replace(",", ",\n"),
            ]
        )
        messages.append(
            (
                rng.choice([0, 0, 1]),
                offset,
                timestamp_at(hours=offset + rng.choice([0, 0, -30])),
                text,
            )
        )
    return _with_duplicates(rng, messages)


def _make_label_reports(rng: random.Random) -> list[tuple]:
    return _with_duplicates(
        rng,
        [
            (
                report_id,
                _random_hash(rng),
                rng.choice([0, 1, 1, 2, None]),
                _random_timestamp(rng),
            )
            for report_id in range(300)
        ],
    )


def _make_inference_logs(rng: random.Random) -> list[dict]:
    return [
        {
            "id": log_id,
            "transaction_hash": _random_hash(rng),
            "model_name": rng.choice(
                ["fraud_detector"] * 6 + ["Fraud_Detector", "unknown"]
            ),
            "model_version": rng.choice(["v9", "v9", "v9", "v10", "v0"]),
            "prediction": rng.choice([0, 0, 1, 1, 2, None]),
            "score": rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    0.3,
                    1.0,
                    -2.0,
                    *(round(rng.random(), 3) for _ in range(9)),
                ]
            ),
            "probability": rng.choice(
                [
                    None,
                    "[0.25, 0.75]",
                    "[1]",
                    "[]",
                    "[0.5, 0.6]",
                    '["0.5", 0.5]',
                    "[1, null]",
                    "{}",
                ]
            ),
            "features": rng.choice(
                [
                    None,
                    "{}",
                    "[1]",
                    json.dumps(
                        {
                            "v1": None,
                            "v3": 1,
                            "v7": "0.5",
                            "V8": 1,
                            "v9": [1],
                            "amount": rng.choice([0, 10.0, 99.5]),
                        }
                    ),
                ]
            ),
            "predicted_at": _random_timestamp(rng),
            "created_at": timestamp_at(days=40),
        }
        for log_id in range(900)
    ]


def _make_inference_requests(rng: random.Random) -> list[tuple]:
    def make_request(request_id: int) -> tuple:
        model_name = rng.choice(["a", "a", "A", "untimed"])
        latency = rng.choice(
            [None, math.nan, math.inf]
            + ([] if model_name == "untimed" else [0.005, 10.0, 11.0, rng.random()])
        )
        return (
            request_id,
            model_name,
            rng.choice(["1", None]),
            _random_timestamp(rng),
            rng.choice([None, 0, 5]),
            latency,
            rng.random() < 0.3,
        )

    return _with_duplicates(
        rng, [make_request(request_id) for request_id in range(200)]
    )


def _make_registry_rows() -> list[tuple]:
    versions = [
        ("fraud_detector", "v10", 3),
        ("fraud_detector", "v9", 21),
        ("fraud_detector", "v1", 25),
        ("Fraud_Detector", "v9", 21),
    ]
    versions += [
        (name, "1", 0)
        for name in ("forest_scorer", "history_scorer", "ranker", "flagger", "clear")
    ]
    return [
        (
            row_id,
            name,
            version,
            f"{name}/{version}",
            "{}" if row_id % 2 else None,
            version == "v10",
            timestamp_at(days=day),
            timestamp_at(days=day),
        )
        for row_id, (name, version, day) in enumerate(versions)
    ]


def _make_model_artifacts() -> list[tuple]:
    terms = [("v1", 1.5), ("v3", 2.0), ("v7", -0.75), ("amount", 0.001)]
    history_terms = [
        ("rolling_amount_mean", 0.001),
        ("historical_fraud_rate", 2.0),
        ("day_of_week", 0.1),
        ("v1", 1.0),
    ]
    nodes = [
        (0, 2, None, None, None, None, 0.9),
        (0, 0, "v1", 0.0, 1, 2, None),
        (0, 1, "amount", 10.0, 3, 2, None),
        (0, 3, None, None, None, None, 0.125),
        (5, 0, None, None, None, None, 0.25),
    ]
    return [
        ("fraud_detector/v9", "logistic", -0.51, terms, []),
        ("fraud_detector/v10", "logistic", -1.01, terms[1:], []),
        ("history_scorer/1", "logistic", -1.01, history_terms, []),
        ("forest_scorer/1", "forest", 0.0, [], nodes),
        ("ranker/1", "margin", 0.26, terms, []),
        ("flagger/1", "label", -0.26, terms, []),
        ("clear/1", "one_class", 1.0, [], []),
    ]


def _make_registrations(rng: random.Random) -> list[tuple]:
    def make_registration(row_id: int) -> tuple:
        name = rng.choice(["fraud_detector", "fraud_detector ", "é"])
        version = rng.choice(["v9", "v9", "v10", "v11", None])
        path = rng.choice([f"path/{row_id}"] * 5 + [None])
        metadata = rng.choice([None, f'{{"n": {row_id}}}'])
        return (
            row_id,
            name,
            version,
            path,
            metadata,
            rng.choice([True, False, None]),
            timestamp_at(days=rng.randrange(3)),
        )

    return _with_duplicates(rng, [make_registration(row_id) for row_id in range(60)])


def _make_feature_store_rows(transactions: list[dict]) -> list[dict]:
    rng = random.Random(6)
    rows = [
        {
            **row,
            "transaction_hash": rng.choice(
                [row["transaction_hash"]] * 4 + ["hot ", "HOT"]
            ),
            "amount_log1p": rng.choice(
                [
                    None,
                    math.nan,
                    math.log1p(row["amount"]) + rng.choice([0, 1e-11, 1e-6]),
                ]
            ),
            "amount_category": rng.choice(["Low", "low", "Medium ", "High"]),
            "rolling_tx_count": rng.choice([0, 5, None]),
            "processing_ts": _random_timestamp(rng),
        }
        for row in transactions
    ]
    return _with_duplicates(rng, rows)
