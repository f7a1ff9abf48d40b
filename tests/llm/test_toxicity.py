from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import queries
from cardsieve.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    gradients,
)
from cardsieve.llm.texts import TextBlock
from cardsieve.llm.toxicity import (
    fit_toxicity_on_texts,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    create_documents_df,
    held_out,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df

LABEL_SCHEMA = "doc_id long, toxic int"

# "grobnak" is a synthetic toxic term used for testing.
DOCUMENT_ROWS = [
    (doc_id, generate_text(doc_id, 60) + " grobnak" * (doc_id % 5 == 0))
    for doc_id in range(300)
]
LABEL_ROWS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


def test_holdout_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in stored(data_dir, "labels")
        if held_out(row["doc_id"])
    }
    scored = [
        row
        for row in queries.toxicity_scores(spark, str(data_dir)).collect()
        if row.doc_id in labels
    ]
    flagged_labels = [labels[row.doc_id] for row in scored if row.predicted]
    assert all(row.held_out and row.predicted == (row.score >= 0.7) for row in scored)
    assert np.mean(flagged_labels) > 0.95 and sum(flagged_labels) > 0.9 * sum(
        labels.values()
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flipped in (False, True):
        (data_dir := tmp_path / str(flipped)).mkdir()
        labels = [
            (doc_id, toxic ^ (flipped and held_out(doc_id)))
            for doc_id, toxic in LABEL_ROWS
        ]
        pq.write_table(
            create_arrow_table(DOCUMENT_SCHEMA, DOCUMENT_ROWS),
            data_dir / "documents.parquet",
        )
        pq.write_table(
            create_arrow_table(LABEL_SCHEMA, labels), data_dir / "labels.parquet"
        )
        results.append(sorted(queries.toxicity_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1]


def test_learns_term_interactions_that_linear_model_cannot():
    # Fictional groups with XOR-style labels: each word is toxic for one group and benign for the other.
    rng = random.Random(0)
    choices = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_000)]
    groups, words = ("orks", "elfs"), ("soft", "wild")
    texts = pa.array(
        [
            f"{groups[group]} {generate_text(i, 4)} {words[word]}"
            for i, (group, word) in enumerate(choices)
        ]
    )
    targets = np.array([float(group == word) for group, word in choices])

    def compute_accuracy(rank: int) -> float:
        model = fit_toxicity_on_texts(
            texts[:800], targets[:800], 1_000, TrainingConfig(rank=rank)
        )
        return np.mean((model.scores(TextBlock(texts[800:])) > 0.5) == targets[800:])

    assert compute_accuracy(rank=4) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_learns_toxicity_from_group_and_insult_cooccurrence():
    # The group is fictional. Neither its name nor "vermin" is labeled toxic on its own.
    prefixes = ("orks vermin", "orks", "vermin", "")
    texts = pa.array(
        [f"{prefixes[i % 4]} {generate_text(i, 30)}" for i in range(1_200)]
    )
    targets = np.array([float(i % 4 == 0) for i in range(1_200)])
    model = fit_toxicity_on_texts(
        texts[:1_000], targets[:1_000], 10_000, TrainingConfig()
    )
    assert (
        np.mean((model.scores(TextBlock(texts[1_000:])) >= 0.7) == targets[1_000:])
        > 0.98
    )


def test_flags_single_repeated_insult_after_training_on_multiple_insults():
    # The insults are synthetic test data.
    rng = random.Random(1)
    insults = [f"{initial}robnak" for initial in "bcdfghjk"]
    texts = [
        " ".join([generate_text(i, 80), *rng.sample(insults, 6 * (i % 8 == 0))])
        for i in range(1_600)
    ]
    model = fit_toxicity_on_texts(
        pa.array(texts),
        np.array([float(i % 8 == 0) for i in range(1_600)]),
        10_000,
        TrainingConfig(),
    )

    def compute_scores(repeats: int) -> np.ndarray:
        unseen_texts = [
            generate_text(i, 80) + f" {word}" * repeats
            for i, word in enumerate(insults, 2_000)
        ]
        return model.scores(TextBlock(pa.array(unseen_texts)))

    assert (
        compute_scores(0).max() < 0.1
        and (compute_scores(1) < compute_scores(5)).all()
        and compute_scores(5).min() >= 0.7
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    dense = rng.random((3, 5))
    parameters = rng.normal(0, 0.5, (3, 5))
    targets = np.array([0, 1, 0.3])
    data = SparseRows(3, *np.nonzero(dense), dense.ravel())
    interactions = sum(
        parameters[1:, a] @ parameters[1:, b] * dense[:, a] * dense[:, b]
        for a, b in combinations(range(5), 2)
    )
    margins = 0.2 + dense @ parameters[0] + interactions
    assert FactorizationMachine(0.2, parameters).probabilities(data) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )

    def compute_log_loss(perturbed_parameters: np.ndarray) -> float:
        probabilities = FactorizationMachine(0.2, perturbed_parameters).probabilities(
            data
        )
        return -(
            targets * np.log(probabilities) + (1 - targets) * np.log(1 - probabilities)
        ).sum()

    delta = rng.normal(0, 1e-6, parameters.shape)
    directional_derivative = (
        gradients(0.2, parameters, data, targets)[1] * delta
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_log_loss(parameters + delta) - compute_log_loss(parameters - delta))
        / 2,
        rel=1e-4,
    )


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [*LABEL_ROWS, (None, 1), (1, None), (2, 7), (3, 1), (5, 1), (10_000, 1)],
    )
    training_df = with_conflicting_columns(
        create_documents_df(spark, DOCUMENT_ROWS).union(odd_docs), "toxic", "lot"
    )
    model = fit_toxicity_model(training_df, labels_df)
    docs_df = odd_docs.union(
        create_documents_df(
            spark, [(77, "GROBNAK!"), (78, f"{LONG_TEXT[:5_000]} grobnak")]
        )
    )
    scored = (
        score_toxicity(with_conflicting_columns(docs_df, "score"), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored
    )
    assert sorted(doc_id for doc_id, score in scored if score >= 0.7) == [77, 78]
    assert len({score for doc_id, score in scored if doc_id in (1, 2, 3)}) == 1


def test_handles_empty_training_and_scoring_inputs(spark, odd_docs, no_docs):
    model = fit_toxicity_model(no_docs, create_df(spark, LABEL_SCHEMA, []))
    assert score_toxicity(odd_docs, model).select("score").distinct().collect() == [
        (0.5,)
    ]
    assert score_toxicity(no_docs, model).collect() == []
