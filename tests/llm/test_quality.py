from __future__ import annotations

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.label_model import ABSTAIN, fit_label_model
from cardsieve.llm.quality import (
    LabelingFunction,
    fit_quality_model,
    compute_text_metrics,
    score_quality,
)
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)


def test_query_predictions_match_unseen_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")
    }
    scored_rows = [
        row
        for row in queries.quality_scores(spark, str(sample_dir)).collect()
        if row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.97
        )


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.random(50_000) < 0.7
    votes = (
        true_labels[:, None] == (rng.random((len(true_labels), 5)) < accuracies)
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posteriors(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.03
    )


def test_model_classifies_texts_where_all_labeling_functions_abstain(spark):
    # The spam text is synthetic.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 10) + " win cash jackpot bonus" * (doc_id % 3 == 0),
        )
        for doc_id in range(300)
    ]
    labeling_functions = [
        LabelingFunction(word, f"contains(text, '{word}')", "words = 10")
        for word in ("win", "cash")
    ]
    model = fit_quality_model(
        create_documents_df(spark, rows),
        [*labeling_functions, LabelingFunction("noise", "hash(text) % 2 = 0", "true")],
    )
    unseen_docs = create_documents_df(
        spark, [(1, "jackpot bonus kalo jackpot"), (2, generate_text(1_000, 12))]
    )
    assert [
        row.score > 0.5
        for row in score_quality(unseen_docs, model).orderBy("doc_id").collect()
    ] == [False, True]
    assert model.accuracies()["win"] > 0.95 > 0.65 > model.accuracies()["noise"]


def test_text_metrics_match_hand_computed_values(spark):
    metrics = (
        compute_text_metrics(create_documents_df(spark, [(1, "an an an Owl, flew $$")]))
        .drop("doc_id", "text")
        .first()
    )
    assert metrics == pytest.approx(
        (6, 2 / 21, 1 / 21, 2 / 6, 5 / 6, 5 / 6, 1 / 6, 3 / 6)
    )


def test_handles_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "words", "votes")
    scored_rows = (
        score_quality(docs, fit_quality_model(docs)).select("doc_id", "score").collect()
    )
    assert len(scored_rows) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score == 0} == {1, 2, 3, None}
    assert len({score for doc_id, score in scored_rows if doc_id == 5}) == 1


def test_handles_empty_input(odd_docs, no_docs):
    model = fit_quality_model(no_docs)
    assert score_quality(no_docs, model).collect() == []
    assert {
        row.score for row in score_quality(odd_docs, model).select("score").collect()
    } == {0, 0.5}
