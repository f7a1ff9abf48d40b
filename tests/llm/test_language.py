from __future__ import annotations

import math

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.language import (
    LanguageModel,
    CharNgramHasher,
    fit_language_model,
    identify_language,
    filter_by_language,
    fit_kernel_ridge,
    presence_kernel,
)
from tests.llm.samples import (
    create_documents_df,
    held_out,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
RARE_SYLLABLES = "szö gyá zsu cse bü".split()


@pytest.fixture(scope="module")
def model(spark):
    common_rows = [
        (doc_id, generate_text(doc_id, 40), "common") for doc_id in range(400)
    ]
    rare_rows = [
        (doc_id, generate_text(doc_id, 40, RARE_SYLLABLES), "rare")
        for doc_id in range(5)
    ]
    edge_case_rows = [
        (None, generate_text(1, 40), "common"),
        (1, None, "mute"),
        (2, "123", "mute"),
        (3, "unlabelled words", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(
                spark,
                LABELLED_DOCUMENT_SCHEMA,
                common_rows + rare_rows + edge_case_rows,
            ),
            "lot",
        ),
        max_rows=60,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: held_out(doc_id) for doc_id in true_labels
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        return {
            text[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(text) - n + 1)
        }

    packed_features = np.packbits(
        CharNgramHasher(hash_bits=20).presence(["The CAT, the hat!", "1 thé cats"]),
        axis=1,
    )
    ngrams_a = extract_ngrams(" the cat the hat ")
    ngrams_b = extract_ngrams(" thé cats ")
    similarity = len(ngrams_a & ngrams_b) / math.sqrt(len(ngrams_a) * len(ngrams_b))
    assert presence_kernel(packed_features, packed_features) == pytest.approx(
        np.array([[1, similarity], [similarity, 1]])
    )


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks():
    hasher = CharNgramHasher()
    targets = np.eye(2)[np.arange(20) % 2]
    train_features, test_features = (
        hasher.presence([generate_text(seed, 10) for seed in seeds])
        for seeds in (range(20), range(20, 25))
    )
    packed_train = np.packbits(train_features, axis=1)
    fitted_model = LanguageModel(
        hasher,
        ("a", "b"),
        fit_kernel_ridge(packed_train, targets, landmarks=20, ridge=0.1),
    )
    dual_coefs = np.linalg.solve(
        presence_kernel(packed_train, packed_train) + 0.1 * np.eye(20), targets
    )
    assert fitted_model.outputs(test_features) == pytest.approx(
        presence_kernel(np.packbits(test_features, axis=1), packed_train) @ dual_coefs,
        abs=1e-4,
    )


def test_learns_rare_language_and_rejects_unknown_script(spark, model):
    rows = [
        (1, generate_text(999, 30)),
        (2, generate_text(999, 30, RARE_SYLLABLES)),
        (3, "совсем другой алфавит"),
        (4, "12 + 3"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "document"
    )
    assert model.languages == ("common", "rare")
    assert sorted(
        filter_by_language(docs, model).select("doc_id", "score").collect()
    ) == [(1, "mine"), (2, "mine")]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["rare"]).collect()
    ] == [2]


def test_handles_edge_case_rows(odd_docs, model):
    predictions = (
        identify_language(with_conflicting_columns(odd_docs, "lang_pred"), model)
        .drop("text")
        .collect()
    )
    assert len(predictions) == odd_docs.count()
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {1, 2, 3, None}
    assert [row.lang_pred for row in predictions if row.doc_id == 4] == ["common"]


def test_model_fitted_on_empty_input_predicts_undetermined(
    spark, odd_docs, no_docs, model
):
    empty_model = fit_language_model(create_df(spark, LABELLED_DOCUMENT_SCHEMA, []))
    assert identify_language(odd_docs, empty_model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
    assert identify_language(no_docs, model).collect() == []
