"""PII detection and masking tests. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import crf, personal_data, queries
from cardsieve.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_tagger,
    label_by_patterns,
    mask_personal_data,
)
from cardsieve.llm.personal_patterns import (
    TRIGGER_PATTERN,
    EMAIL,
    PII_KINDS,
    is_plausible,
    find_validated_spans,
)
from cardsieve.llm.tagger import Tagger, tags_to_spans, text_to_symbols, spans_to_tags
from tests.llm.samples import (
    LONG_TEXT,
    create_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df

PII_VALUES = (
    "kim.lee7@mail.example.org",
    "192.0.2.17",
    "4111111111111111",
    "+1 (202) 555-0143",
    "198.51.100.204",
)
FRAGMENTS = [
    *"@@..-+ (a_é٣",
    "0",
    "1",
    "25",
    "256",
    "007",
    "b.c",
    "1.2.3",
    "4111 1111",
    "1111-1111",
    *PII_VALUES,
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int(char)
            for i, digit in enumerate(digits[::-1])
            for char in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


def plain_spans(text: str) -> list[tuple]:
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda value, digits: True,
        r"[0-9]+(\.[0-9]+){3}": lambda value, digits: max(map(int, value.split(".")))
        <= 255,
        r"[0-9]([ -]?[0-9])+": lambda value, digits: 13 <= len(digits) <= 19
        and is_luhn_valid(digits),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda value, digits: 9 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {PII_VALUES[i % len(PII_VALUES)]} {generate_text(-i, 30)}.",
        )
        for i in range(100)
    ]
    malformed_rows = [
        (None, [("ip", 0, 5)]),
        ("short", [None, ("ip", 3, 99), ("name", 0, 2), (None, None, None)]),
        ("", None),
    ]
    labelled_df = label_by_patterns(create_documents_df(spark, rows)).drop("doc_id")
    return fit_tagger(
        labelled_df.union(
            create_df(spark, f"text string, spans {SPANS_SCHEMA}", malformed_rows)
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_validated_spans(text) == plain_spans(text)


def test_handles_long_near_matches():
    assert (
        find_validated_spans("a" * 10**6 + "@" + "1" * 10**6 + " +1" + "(" * 10**6)
        == []
    )
    assert find_validated_spans("0" * 10**5 + "1.2.3.4") == [(1, 0, 10**5 + 7)]


def test_query_returns_all_regex_spans_and_none_for_clean_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    results = queries.personal_data_spans(spark, str(sample_dir)).collect()
    assert len(results) == len(texts) and sum(row.n_card for row in results) > 0
    for row in results:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{PII_KINDS[kind]}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in range(len(PII_KINDS))
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_tagger_detects_formats_missed_by_regexes(spark, tagger):
    values = {
        "email": "mika [at] lota [dot] ne",
        "ip": "203[.]0[.]113[.]9",
        "card": "4012.8888.8888.1881",
    }
    values["phone"] = "(415) 555-0199"
    assert not any(map(plain_spans, values.values()))
    rows = [
        (1, " talo mine ".join(["", *values.values(), ""])),
        (2, "talo 4012.8888.8888.1882 on 2024-01-05 mine"),
    ]
    masked_df = mask_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows), "spans"), tagger
    ).orderBy("doc_id")
    expected = [
        " talo mine ".join(["", *(f"<{kind}>" for kind in values), ""]),
        rows[1][1],
    ]
    assert masked_df.select("text", "spans").collect() == [
        (text, "mine") for text in expected
    ]


@pytest.mark.parametrize(
    ("before", "tagged", "expected"),
    [
        (
            "write to kim.lee7 ",
            "[at] example [dot] org",
            ["kim.lee7 [at] example [dot] org"],
        ),
        ("write to kim", " @ example.org", ["kim @ example.org"]),
        ("kim", "(at)example.org", ["kim(at)example.org"]),
        ("write to ", "kim [at] example.org", ["kim [at] example.org"]),
        ("follow ", "@kim.lee", []),
        ("192.0.2.17 ", "[at] example.org", []),
        ("here: ", "[at] example.org", []),
        ("", "[at] example.org", []),
    ],
)
def test_email_span_starting_at_separator_extends_to_local_part(
    before, tagged, expected
):
    text = before + tagged
    new_spans = personal_data._filter_new_spans(
        text, [(EMAIL, len(before), len(text))], find_validated_spans(text)
    )
    assert [text[start:end] for _, start, end in new_spans] == expected


def test_spans_are_not_split_at_window_boundaries(tagger):
    texts = [
        f"{generate_text(7, 200)[:offset]} {PII_VALUES[offset % len(PII_VALUES)]} {generate_text(offset, 20)}"
        for offset in range(280, 340)
    ]
    matches_reference = [
        spans == plain_spans(text)
        for text, spans in zip(texts, tagger.find_spans(texts))
    ]
    assert np.mean(matches_reference) > 0.95


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "[at]", "(at)", "[at)", "(dot)", "٣" * 9]),
        max_size=8,
    ).map("".join)
)
def test_every_plausible_value_matches_trigger_pattern(value):
    assert TRIGGER_PATTERN.search(value) or not any(
        is_plausible(kind, value) for kind in range(len(PII_KINDS))
    )


def test_skips_decoding_windows_without_triggers(spark, tagger):
    window_count = spark.sparkContext.accumulator(0)

    class CountingTagger(Tagger):
        def emissions(self, symbols):
            window_count.add(symbols.shape[1])
            return super().emissions(symbols)

    clean_text = "talo mine " * 6_415
    docs = create_documents_df(
        spark,
        [
            (1, f"{clean_text}203[.]0[.]113[.]9 {clean_text}"),
            (2, clean_text),
            (2, clean_text),
            (3, None),
            (None, ""),
        ],
    )
    results = find_personal_data(
        docs.coalesce(1), CountingTagger(**vars(tagger))
    ).collect()
    assert [row.spans for row in results] == [
        [("ip", len(clean_text), len(clean_text) + 17)],
        [],
        [],
        [],
        [],
    ]
    assert 1 <= window_count.value <= 3


def test_span_across_many_windows_is_decoded_in_one_extra_batch():
    batch_sizes = []

    class AlwaysInsideTagger(Tagger):
        def emissions(self, symbols):
            batch_sizes.append(symbols.shape[1])
            return np.broadcast_to(
                np.arange(3.0)[:, None], (len(symbols), 3, symbols.shape[1])
            )

    stub_tagger = AlwaysInsideTagger(
        **vars(Tagger.untrained(1, 2, 2, np.random.default_rng(0)))
    )
    assert stub_tagger.find_spans(
        ["a" * 16_000 + "@" + "a" * 15_999, "a" * 999], cue=TRIGGER_PATTERN
    ) == [[(0, 0, 32_000)], []]
    assert batch_sizes == [1, 99]


@pytest.mark.parametrize(("window", "margin"), [(384, 32), (24, 10)])
def test_trigger_prefilter_keeps_all_spans_containing_triggers(tagger, window, margin):
    def decode_all_windows(text):
        stride = window - 2 * margin
        padded = " " * margin + text + " " * window
        symbols = np.array(
            [
                text_to_symbols(padded[start : start + window])
                for start in range(0, len(text) + 1, stride)
            ]
        )
        decoded = crf.decode_best_paths(tagger.emissions(symbols.T), tagger.transitions)
        return tags_to_spans(decoded[margin:-margin].T.ravel()[: len(text)])

    values = (
        *PII_VALUES,
        "mikatalomine [at] lota [dot] ne",
        "kim(at)example.org",
        "(415) 555-0199",
    )
    texts = [
        f"{generate_text(7, 200)[:offset]} {values[offset % len(values)]} {generate_text(offset, 90)}"
        for offset in range(295, 325)
    ]
    texts += ["", " ", "🙂@", *values]
    for text, actual in zip(
        texts, tagger.find_spans(texts, window, margin, TRIGGER_PATTERN)
    ):
        expected = decode_all_windows(text)
        assert (
            {span for span in expected if TRIGGER_PATTERN.search(text, *span[1:])}
            <= set(actual)
            <= set(expected)
        )


def test_handles_edge_case_rows_and_span_at_end_of_long_text(spark, odd_docs, tagger):
    docs = odd_docs.union(
        create_documents_df(
            spark,
            [
                (8, f"🙂{LONG_TEXT} {PII_VALUES[1]}"),
                (9, "4111111111111111@example.org"),
            ],
        )
    )
    results = find_personal_data(
        with_conflicting_columns(docs, "masked_text"), tagger
    ).collect()
    assert len(results) == docs.count()
    assert {
        row.doc_id: (row.spans, row.masked_text[-7:])
        for row in results
        if row.spans or row.masked_text
    } == {
        8: (
            [("ip", len(LONG_TEXT) + 2, len(LONG_TEXT) + 12)],
            LONG_TEXT[-2:] + " <ip>",
        ),
        9: ([("email", 0, 28), ("card", 0, 16)], "<email>"),
    }


def test_falls_back_to_regexes_without_training_labels(spark, no_docs):
    untrained_tagger = fit_tagger(label_by_patterns(no_docs))
    assert find_personal_data(no_docs, untrained_tagger).collect() == []
    assert find_personal_data(
        create_documents_df(spark, [(1, PII_VALUES[1])]), untrained_tagger
    ).first().spans == [("ip", 0, 10)]


def test_adjacent_spans_round_trip_through_tags():
    spans = [(0, 0, 2), (0, 2, 3), (3, 3, 6), (1, 8, 10)]
    assert tags_to_spans(spans_to_tags(spans, 10)) == spans


@pytest.mark.parametrize("lead", [0, 5])
def test_decoding_matches_brute_force_best_path(lead):
    rng = np.random.default_rng(lead)
    emissions = rng.normal(size=(5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += lead
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (
        crf.decode_best_paths(emissions, transitions).T.tolist()
        == paths[path_scores.argmax(axis=0)].tolist()
    )


@pytest.mark.parametrize(
    "name", ["embedding", "gates", "output", "output_bias", "transitions"]
)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(random.Random(name).getrandbits(32))
    params = {
        key: param + rng.normal(0, 0.2, param.shape)
        for key, param in vars(Tagger.untrained(2, 3, 2, rng)).items()
    }
    symbols = rng.integers(0, 129, (7, 4))
    tags = rng.integers(0, 5, (7, 4))
    delta = rng.normal(0, 1e-7, params[name].shape)
    loss_plus, loss_minus = (
        Tagger(**params | {name: params[name] + step}).gradients(symbols, tags)[0]
        for step in (delta, -delta)
    )
    gradient = getattr(Tagger(**params).gradients(symbols, tags)[1], name)
    assert (gradient * delta).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )
