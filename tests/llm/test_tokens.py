from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm import queries
from cardsieve.llm.packing import assemble_sequences, pack_segments
from cardsieve.llm.pretokens import PretokenEncoder, resolve_tokenizer_path
from cardsieve.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from cardsieve.llm.texts import TextBlock
from cardsieve.llm.token_counts import TokenCountTable, count_tokens
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    stored,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x7f\x85\xa0  　​",
    *"aZé7٣.,'=<|>_-«€漢İΣ🙂̸́",
    *("  ", "'s", "'LL", "the", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> PretokenEncoder:
    return PretokenEncoder(resolve_tokenizer_path(name), cache_pieces=40)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_sequences_are_gapless(segments: list, sequence_length: int) -> None:
    spans = sorted(
        (segment.sequence_id * sequence_length + segment.offset, segment.length)
        for segment in segments
    )
    assert [start for start, _ in spans] == [0, *accumulate(size for _, size in spans)][
        :-1
    ]
    assert all(
        0 <= segment.offset < segment.offset + segment.length <= sequence_length
        for segment in segments
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_pretoken_encoding_matches_reference_token_ids(name, texts):
    encoded = encoder(name).encode(TextBlock(pa.array(texts))).to_pylist()
    assert list(map(unpacked, encoded)) == [
        reference_token_ids(name, text) for text in texts
    ]
    assert encoder(name).can_cut and len(encoder(name).cache) <= 40


def test_unsupported_pretokenizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(definition))
    encoded = PretokenEncoder(str(path)).encode(
        TextBlock(pa.array(["one, two\nthree"]))
    )
    assert (
        unpacked(encoded[0].as_py())
        == Tokenizer.from_file(str(path)).encode("one, two\nthree").ids
    )


def test_token_count_lookup_matches_only_stored_pretokens():
    pretokens = [b"%d" % number for number in range(3_000)] + [b"a", b"a\0", b"x" * 15]
    token_counts = [number % 16 for number in range(len(pretokens))]
    table = TokenCountTable(pa.array(pretokens), token_counts)
    unknown_pretokens = [b"3000", b"a\0\0", b"x" * 16, b"x" * 271]
    assert (
        table.look_up(pa.array(pretokens + unknown_pretokens)).tolist()
        == token_counts + [-1] * 4
    )


def test_token_count_query_matches_reference_without_shuffle(spark, sample_dir):
    counts_df = queries.document_token_counts(spark, str(sample_dir))
    reference_counts = [
        (row, len(reference_token_ids(COUNTING_TOKENIZER, row["text"])))
        for row in stored(sample_dir, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 1024)
        for row, num_tokens in reference_counts
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table_pieces", [0, 50])
def test_edge_case_token_counts_are_independent_of_lookup_table_size(
    odd_docs, table_pieces
):
    docs_df = with_conflicting_columns(odd_docs, "n_tokens", "lot")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER), table_pieces
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sort_rows(expected)


def test_packing_query_includes_every_token_exactly_once(spark, sample_dir):
    segments = queries.packed_pieces(spark, str(sample_dir)).collect()
    assert_sequences_are_gapless(segments, 4096)
    token_ids_by_doc = {
        row["doc_id"]: [*reference_token_ids(PACKING_TOKENIZER, row["text"]), 2]
        for row in stored(sample_dir, "documents")
    }
    doc_offsets = dict.fromkeys(token_ids_by_doc, 0)
    for segment in sorted(segments):
        token_ids = np.array(token_ids_by_doc[segment.doc_id], "<u4")
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        doc_offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : doc_offsets[segment.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    docs_df = with_conflicting_columns(odd_docs, "offset", "partition", "ids")
    segments_df = pack_segments(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=2,
        sequence_length=1_000,
    )
    assert_sequences_are_gapless(segments_df.drop("ids").collect(), 1_000)
    restored = defaultdict(list)
    for sequence in (
        assemble_sequences(segments_df, 0, 1_000)
        .orderBy("sequence_id")
        .toArrow()
        .to_pylist()
    ):
        for segment in sequence["boundaries"]:
            doc_start = (
                sequence["sequence_id"] * 1_000 + segment["offset"] - segment["start"]
            )
            restored[doc_start, segment["doc_id"]] += sequence["input_ids"][
                segment["offset"] :
            ][: segment["length"]]
    expected = [
        (doc_id, [*reference_token_ids(PACKING_TOKENIZER, text), 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (doc_id, ids) for (_, doc_id), ids in restored.items()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("empty_documents", "last"), [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2, 2, 2, 2])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_documents, last
):
    docs_df = create_documents_df(
        spark, [(doc_id, "") for doc_id in range(empty_documents)]
    )
    sequences_df = assemble_sequences(
        pack_segments(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 2, 8), 9, 8
    )
    assert [row.input_ids for row in sequences_df.orderBy("sequence_id").collect()] == [
        [2] * 8,
        last,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        count_tokens(no_docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )
    assert (
        assemble_sequences(
            pack_segments(no_docs, resolve_tokenizer_path(PACKING_TOKENIZER), 2), 0
        ).collect()
        == []
    )
