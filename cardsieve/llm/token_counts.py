"""Exact token counts without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact table that is
broadcast once. The rest go through a per-worker cache, and only cache misses reach the tokenizer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    sanitized_text,
    with_struct_fields,
)
from cardsieve.llm.pretokens import BLOCK_BYTES, TOKEN_ID_DTYPE, PretokenEncoder
from cardsieve.llm.sampling import bounded_sample
from cardsieve.llm.texts import TextBlock, as_list, iter_block_slices

# A key is the zero-padded pre-token followed by a length byte. Longer pre-tokens are too rare to store.
_KEY_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenCountTable:
    """An open-addressing hash table that maps short pre-tokens to token counts, using 17 bytes per slot.

    Full keys are stored, so hash collisions cannot produce a wrong result.
    """

    def __init__(self, pretokens: pa.Array, token_counts: Sequence[int]) -> None:
        self.bits = (2 * len(pretokens) + 1).bit_length()
        self.keys = np.zeros((2, 2**self.bits), np.uint64)
        self.lengths = np.full(2**self.bits, -1, np.int8)
        keys = _pack_keys(pretokens)
        token_counts = np.asarray(token_counts, np.int8)
        pending = np.arange(len(pretokens))
        slots = self._home(keys)
        while len(pending):
            can_insert = np.zeros(len(pending), bool)
            can_insert[np.unique(slots, return_index=True)[1]] = True
            can_insert &= self.lengths[slots] < 0
            self.keys[:, slots[can_insert]] = keys[:, pending[can_insert]]
            self.lengths[slots[can_insert]] = token_counts[pending[can_insert]]
            pending = pending[~can_insert]
            slots = (slots[~can_insert] + 1) % len(self.lengths)

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        keys = _pack_keys(pretokens)
        token_counts = np.full(len(pretokens), -1)
        pending = np.arange(len(pretokens))
        slots = self._home(keys)
        while len(pending):
            hit = (self.keys[0, slots] == keys[0, pending]) & (
                self.keys[1, slots] == keys[1, pending]
            )
            token_counts[pending[hit]] = self.lengths[slots[hit]]
            keep_probing = ~hit & (self.lengths[slots] >= 0)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self.lengths)
        return token_counts

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys[0] * _HASH_MULTIPLIER
        return (
            (mixed ^ (mixed >> 32) ^ keys[1]) * _HASH_MULTIPLIER >> (64 - self.bits)
        ).astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_table_entries: int = 250_000,
    sample_rows: int = 5_000,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`: the full text's UTF-8 size and its token count under a `tokenizers` file.

    Both are 0 for a null or empty text. A special token that appears literally in a text counts as one token.
    Duplicate rows are each counted.

    Args:
        max_table_entries: Maximum number of pre-tokens in the broadcast table.
        sample_rows: Maximum number of rows sampled to select them. Neither limit affects the counts.
    """
    encoder = PretokenEncoder(tokenizer_path)
    broadcast_lookups = broadcast_with_code(
        docs.sparkSession,
        (
            build_token_count_table(docs, encoder, max_table_entries, sample_rows),
            encoder,
        ),
    )

    def count_block_tokens(block: TextBlock) -> dict:
        table, worker_encoder = broadcast_lookups.value
        pretokens, bounds = worker_encoder.split(block)
        token_counts = table.look_up(pretokens.dictionary)
        misses = token_counts < 0
        encoded = worker_encoder.encode_pieces(
            as_list(pretokens.dictionary.filter(misses))
        )
        token_counts[misses] = (
            np.fromiter(map(len, encoded), np.int64) // TOKEN_ID_DTYPE.itemsize
        )
        prefix_sums = np.cumulative_sum(
            token_counts[pretokens.indices.to_numpy()], include_initial=True
        )
        return {
            "n_bytes": np.diff(block.bounds),
            "n_tokens": np.diff(prefix_sums[bounds]),
        }

    return with_struct_fields(
        docs,
        map_text_blocks(
            count_block_tokens, "n_bytes long, n_tokens long", block_bytes=BLOCK_BYTES
        ),
    )


def build_token_count_table(
    docs: DataFrame, encoder: PretokenEncoder, max_table_entries: int, sample_rows: int
) -> TokenCountTable:
    """Build a lookup table of the `max_table_entries` most frequent short pre-tokens in a sample of `docs`."""

    def select_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[bytes] = Counter()
        for batch in batches:
            for rows in iter_block_slices(batch["text"], BLOCK_BYTES):
                pretokens, _ = encoder.split(TextBlock(batch["text"][rows]))
                counts = zip(
                    as_list(pretokens.dictionary),
                    np.bincount(pretokens.indices).tolist(),
                )
                frequencies.update(
                    {
                        pretoken: count
                        for pretoken, count in counts
                        if len(pretoken) < _KEY_BYTES
                    }
                )
                if len(frequencies) > 2 * max_table_entries:
                    frequencies = Counter(
                        dict(frequencies.most_common(max_table_entries))
                    )
        top_pretokens = [
            pretoken for pretoken, _ in frequencies.most_common(max_table_entries)
        ]
        token_counts = [
            len(ids) // TOKEN_ID_DTYPE.itemsize
            for ids in encoder.encode_pieces(top_pretokens)
        ]
        yield pa.record_batch(
            {
                "piece": pa.array(top_pretokens, pa.binary()),
                "length": pa.array(token_counts, pa.int8()),
            }
        )

    sample = bounded_sample(
        docs.select("doc_id", sanitized_text().alias("text")), sample_rows
    )
    table = (
        sample.select("text")
        .mapInArrow(select_top_pretokens, "piece binary, length byte")
        .toArrow()
    )
    return TokenCountTable(table["piece"].combine_chunks(), table["length"].to_numpy())


def _pack_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into two 64-bit words. Oversized pre-tokens get a length that matches no stored key."""
    block = TextBlock(pretokens)
    sizes = np.diff(block.bounds)
    padded = np.frombuffer(block.data + bytes(_KEY_BYTES), np.uint8)
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
        block.bounds[:-1]
    ]
    keys *= np.arange(_KEY_BYTES) < sizes[:, None]
    keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys.view(np.uint64).T
