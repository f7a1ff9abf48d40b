"""A Bloom filter over word n-grams that rules out texts with no matching n-gram in a single scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cardsieve.llm.texts import TextBlock

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_PROBES = 8


class NgramBloomFilter:
    """A Bloom filter with a fixed size of `2**hash_bits` bits. More n-grams only raise the false positive rate.

    Words in the input blocks must be separated by zero bytes.
    """

    def __init__(self, hash_bits: int = 29) -> None:
        self.hash_bits = hash_bits
        self.flags = np.zeros(2**hash_bits // 8, np.uint8)
        self.sizes: set[int] = set()

    def add(self, block: TextBlock, ngram_size: int) -> None:
        """Insert every n-gram of `ngram_size` words in the block."""
        self.sizes.add(ngram_size)
        for _, hashes in _hash_ngrams(block, {ngram_size}):
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(self.flags, *self._slots(hashes, probe))

    def suspects(self, block: TextBlock) -> np.ndarray:
        """Return whether each text might contain an inserted n-gram. There are no false negatives."""
        is_candidate = np.zeros(len(block), bool)
        for rows, hashes in _hash_ngrams(block, self.sizes):
            for probe in range(_NUM_PROBES):
                byte_indexes, bit_masks = self._slots(hashes, probe)
                is_set = self.flags[byte_indexes] & bit_masks > 0
                rows, hashes = rows[is_set], hashes[is_set]
            is_candidate[rows] = True
        return is_candidate

    def _slots(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's byte index into `flags` and its bit mask within that byte."""
        bit_indexes = _mix_hashes(_mix_hashes(hashes + probe)) >> (64 - self.hash_bits)
        return (bit_indexes >> 3).astype(np.intp), (1 << (bit_indexes & 7)).astype(
            np.uint8
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER


def _hash_ngrams(
    block: TextBlock, ngram_sizes: set[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes and hashes of all word n-grams for each size in `ngram_sizes`."""
    words = block.words(np.frombuffer(block.data, np.uint8) > 0)
    rows = words.owners
    word_hashes = block.hashes(words.starts, words.ends).astype(np.uint64)
    hashes = word_hashes
    for size in range(1, max(ngram_sizes, default=0) + 1):
        if size in ngram_sizes:
            valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :])
            yield rows[valid_starts], hashes[valid_starts]
        hashes = _mix_hashes(hashes[:-1]) + word_hashes[size:]
