"""Batches of texts stored as one contiguous byte array, for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20

_HASH_BASE = 0x9E3779B1


def build_byte_table(map_byte: Callable[[int], int]) -> bytes:
    """Build a translation table for `TextBlock.mapped` by applying `map_byte` to every byte value."""
    return bytes(map_byte(byte) for byte in range(256))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to 32-bit values, so that each input bit affects all output bits."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 16)) * np.uint32(_HASH_BASE)
    return hashes ^ (hashes >> 16)


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, bounds: np.ndarray
) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of `data` between consecutive `bounds`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


@dataclass(frozen=True)
class WordSpans:
    """Word offsets within a block. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def runs(cls, mask: np.ndarray, bounds: np.ndarray) -> WordSpans:
        """Find the maximal runs of true values in `mask`, split at the text boundaries in `bounds`."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class TextBlock:
    """Non-null texts concatenated into one buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        binary = texts.cast(pa.large_binary())
        _, offsets, content = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.data = content[bounds[0] : bounds[-1]].to_pybytes() if content else b""
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return map(self.__getitem__, range(len(self)))

    def mapped(self, table: bytes) -> np.ndarray:
        """Return the block's bytes translated through `table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, mask: np.ndarray) -> WordSpans:
        """Find the maximal runs of bytes selected by `mask`. Runs never cross a text boundary."""
        return WordSpans.runs(mask, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 32-bit polynomial rolling hash of each byte range from prefix sums."""

        def compute_powers(base: int) -> np.ndarray:
            return np.full(len(self.data) + 1, base, np.uint32).cumprod(dtype=np.uint32)

        prefix_sums = np.zeros(len(self.data) + 1, np.uint32)
        np.cumsum(
            np.frombuffer(self.data, np.uint8) * compute_powers(_HASH_BASE)[1:],
            dtype=np.uint32,
            out=prefix_sums[1:],
        )
        return mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts])
            * compute_powers(pow(_HASH_BASE, -1, 2**32))[starts]
        )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `block_bytes` from a batch, to bound memory usage. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    # Add a fixed overhead per text, so that a block of empty texts is bounded too.
    cumulative_sizes = np.cumsum(sizes + 64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + block_bytes,
                )
            ),
        )
        yield slice(start, stop)
        start = stop
