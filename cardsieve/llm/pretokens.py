"""Tokenization with a pre-token cache, so that each distinct pre-token is encoded only once.

A BPE tokenizer splits a text into pre-tokens, roughly words and runs of punctuation, and never merges across
them. This module splits texts into pieces only where the bytes guarantee such a boundary. In ambiguous cases,
such as between a non-ASCII letter and a comma, the pre-tokens stay in one piece for the tokenizer to split, so
the token ids always match the tokenizer's own output.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardsieve.llm.texts import TextBlock, as_list, to_binary_array, build_byte_table

TOKEN_ID_DTYPE = np.dtype("<u4")
# At this block size, most pre-tokens occur several times per block.
BLOCK_BYTES = 2 * 2**20

_MAX_CACHED_BYTES = 48
_PRETOKENS_PER_CALL = 2048

# The split pattern of word-level BPE tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result whether applied per piece or to the whole text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BLANK, _BREAK, _UNSURE, _ALPHANUMERIC, _PUNCTUATION, _VISIBLE = range(6)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isspace():
        return _BLANK if byte == ord(" ") else _BREAK
    if ord("!") <= byte <= ord("~"):
        return _ALPHANUMERIC if bytes([byte]).isalnum() else _PUNCTUATION
    return _VISIBLE if byte >= 0xC0 and byte not in _WHITESPACE_LEAD_BYTES else _UNSURE


_BYTE_CLASS_TABLE = build_byte_table(_classify_byte)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PretokenEncoder:
    """Encoder backed by a `tokenizers` file, caching at most `cache_pieces` encoded pre-tokens per worker.

    No special tokens are added, and nothing is truncated or padded. If the tokenizer's splitting rules are not
    recognised, texts are encoded whole, which is slower but gives the same ids.
    """

    def __init__(self, path: str, cache_pieces: int = 400_000) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.cache_pieces = cache_pieces
        self.cache: dict[bytes, bytes] = {}
        config = json.loads(self.definition)
        self.can_cut = _supports_local_splitting(config)
        self.added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the block's dictionary-encoded pieces in order, and each text's offsets into them."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        if self.can_cut:
            byte_classes = block.mapped(_BYTE_CLASS_TABLE)
            before = byte_classes[:-1]
            after = byte_classes[1:]
            is_last_space = (before <= _BREAK) & (after >= _ALPHANUMERIC)
            is_boundary[:-2] = is_last_space
            is_boundary[1:-1] |= is_last_space & (before == _BREAK)
            is_boundary[1:-1] |= (before >= _ALPHANUMERIC) & (after <= _BREAK)
            is_boundary[1:-1] |= (before == _ALPHANUMERIC) & (after == _PUNCTUATION)
            for token in self.added_tokens:
                for match in re.finditer(re.escape(token), block.data):
                    # Occurrences may overlap, so also suppress splits for one token length past the match.
                    is_boundary[
                        max(match.start() - 1, 0) : match.end() + len(token)
                    ] = False
        is_boundary[block.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(
            block.data, offsets
        ).dictionary_encode(), np.searchsorted(offsets, block.bounds)

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode distinct pieces, returning the token ids of each as `TOKEN_ID_DTYPE` bytes."""
        encoded = list(map(self.cache.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indexes in batched(cache_misses, _PRETOKENS_PER_CALL):
            if len(self.cache) + len(indexes) > self.cache_pieces:
                # Frequent pieces tend to be cached early, so evict the newest entries first.
                for piece in list(
                    islice(reversed(self.cache), len(indexes) + self.cache_pieces // 8)
                ):
                    del self.cache[piece]
            for index, ids in zip(
                indexes, self._tokenize([pieces[index] for index in indexes])
            ):
                encoded[index] = ids
                if (
                    len(pieces[index]) <= _MAX_CACHED_BYTES
                    and len(self.cache) < self.cache_pieces
                ):
                    self.cache[pieces[index]] = ids
        return encoded

    def encode(self, block: TextBlock) -> pa.Array:
        """Return the token ids of each text as `TOKEN_ID_DTYPE` bytes."""
        pieces, offsets = self.split(block)
        encoded_dictionary = pa.array(
            self.encode_pieces(as_list(pieces.dictionary)), pa.large_binary()
        )
        ids = TextBlock(encoded_dictionary.take(pieces.indices))
        return to_binary_array(ids.data, ids.bounds[offsets])

    def _tokenize(self, pieces: Sequence[bytes]) -> list[bytes]:
        texts = [piece.decode() for piece in pieces]
        if not self.can_cut:
            encodings = (
                self.tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


def _supports_local_splitting(config: dict) -> bool:
    """Return whether every split made by `PretokenEncoder.split` is a known pre-token boundary for the tokenizer."""
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if config["model"].get("dropout") or any(
        token[flag] for token in config["added_tokens"] for flag in flags
    ):
        return False
    normalizer = config["normalizer"]
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return normalizer is None
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
            return pattern == _WORD_PATTERN and all(
                step in _LOCAL_NORMALIZERS for step in steps
            )
    return False
