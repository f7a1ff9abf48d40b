"""Language identification with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized so that a
text's similarity to itself is 1. Each language gets a one-vs-rest kernel ridge regression. The regressions are
restricted to the span of a few landmark texts (the Nyström method), so training solves one small linear system
and scoring is a matrix product.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    sanitized_text,
    with_struct_fields,
)
from cardsieve.llm.sampling import oversampling_fraction, sampling_key
from cardsieve.llm.texts import TextBlock, as_list

UNDETERMINED = "und"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_MATMUL = 32
_BYTES_PER_MATMUL = 128
_EXCERPT_LENGTHS = (8, 16, 32, 64, 128, 256)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes a text's n-grams of up to `max_length` characters into `2**hash_bits` binary features.

    Text is lowercased, and each run of characters other than letters and combining marks collapses to one space.
    """

    max_length: int = 4
    hash_bits: int = 15

    @cached_property
    def _characters(self) -> np.ndarray:
        """Lookup table mapping each code point to its normalized code point."""
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        normalized = np.full_like(code_points, _SPACE)
        for match in regex.finditer(
            r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
        ):
            normalized[match.start() : match.end()] = [
                ord(letter.lower()[0]) for letter in match.group()
            ]
        return normalized

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a binary feature matrix with one row per text. Texts without letters get an all-zero row."""
        features = np.zeros((len(texts), 2**self.hash_bits), bool)
        for row, text in zip(features, texts):
            if any(map(str.isalpha, text)):
                for hashes in self._hashes(text):
                    row[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True
        return features

    def _hashes(self, text: str) -> Iterator[np.ndarray]:
        code_points = self._characters.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        )
        in_word = code_points != _SPACE
        code_points = code_points[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        hashes = code_points * _HASH_MULTIPLIER
        yield hashes
        for offset in range(1, self.max_length):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            yield hashes


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose `weights` are the normalized landmark features times their regression coefficients.

    Precomputing this product gives the same scores as evaluating the kernel between every text and every landmark.
    """

    spectrum: CharNgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return each text's regression score per language: about 1 for its own language and 0 for the others."""
        values = features.astype(np.float32)
        return values @ self.weights * _inverse_norms(values.sum(axis=1))

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            features = self.spectrum.presence(texts[start : start + _TEXTS_PER_MATMUL])
            for has_letter, scores in zip(features.any(axis=1), self.outputs(features)):
                if has_letter and self.languages:
                    yield self.languages[scores.argmax()], min(
                        max(float(scores.max()), 0.0), 1.0
                    )
                else:
                    yield UNDETERMINED, 0.0


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 2_000,
    landmarks: int = 512,
    ridge: float = 0.01,
    hasher: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Train on the `text` and `lang` columns of at most `max_rows` rows, sampled about equally from each language.

    Rows with a null language or no letters are ignored. The sample is augmented with a short excerpt of each text
    so that the model also handles short inputs. `doc_id` is only used for sampling.
    """

    def extract_features(block: TextBlock) -> dict:
        texts = as_list(block.texts)
        variants = {"whole": texts, "excerpt": list(map(_sample_excerpt, texts))}
        return {
            name: list(map(bytes, np.packbits(hasher.presence(variant_texts), axis=1)))
            for name, variant_texts in variants.items()
        }

    sample_df = _sample_balanced_by_language(labelled_df, max_rows)
    table = (
        with_struct_fields(
            sample_df, map_text_blocks(extract_features, "whole binary, excerpt binary")
        )
        .drop("text")
        .toArrow()
    )
    features = np.frombuffer(
        b"".join(as_list(table["whole"]) + as_list(table["excerpt"])), np.uint8
    )
    features = features.reshape(-1, 2**hasher.hash_bits // 8)
    labels = np.array(2 * as_list(table["lang"]), object)
    has_features = features.any(axis=1)
    languages, class_ids = np.unique(labels[has_features], return_inverse=True)
    weights = fit_kernel_ridge(
        features[has_features], np.eye(len(languages))[class_ids], landmarks, ridge
    )
    return LanguageModel(hasher, tuple(languages), weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its regression `score`, clipped to [0, 1].

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Scripts not seen in training score close to 0.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict(block: TextBlock) -> dict:
        return dict(
            zip(
                ("lang_pred", "score"),
                zip(*broadcast_model.value.predict(as_list(block.texts))),
            )
        )

    return with_struct_fields(
        docs, map_text_blocks(predict, "lang_pred string, score double")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows classified as one of `languages` (default: all trained) with at least `min_score`."""
    predictions_df = identify_language(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return predictions_df.filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    ).select("document.*")


def presence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel between the rows of two bit-packed feature matrices."""
    shared_counts = np.zeros((len(left), len(right)))
    for left_chunk, right_chunk in zip(
        _iter_unpacked_chunks(left), _iter_unpacked_chunks(right)
    ):
        shared_counts += left_chunk @ right_chunk.T
    return shared_counts * _packed_inverse_norms(left) * _packed_inverse_norms(right).T


def fit_kernel_ridge(
    packed_features: np.ndarray, targets: np.ndarray, landmarks: int, ridge: float
) -> np.ndarray:
    """Fit a kernel ridge regression using evenly spaced landmarks and return the weights for each binary feature."""
    landmark_rows = packed_features[
        np.linspace(
            0,
            len(packed_features),
            min(landmarks, len(packed_features)),
            endpoint=False,
            dtype=int,
        )
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        presence_kernel(landmark_rows, landmark_rows)
    )
    # Duplicate landmarks produce near-zero eigenvalues. Drop them to avoid amplifying rounding errors.
    is_nonzero = eigenvalues > 1e-6
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = presence_kernel(packed_features, landmark_rows) @ whitening
    ridge_weights = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    coefficients = whitening @ ridge_weights * _packed_inverse_norms(landmark_rows)
    return np.vstack(
        [chunk.T @ coefficients for chunk in _iter_unpacked_chunks(landmark_rows)]
    ).astype(np.float32)


def _inverse_norms(counts: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(counts, 1))[:, None]


def _packed_inverse_norms(packed_features: np.ndarray) -> np.ndarray:
    return _inverse_norms(np.bitwise_count(packed_features).sum(axis=1))


def _iter_unpacked_chunks(packed_features: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, packed_features.shape[1], _BYTES_PER_MATMUL):
        yield np.unpackbits(
            packed_features[:, start : start + _BYTES_PER_MATMUL], axis=1
        ).astype(np.float32)


def _sample_excerpt(text: str) -> str:
    text_hash = zlib.crc32(text.encode())
    length = _EXCERPT_LENGTHS[text_hash % len(_EXCERPT_LENGTHS)]
    start = text_hash // len(_EXCERPT_LENGTHS) % max(len(text) - length, 1)
    return text[start : start + length]


def _sample_balanced_by_language(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest rank within their language, estimated as sampling key times language row count."""
    df = labelled_df.select(
        "doc_id",
        sanitized_text().alias("text"),
        F.col("lang").cast("string").alias("lang"),
    )
    counts_df = (
        df.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
    )
    keyed_df = df.withColumn("lot", sampling_key()).join(F.broadcast(counts_df), "lang")
    rank = F.col("lot") * F.col("count")
    return (
        keyed_df.filter(rank < oversampling_fraction(max_rows, 1))
        .orderBy(rank)
        .limit(max_rows)
        .select("lang", "text")
    )
