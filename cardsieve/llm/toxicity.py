"""Toxicity scores from a factorization machine over hashed terms.

A term is a lowercased word or a word prefix that approximates its stem. The model's pairwise interactions
can learn that two terms are toxic only in combination, such as a word for vermin and the name of a group.

A term's feature value has two components. The first is normalized by text length, so that thousands of benign words
cannot add up to a high score. The second is a toxicity weight estimated from the labels. It is not normalized, so
that a single insult is not diluted in a long text, and it grows with term frequency by at most a factor of two.

Toxic texts tend to contain many insults, so a model trained only on full texts learns to require several. The
training data is therefore augmented with random word dropout, which makes each insult predictive on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    sanitized_text,
    with_struct_fields,
)
from cardsieve.llm.sampling import (
    MAX_SAMPLE_BYTES,
    bounded_sample,
    collect_texts,
    bottom_k_sample,
)
from cardsieve.llm.texts import TextBlock, to_binary_array, build_byte_table

_WORD_BYTE_TABLE = build_byte_table(
    lambda byte: byte >= 0x80 or bytes([byte]).isalnum()
)
_STEM_BYTES = (4, 6, 8)
_BATCH_ROWS = 128
# Fraction of words kept in each word-dropout variant of a training text.
_WORD_KEEP_RATES = (1.0, 0.5, 0.25)
# Critical value of the likelihood-ratio test: a term unrelated to the label exceeds it with probability ~0.001.
_CHI_SQUARED_THRESHOLD = 10.8


def count_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and frequency of each term in each text, sorted by hash."""
    block = TextBlock(pc.utf8_lower(block.texts))
    words = block.words(block.mapped(_WORD_BYTE_TABLE).view(bool))
    starts = [words.starts]
    ends = [words.ends]
    rows = [words.owners]
    for stem_bytes in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > stem_bytes)
        starts.append(words.starts[longer_words])
        ends.append(starts[-1] + stem_bytes)
        rows.append(rows[0][longer_words])
    pairs = block.hashes(np.concatenate(starts), np.concatenate(ends)).astype(
        np.int64
    ) << 31 | np.concatenate(rows)
    pairs, term_freqs = np.unique(pairs, return_counts=True)
    return (pairs >> 31).astype(np.uint32), pairs & (2**31 - 1), term_freqs


@dataclass(frozen=True)
class Vocabulary:
    """A model's sorted term hashes and the toxicity weight (`evidence`) of each term."""

    hashes: np.ndarray
    evidence: np.ndarray

    def encode(self, block: TextBlock) -> SparseRows:
        hashes, rows, term_freqs = count_terms(block)
        length_norms = 1 / np.sqrt(np.maximum(np.bincount(rows), 1), dtype=np.float32)
        starts = np.searchsorted(hashes, self.hashes)
        counts = np.searchsorted(hashes, self.hashes, side="right") - starts
        columns = np.repeat(np.arange(len(counts)), counts)
        matched_indices = (
            np.arange(len(columns)) + (starts + counts - np.cumsum(counts))[columns]
        )
        rows = rows[matched_indices]
        tf_weights = 2 - 2 / (term_freqs[matched_indices] + 1)
        return SparseRows(
            len(block),
            rows,
            columns,
            length_norms[rows] + tf_weights * self.evidence[columns],
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: Vocabulary
    machine: FactorizationMachine

    def scores(self, block: TextBlock) -> np.ndarray:
        return self.machine.probabilities(self.terms.encode(block))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = MAX_SAMPLE_BYTES,
    max_terms: int = 100_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on `docs` joined by `doc_id` to the `labels` whose `toxic` value is 0 or 1.

    Null ids and other label values are ignored. Texts are deduplicated, and conflicting labels are averaged.

    Args:
        max_rows, max_bytes: Maximum number and total size of the labelled texts collected for training.
        max_terms: Maximum vocabulary size, which bounds the size of the broadcast model.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    valid_labels = bounded_sample(
        valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)"), max_rows
    )
    labelled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(valid_labels), "doc_id"
    )
    sample = collect_texts(
        bottom_k_sample(
            labelled_docs.groupBy("text").agg(F.avg("toxic").alias("toxic")), max_rows
        ),
        max_bytes,
    )
    return fit_toxicity_on_texts(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), max_terms, config
    )


def fit_toxicity_on_texts(
    texts: pa.Array, targets: np.ndarray, max_terms: int, config: TrainingConfig
) -> ToxicityModel:
    slices = [
        slice(start, start + _BATCH_ROWS) for start in range(0, len(texts), _BATCH_ROWS)
    ]
    vocabulary = _build_vocabulary(
        [(texts[rows], targets[rows]) for rows in slices], max_terms
    )
    rng = np.random.default_rng(0)
    batches = [
        (
            vocabulary.encode(
                _apply_word_dropout(TextBlock(texts[rows]), keep_rate, rng)
            ).compact(),
            targets[rows],
        )
        for rows in slices
        for keep_rate in _WORD_KEEP_RATES
    ]
    return ToxicityModel(
        vocabulary, fit_factorization_machine(batches, len(vocabulary.hashes), config)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic.

    Null, empty and fully out-of-vocabulary texts get the model's base rate. Identical texts get identical scores.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        map_text_blocks(
            lambda block: {"score": broadcast_model.value.scores(block)}, "score double"
        ),
    )


def _apply_word_dropout(
    block: TextBlock, keep_rate: float, rng: np.random.Generator
) -> TextBlock:
    """Keep each word with probability `keep_rate` and replace the rest with spaces."""
    words = block.words(block.mapped(_WORD_BYTE_TABLE).view(bool))
    segment_bounds = np.union1d(words.starts, block.bounds)
    keep_mask = np.repeat(
        rng.random(len(segment_bounds) - 1) < keep_rate, np.diff(segment_bounds)
    )
    masked_bytes = np.where(keep_mask, np.frombuffer(block.data, np.uint8), ord(" "))
    return TextBlock(
        to_binary_array(masked_bytes, block.bounds).cast(pa.large_string())
    )


def _build_vocabulary(
    batches: list[tuple[pa.Array, np.ndarray]], max_terms: int
) -> Vocabulary:
    """Select the top `max_terms` terms found in at least two texts, by toxicity weight and then document frequency."""
    all_hashes = [np.empty(0, np.uint32)]
    toxic_hashes = [np.empty(0, np.uint32)]
    for texts, targets in batches:
        hashes, rows, _ = count_terms(TextBlock(texts))
        all_hashes.append(hashes)
        toxic_hashes.append(hashes[targets[rows] > 0.5])
    hashes, counts = np.unique(np.concatenate(all_hashes), return_counts=True)
    toxic_counts = np.bincount(
        np.searchsorted(hashes, np.sort(np.concatenate(toxic_hashes))),
        minlength=len(hashes),
    )
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    hashes, counts, toxic_counts = (
        values[counts > 1] for values in (hashes, counts, toxic_counts)
    )
    weights = _compute_term_toxicity(counts, toxic_counts, base_rate)
    top_indices = np.sort(np.lexsort((-counts, -weights))[:max_terms])
    return Vocabulary(hashes[top_indices], weights[top_indices].astype(np.float32))


def _compute_term_toxicity(
    counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Weight each term by how far its toxic rate exceeds `base_rate`, with shrinkage from a likelihood-ratio test."""
    rates = (toxic_counts + base_rate / 100) / (counts + 1 / 100)
    statistic = 2 * (
        toxic_counts * np.log(rates / base_rate)
        + (counts - toxic_counts) * np.log((1 - rates) / (1 - base_rate))
    )
    excess = np.maximum(rates - base_rate, 0) / (1 - base_rate)
    return (
        3
        * excess
        * (1 - _CHI_SQUARED_THRESHOLD / np.maximum(statistic, _CHI_SQUARED_THRESHOLD))
    )
