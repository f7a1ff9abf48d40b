"""A weakly supervised text quality classifier that needs no labelled data.

Heuristic labeling functions vote on each text or abstain. Using only their agreement across the corpus,
expectation-maximisation estimates how each function votes on good and bad texts. The resulting label model maps
a text's votes to the probability that it is good. These soft labels train a linear scorer over hashed words and
word shapes, which generalises to texts on which every labeling function abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from cardsieve.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from cardsieve.llm.sampling import MAX_SAMPLE_BYTES, bounded_sample, collect_texts
from cardsieve.llm.texts import TextBlock, build_byte_table, mix_hashes

# Distinct vote patterns are collected to the driver, and n labeling functions can produce up to 3**n of them.
MAX_LABELING_FUNCTIONS = 12

_NUM_FEATURES = 2**18
_BATCH_ROWS = 128
_TRAINING_CONFIG = TrainingConfig(rank=0, epochs=10, rate=2.0, weight_penalty=0.01)

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if byte >= 0x80 or character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character in b".,;:'\"()-?":
        return _PUNCTUATION
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SYMBOL


_BYTE_CLASS_TABLE = build_byte_table(_classify_byte)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic with two SQL predicates on `text` and `compute_text_metrics` columns. Abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# These assume space-delimited languages. Each kind of low-quality text triggers several functions, and the label
# model relies on that agreement.
LABELING_FUNCTIONS = (
    LabelingFunction("length", "words < 8"),
    LabelingFunction("symbols", "symbol_share > 0.06"),
    LabelingFunction("shouting", "capital_share > 0.4"),
    LabelingFunction("stutter", "stutter_share > 0.2"),
    LabelingFunction(
        "repetition", "distinct_pair_share < 0.5", "distinct_pair_share > 0.8"
    ),
    LabelingFunction("plain_words", "plain_word_share < 0.7", "plain_word_share > 0.9"),
    LabelingFunction(
        "function_words",
        "short_word_share < 0.08",
        "short_word_share BETWEEN 0.2 AND 0.7",
    ),
    LabelingFunction("fluency", "fluent_pair_share < 0.5", "fluent_pair_share > 0.75"),
)

_METRIC_COLUMNS = (
    "symbol_share",
    "capital_share",
    "stutter_share",
    "distinct_pair_share",
    "plain_word_share",
    "short_word_share",
    "fluent_pair_share",
)


class _Tokens:
    """The whitespace-delimited tokens of a text block, with their hashes and first and last byte classes."""

    def __init__(self, block: TextBlock) -> None:
        self.block = block
        self.kinds = block.mapped(_BYTE_CLASS_TABLE)
        words = block.words(self.kinds != _SPACE)
        self.rows = words.owners
        self.counts = words.counts
        self.sizes = words.ends - words.starts
        self.hashes = block.hashes(words.starts, words.ends)
        self.first, self.last = self.kinds[words.starts], self.kinds[words.ends - 1]
        self.follows = np.diff(self.rows, prepend=-1) == 0
        self.stutters = self.follows & (self.hashes == np.roll(self.hashes, 1))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using zero for the first token of each text."""
        return np.roll(values, 1) * self.follows

    def measures(self) -> dict:
        def word_fraction(rows: np.ndarray) -> np.ndarray:
            return np.bincount(rows, minlength=len(self.block)) / np.maximum(
                self.counts, 1
            )

        def byte_fraction(byte_class: int) -> np.ndarray:
            counts = np.diff(
                np.searchsorted(
                    np.flatnonzero(self.kinds == byte_class), self.block.bounds
                )
            )
            return counts / np.maximum(np.diff(self.block.bounds), 1)

        is_plain = (self.first <= _UPPER) & (
            (self.last == _LOWER) | (self.last == _PUNCTUATION)
        )
        bigram_keys = np.sort(
            self.rows << 32 | mix_hashes(self.previous(self.hashes)) ^ self.hashes
        )
        return {
            "words": self.counts,
            "symbol_share": byte_fraction(_SYMBOL),
            "capital_share": byte_fraction(_UPPER),
            "stutter_share": word_fraction(self.rows[self.stutters]),
            "distinct_pair_share": word_fraction(
                bigram_keys[np.diff(bigram_keys, prepend=-1) > 0] >> 32
            ),
            "plain_word_share": word_fraction(self.rows[is_plain]),
            "short_word_share": word_fraction(
                self.rows[is_plain & (self.sizes <= 3) & ~self.stutters]
            ),
            "fluent_pair_share": word_fraction(
                self.rows[is_plain & ~self.previous(~is_plain) & ~self.stutters]
            ),
        }

    def features(self) -> SparseRows:
        """Build hashed features: relative frequencies of words, word shapes and shape bigrams, plus a length bucket."""
        shapes = (self.first.astype(np.uint32) * 8 + self.last) * 2 + self.stutters
        sized_shapes = shapes << 8 | np.minimum(self.sizes, 4).astype(np.uint32)
        length_buckets = np.log2(self.counts + 1).astype(np.uint32)
        hashes = mix_hashes(
            np.concatenate(
                [
                    self.hashes,
                    sized_shapes,
                    shapes << 16 | self.previous(shapes),
                    length_buckets,
                ]
            )
        )
        rows = np.concatenate([self.rows] * 3 + [np.arange(len(self.block))])
        values = np.concatenate(
            [1 / self.counts[self.rows]] * 3 + [np.ones(len(self.block))]
        )
        return SparseRows(
            len(self.block), rows, (hashes % _NUM_FEATURES).astype(np.intp), values
        )


@dataclass(frozen=True)
class QualityModel:
    labellers: tuple[LabelingFunction, ...]
    votes: LabelModel
    scorer: FactorizationMachine

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function's votes, keyed by name."""
        return dict(
            zip((lf.name for lf in self.labellers), self.votes.accuracies().tolist())
        )

    def scores(self, block: TextBlock) -> np.ndarray:
        tokens = _Tokens(block)
        return self.scorer.probabilities(tokens.features()) * (tokens.counts > 0)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the word count `words` and the following ratios, all 0 for a null or blank text.

    Fractions of bytes: `symbol_share` and `capital_share`. Fractions of words: `stutter_share` (repeats of the
    previous word), `distinct_pair_share` (distinct bigrams), `plain_word_share` (prose-like words),
    `short_word_share` (prose-like words of up to three bytes) and `fluent_pair_share` (prose-like words that
    follow a different prose-like word).
    """
    schema = ", ".join(["words long", *(f"{name} double" for name in _METRIC_COLUMNS)])
    return with_struct_fields(
        docs, map_text_blocks(lambda block: _Tokens(block).measures(), schema)
    )


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_rows: int = 8_000,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Fit the label model on the votes for all `docs`, then train the scorer on a sample of the documents.

    The sample has at most `max_rows` texts and is cut off once it reaches `max_bytes`.
    """
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there must be between 1 and {MAX_LABELING_FUNCTIONS} labellers"
        )
    texts = docs.select("doc_id", sanitized_text().alias("text"))

    def compute_votes(df: DataFrame) -> DataFrame:
        return compute_text_metrics(df).select(
            "text", F.array(*(lf.vote() for lf in labeling_functions)).alias("votes")
        )

    def to_vote_matrix(votes: pa.ChunkedArray) -> np.ndarray:
        return np.array(votes.to_pylist(), int).reshape(-1, len(labeling_functions))

    pattern_counts = compute_votes(texts).groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        to_vote_matrix(pattern_counts["votes"]), pattern_counts["count"].to_numpy()
    )

    sample = collect_texts(compute_votes(bounded_sample(texts, max_rows)), max_bytes)
    batches = []
    for offset in range(0, sample.num_rows, _BATCH_ROWS):
        batch = sample.slice(offset, _BATCH_ROWS)
        features = _Tokens(TextBlock(batch["text"].combine_chunks())).features()
        batches.append(
            (features.compact(), label_model.posteriors(to_vote_matrix(batch["votes"])))
        )
    return QualityModel(
        tuple(labeling_functions),
        label_model,
        fit_factorization_machine(batches, _NUM_FEATURES, _TRAINING_CONFIG),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is good prose. It is 0 for a null or blank text.

    Identical texts get identical scores. A model fitted on an empty table scores every non-blank text 0.5.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        map_text_blocks(
            lambda block: {"score": broadcast_model.value.scores(block)}, "score double"
        ),
    )
