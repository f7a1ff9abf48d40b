"""Detect and mask personal data (PII) using regex patterns and a trained character-level tagger.

The patterns match one format per PII kind. The tagger is trained on labelled spans, augmented with other formats
and contexts, so that it detects what the patterns miss: `name [at] host [dot] org`, a phone number without its
country code, or a card number with dots. Predicted spans must still pass validation for their kind. Validation
requires a digit or an at sign, so the tagger skips passages that cannot produce a valid span.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    sanitized_text,
    with_struct_fields,
)
from cardsieve.llm.personal_patterns import (
    CARD,
    TRIGGER_PATTERN,
    EMAIL,
    IP,
    PII_KINDS,
    is_plausible,
    find_candidate_spans,
    find_validated_spans,
    extend_to_local_part,
)
from cardsieve.llm.sampling import bounded_sample, collect_texts
from cardsieve.llm.tagger import Span, Tagger, text_to_symbols, spans_to_tags, train
from cardsieve.llm.texts import TextBlock, as_list

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_EXAMPLE_LENGTH = 64
_EXAMPLES_PER_BATCH = 48
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[A-Za-z0-9]+")
# Formats of counts, versions, prices, times and dates, used as negative training examples.
_NON_PII_NUMBER_FORMATS = (
    "0",
    "00",
    "0000",
    "0.0",
    "0.00.0",
    "000.00",
    "0,000,000,000",
    "00:00",
    "0000-00-00",
    "00.00.0000",
)

TrainingExample = tuple[str, np.ndarray]


@dataclass(frozen=True)
class TaggerSettings:
    """Tagger training settings: row and byte limits for the sample, network dimensions and number of steps."""

    max_rows: int = 2_000
    max_bytes: int = 8 * 2**20
    hidden: int = 12
    embedded: int = 6
    steps: int = 700


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add a `spans` column of validated pattern matches, which can be used in place of manual labels."""

    def label_block(block: TextBlock) -> dict:
        return {
            "spans": [
                _decode_span_kinds(find_validated_spans(text))
                for text in as_list(block.texts)
            ]
        }

    return with_struct_fields(
        docs, map_text_blocks(label_block, f"spans {SPANS_SCHEMA}")
    )


def fit_tagger(
    labelled_df: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> Tagger:
    """Train a tagger on the `text` and `spans` columns, ignoring spans that are out of bounds or of unknown kind.

    Only rows with at least one span are used, since the surrounding text provides negative examples. If there are
    no such rows, the tagger predicts no spans.
    """
    positive_df = labelled_df.select(sanitized_text().alias("text"), "spans").filter(
        "size(spans) > 0"
    )
    sample = collect_texts(
        bounded_sample(positive_df, settings.max_rows), settings.max_bytes
    )
    return fit_tagger_on_sample(sample, settings)


def fit_tagger_on_sample(sample: pa.Table, settings: TaggerSettings) -> Tagger:
    labelled_texts = [
        (row["text"], _encode_valid_spans(row["spans"], len(row["text"])))
        for row in sample.to_pylist()
    ]
    tagger = Tagger.untrained(
        len(PII_KINDS), settings.hidden, settings.embedded, np.random.default_rng(0)
    )
    train(
        tagger,
        _generate_training_batches(
            [(text, spans) for text, spans in labelled_texts if spans]
        ),
        settings.steps,
    )
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `pattern_spans`, `spans` (pattern matches plus tagger predictions) and `masked_text`.

    Span offsets are in code points and end-exclusive. Spans are sorted by kind in `PII_KINDS` order, then by start.
    Predicted spans that overlap a pattern match are dropped. `masked_text` replaces each span with its kind in
    angle brackets, and is null if no PII was found, including for null or empty text. Duplicate rows are processed
    independently.
    """
    broadcast_tagger = broadcast_with_code(docs.sparkSession, tagger)

    def detect_pii(block: TextBlock) -> dict:
        texts = as_list(block.texts)
        result: dict[str, list] = {"pattern_spans": [], "spans": [], "masked_text": []}
        for text, predicted_spans in zip(
            texts, broadcast_tagger.value.find_spans(texts, cue=TRIGGER_PATTERN)
        ):
            pattern_spans = find_validated_spans(text)
            spans = sorted(
                pattern_spans + _filter_new_spans(text, predicted_spans, pattern_spans)
            )
            result["pattern_spans"].append(_decode_span_kinds(pattern_spans))
            result["spans"].append(_decode_span_kinds(spans))
            result["masked_text"].append(_mask_spans(text, spans) if spans else None)
        return result

    return with_struct_fields(
        docs,
        map_text_blocks(
            detect_pii,
            f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, masked_text string",
        ),
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and other columns."""
    detections_df = find_personal_data(
        docs.select(F.struct("*").alias("document"), "text"), tagger
    )
    masked_doc = F.col("document").withField("text", F.coalesce("masked_text", "text"))
    return detections_df.select(masked_doc.alias("document")).select("document.*")


def randomize_format(kind: int, value: str, rng: random.Random) -> str:
    """Rewrite a PII value in a randomly chosen format for data augmentation."""
    if kind == EMAIL:
        at, dot = rng.choice(
            [
                (" [at] ", " [dot] "),
                ("[at]", "."),
                ("(at)", "."),
                (" (at) ", "."),
                (" @ ", "."),
            ]
        )
        local_part, _, domain = value.rpartition("@")
        return local_part + at + domain.replace(".", dot) if local_part else value
    if kind == IP:
        return value.replace(".", rng.choice(["[.]", "(.)"]))
    digits = "".join(_DIGIT.findall(value))
    if kind == CARD:
        return (
            rng.choice(" -./").join(
                digits[start : start + 4] for start in range(0, len(digits), 4)
            )
            or value
        )
    phone_format = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}) {} {}"])
    return (
        phone_format.format(digits[-10:-7], digits[-7:-4], digits[-4:])
        if len(digits) >= 10
        else value
    )


def _decode_span_kinds(spans: Sequence[Span]) -> list[tuple[str, int, int]]:
    return [(PII_KINDS[kind], start, end) for kind, start, end in spans]


def _encode_valid_spans(spans: Sequence[dict | None], text_length: int) -> list[Span]:
    non_null_spans = [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span and None not in span.values()
    ]
    encoded_spans = [
        (PII_KINDS.index(kind), start, end)
        for kind, start, end in non_null_spans
        if kind in PII_KINDS
    ]
    return [
        (kind, start, end)
        for kind, start, end in encoded_spans
        if 0 <= start < end <= text_length
    ]


def _filter_new_spans(
    text: str, predicted_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    if not predicted_spans:
        return []
    pattern_tags = spans_to_tags(pattern_spans, len(text))
    # An email's local part looks like an ordinary word when followed by a space, so the tagger may leave it out.
    extended_spans = (extend_to_local_part(text, span) for span in predicted_spans)
    non_overlapping = (
        span for span in extended_spans if not pattern_tags[span[1] : span[2]].any()
    )
    return [
        (kind, start, end)
        for kind, start, end in non_overlapping
        if is_plausible(kind, text[start:end])
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > last_end:
            parts += [text[last_end:start], f"<{PII_KINDS[kind]}>"]
            last_end = end
    return "".join(parts) + text[last_end:]


def _generate_training_batches(
    labelled_texts: list[tuple[str, list[Span]]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, mixing PII in varied formats and positions, non-PII numbers and unmodified excerpts."""
    rng = random.Random(0)
    pii_values = [
        (kind, text[start:end])
        for text, spans in labelled_texts
        for kind, start, end in spans
    ]
    # The tagger cannot learn checksums, so long matches that only fail validation must not be negative examples.
    tagged_texts = [
        (text, spans_to_tags(_find_hard_negatives(text) + spans, len(text)))
        for text, spans in labelled_texts
    ]
    non_pii_digits = [
        (row, np.flatnonzero((text_to_symbols(row[0]) == ord("0")) & (row[1] == 0)))
        for row in tagged_texts
    ]
    non_pii_digits = [
        (row, positions) for row, positions in non_pii_digits if len(positions)
    ]

    def sample_example() -> TrainingExample:
        choice = rng.random()
        if non_pii_digits and choice < 0.1:
            row, positions = rng.choice(non_pii_digits)
            return _extract_example(row, rng.choice(positions))
        row = rng.choice(tagged_texts)
        position = rng.randrange(len(row[0]))
        if choice < 0.25:
            return _extract_example(row, position)
        if choice < 0.4:
            return _inject_value(
                _extract_example(row, position),
                None,
                rng.choice(_NON_PII_NUMBER_FORMATS),
                rng,
            )
        kind, value = rng.choice(pii_values)
        if kind == EMAIL and rng.random() < 0.7:
            # Substitute random words so that the tagger learns the email format instead of memorizing domains.
            words = _WORD.findall(
                row[0][position : position + 4 * _EXAMPLE_LENGTH]
            ) or [value]
            value = _WORD.sub(lambda _: rng.choice(words), value)
        return _inject_value(
            _extract_example(row, position),
            kind,
            randomize_format(kind, value, rng) if choice < 0.8 else value,
            rng,
        )

    while pii_values:
        excerpts, tags = zip(*(sample_example() for _ in range(_EXAMPLES_PER_BATCH)))
        yield text_to_symbols("".join(excerpts)).reshape(len(excerpts), -1).T, np.array(
            tags
        ).T


def _find_hard_negatives(text: str) -> list[Span]:
    card_candidates = (span for span in find_candidate_spans(text) if span[0] == CARD)
    return [
        (kind, start, end)
        for kind, start, end in card_candidates
        if end - start >= 13 and text[start - 1 : start] <= " "
    ]


def _extract_example(row: TrainingExample, centre: int) -> TrainingExample:
    text, tags = row
    start = max(centre - _EXAMPLE_LENGTH // 2, 0)
    window = slice(start, start + _EXAMPLE_LENGTH)
    padded_tags = np.zeros(_EXAMPLE_LENGTH, np.uint8)
    padded_tags[: len(tags[window])] = tags[window]
    return text[window].ljust(_EXAMPLE_LENGTH), padded_tags


def _inject_value(
    excerpt: TrainingExample, kind: int | None, value: str, rng: random.Random
) -> TrainingExample:
    """Insert a value into an excerpt at a random position, surrounded by realistic delimiters."""
    text, tags = excerpt
    position = rng.randrange(max(_EXAMPLE_LENGTH - len(value), 1))
    prefix = rng.choice([" ", " ", "\n", ": ", " <"])
    suffix = rng.choice([" ", " ", "\n", ", ", ". ", "> "])
    inserted_text = prefix + value + suffix
    inserted_tags = spans_to_tags(
        [] if kind is None else [(kind, len(prefix), len(prefix) + len(value))],
        len(inserted_text),
    )
    return _extract_example(
        (
            text[:position] + inserted_text + text[position:],
            np.concatenate([tags[:position], inserted_tags, tags[position:]]),
        ),
        0,
    )
