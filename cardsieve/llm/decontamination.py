"""Detection and removal of benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching ignores case,
punctuation and spacing. Documents stream through a suffix automaton of the benchmark items, without a shuffle.

Benchmarks too large for one automaton are sharded. A Bloom filter pass then selects the documents that may match
any item, and only those are checked against each shard, so more items do not require more scans of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.automaton import SuffixAutomaton
from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    unpack_rows,
    sanitized_text,
)
from cardsieve.llm.sieve import NgramBloomFilter
from cardsieve.llm.texts import (
    TextBlock,
    WordSpans,
    to_binary_array,
    build_byte_table,
    merge_spans,
)
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime.scratch import materialize

# Maps word bytes to lowercase and separator bytes to zero.
_NORMALIZATION_TABLE = build_byte_table(
    lambda byte: (
        bytes([byte]).lower()[0] if byte >= 0x80 or bytes([byte]).isalnum() else 0
    )
)

_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,"
    " hit_spans: array<struct<first_word: long, end_word: long>>, remainder: string>"
)

BenchmarkItem = tuple[str, list[bytes], int]


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: `words` words, or the `coverage` fraction of the item's words if that is smaller."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive and coverage above 0 and at most 1"
            )

    def for_item(self, word_count: int) -> int:
        return min(self.words, math.ceil(self.coverage * word_count))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_words: int = 250_000,
) -> DataFrame:
    """Add columns describing each document's overlap with `items`, which has `item_id` and `text` columns.

    The columns are `n_words`; `n_hit`, the number of words in matches that meet the threshold; `longest_match`,
    the length of the longest such match; `item_ids`, as sorted strings; `hit_spans`, as word ranges; and
    `remainder`, the text with each span replaced by a newline, or null if nothing matched.

    Null text has no words, and an item without words matches nothing. Items with the same ID are reported as
    one, and a null ID is treated as an empty string.

    Args:
        shard_words: Maximum number of item words per broadcast automaton. Above this, `docs` is scanned twice.
            An item longer than this is split, which can only reduce `longest_match`.
    """
    rows = docs.select(F.struct("*").alias("row"), sanitized_text().alias("text"))
    shards = _shard_items(items, thresholds, shard_words)
    first_shard = next(shards)
    second_shard = next(shards, None)
    if second_shard is None:
        contamination = _scan(rows, first_shard)
    else:
        rows = rows.withColumn("digest", F.sha2("text", 256))
        candidates = _find_candidates(rows, chain([first_shard, second_shard], shards))
        matches = _find_matches_by_digest(
            candidates, _shard_items(items, thresholds, shard_words)
        )
        rows = lookup_join(rows, matches, ["digest"], "left")
        contamination = _scan(rows, [], F.col("earlier"))
    scanned = rows.select("row", contamination.alias("found"))
    return unpack_rows(
        scanned,
        {name: F.col("found")[name] for name in scanned.schema["found"].dataType.names},
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove matched spans from `text`, and drop documents whose fraction of matched words exceeds `max_hit_share`.

    Clean rows and all other columns are unchanged. In the rare case that removing a span creates a new match
    from the surrounding words, the document is also dropped.
    """
    scanned = find_contamination(
        docs.select(F.struct("*").alias("document"), "text"), items, thresholds
    )
    scanned = scanned.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    if max_hit_share > 0:
        cleaned_doc = F.col("document").withField(
            "text", F.coalesce("remainder", "text")
        )
        scanned = scanned.select(
            cleaned_doc.alias("document"), F.col("remainder").alias("text")
        )
        scanned = find_contamination(scanned, items, thresholds).filter("n_hit = 0")
    return scanned.select("document.*")


class BenchmarkIndex:
    """The vocabulary of a set of benchmark items and a suffix automaton over their word IDs."""

    def __init__(self, items: Iterable[BenchmarkItem]) -> None:
        word_ids: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton(
            [
                (
                    item_id,
                    [word_ids.setdefault(word, len(word_ids)) for word in words],
                    threshold,
                )
                for item_id, words, threshold in items
            ]
        )
        self.vocabulary = pa.array(list(word_ids), pa.large_binary())

    def scan(self, block: TextBlock, prior_matches: pa.StructArray) -> dict:
        """Find matches in a block of texts and merge them with `prior_matches` from other shards."""
        normalized = block.mapped(_NORMALIZATION_TABLE)
        words = block.words(normalized > 0)
        word_bytes = to_binary_array(
            normalized[normalized > 0],
            np.cumulative_sum(words.ends - words.starts, include_initial=True),
        )
        word_ids = pc.index_in(word_bytes, self.vocabulary).fill_null(-1).to_numpy()

        hits: defaultdict[int, _TextMatches] = defaultdict(_TextMatches)
        for row in np.flatnonzero(prior_matches.is_valid()).tolist():
            prior = prior_matches[row].as_py()
            spans = [tuple(span.values()) for span in prior["hit_spans"]]
            hits[row] = _TextMatches(
                spans, set(prior["item_ids"]), prior["longest_match"]
            )
        for row, offset, run in self._known_runs(word_ids, words.bounds):
            for start, end, window_id, length in self.automaton.matches(run):
                hit = hits[row]
                hit.spans.append((offset + start, offset + end))
                hit.windows.add(window_id)
                hit.longest = max(hit.longest, length)

        defaults = {
            "n_hit": 0,
            "longest_match": 0,
            "item_ids": [],
            "hit_spans": [],
            "remainder": None,
        }
        results = {name: [value] * len(block) for name, value in defaults.items()}
        for row, hit in hits.items():
            spans = merge_spans(hit.spans)
            results["n_hit"][row] = sum(end - start for start, end in spans)
            results["longest_match"][row] = hit.longest
            results["item_ids"][row] = sorted(
                hit.names.union(
                    *(self.automaton.names[window_id] for window_id in hit.windows)
                )
            )
            results["hit_spans"][row] = spans
            results["remainder"][row] = _remove_spans(block, words, row, spans)
        return {"n_words": words.counts, **results}

    def _known_runs(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, word offset and word IDs of each run of in-vocabulary words.

        An out-of-vocabulary word resets the automaton, so runs shorter than the smallest threshold cannot match
        and are skipped.
        """
        runs = WordSpans.runs(word_ids >= 0, bounds)
        long_enough = runs.ends - runs.starts >= self.automaton.shortest_limit
        for row, start, end in np.stack([runs.owners, runs.starts, runs.ends], axis=1)[
            long_enough
        ].tolist():
            yield row, start - int(bounds[row]), word_ids[start:end].tolist()


@dataclass
class _TextMatches:
    """Matches for one text. `names` holds item IDs from earlier shards, and `windows` this shard's window IDs."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    names: set[str] = field(default_factory=set)
    longest: int = 0
    windows: set[int] = field(default_factory=set)


def _remove_spans(
    block: TextBlock, words: WordSpans, row: int, spans: list[tuple[int, int]]
) -> str:
    first_word = words.bounds[row]
    starts = [
        block.bounds[row],
        *(words.ends[first_word + end - 1] for _, end in spans),
    ]
    ends = [
        *(words.starts[first_word + start] for start, _ in spans),
        block.bounds[row + 1],
    ]
    return b"\n".join(
        block.data[start:end] for start, end in zip(starts, ends)
    ).decode()


def _scan(
    df: DataFrame, shard: list[BenchmarkItem], prior_matches: Column | None = None
) -> Column:
    index = broadcast_with_code(df.sparkSession, BenchmarkIndex(shard))
    prior_matches = (
        F.lit(None).cast(_CONTAMINATION_SCHEMA)
        if prior_matches is None
        else prior_matches
    )
    return map_text_blocks(
        lambda block, prior: index.value.scan(block, prior),
        _CONTAMINATION_SCHEMA,
        F.col("text"),
        prior_matches,
    )


def _shard_items(
    items: DataFrame, thresholds: MatchThresholds, shard_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Split items into shards of at most `shard_words` words. Always yield at least one shard, possibly empty."""
    if shard_words < thresholds.words:
        raise ValueError("a shard must hold at least one whole match")
    item_texts = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), sanitized_text()
    )
    shard, size = [], 0
    for item_id, text in item_texts.toLocalIterator():
        words = list(
            filter(None, text.encode().translate(_NORMALIZATION_TABLE).split(b"\0"))
        )
        threshold = thresholds.for_item(len(words))
        # Overlap the chunks of a long item so that every window is fully contained in one chunk.
        for start in range(
            0, len(words) - threshold + 1 if words else 0, shard_words - threshold + 1
        ):
            chunk = words[start : start + shard_words]
            if size + len(chunk) > shard_words:
                yield shard
                shard, size = [], 0
            shard.append((item_id, chunk, threshold))
            size += len(chunk)
    yield shard


def _find_candidates(df: DataFrame, shards: Iterable[list[BenchmarkItem]]) -> DataFrame:
    """Materialize the `digest` and `text` of all rows that match an item, plus a few Bloom filter false positives."""
    bloom_filter = NgramBloomFilter()
    for shard in shards:
        for ngram_size in {threshold for *_, threshold in shard}:
            texts = [
                b"\0".join(words)
                for _, words, threshold in shard
                if threshold == ngram_size
            ]
            bloom_filter.add(TextBlock(pa.array(texts, pa.large_binary())), ngram_size)
    broadcast_filter = broadcast_with_code(df.sparkSession, bloom_filter)

    def flag_candidates(block: TextBlock) -> dict:
        return {
            "suspect": broadcast_filter.value.suspects(
                TextBlock(
                    to_binary_array(block.mapped(_NORMALIZATION_TABLE), block.bounds)
                )
            )
        }

    return materialize(
        df.filter(
            map_text_blocks(flag_candidates, "suspect boolean")["suspect"]
        ).select("digest", "text"),
        "zstd",
    )


def _find_matches_by_digest(
    candidates: DataFrame, shards: Iterable[list[BenchmarkItem]]
) -> DataFrame:
    """Scan candidates against each shard and aggregate the matches by `digest` into an `earlier` struct."""
    shard_matches = []
    for shard in shards:
        scanned = candidates.select("digest", _scan(candidates, shard).alias("found"))
        shard_matches.append(
            materialize(
                scanned.filter("found.n_hit > 0")
                .select("digest", "found.*")
                .drop("remainder")
            )
        )
    merged_matches = F.struct(
        F.max("longest_match").alias("longest_match"),
        *(
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("item_ids", "hit_spans")
        ),
    )
    return materialize(
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(merged_matches.alias("earlier"))
    )
