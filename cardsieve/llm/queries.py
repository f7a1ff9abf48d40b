"""Queries that run each corpus operator with its production settings, as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. Each query covers every row
of its input table and returns digests instead of the texts, tokens and payloads that the operator produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import MatchThresholds, find_contamination
from cardsieve.llm.exact_dedup import mark_exact_duplicates
from cardsieve.llm.language import fit_language_model, identify_language
from cardsieve.llm.packing import pack_segments
from cardsieve.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_by_patterns,
)
from cardsieve.llm.personal_patterns import PII_KINDS
from cardsieve.llm.pretokens import resolve_tokenizer_path
from cardsieve.llm.quality import fit_quality_model, score_quality
from cardsieve.llm.sampling import bounded_sample, is_held_out
from cardsieve.llm.simhash import group_fingerprints, with_fingerprints
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from cardsieve.llm.warc import read_records, write_archives
from cardsieve.runtime.scratch import materialize, create_scratch_folder

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
MATCH_THRESHOLDS = MatchThresholds(words=10, coverage=1.0)
PATTERN_LABELLED_ROWS = 10_000

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grouped = group_fingerprints(
        with_fingerprints(docs, SHINGLE_WORDS).drop("text"), MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    # Compute the digest first so that the text column can be pruned from the join that attaches the results.
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias(
        "text_sha256"
    )
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` using the production tokenizer and return each segment with its `ids` and their checksum."""
    segments = pack_segments(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by PII kind, a digest of the matches, and all regex and tagger spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = fit_tagger(
        materialize(label_by_patterns(bounded_sample(docs, PATTERN_LABELLED_ROWS)))
    )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    digest = F.sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256")
    return find_personal_data(docs, tagger).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good prose, learned by weak supervision without labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    meets_threshold = F.col("score") >= QUALITY_THRESHOLD
    scored = score_quality(docs, fit_quality_model(docs))
    return scored.select(
        "doc_id",
        "score",
        meets_threshold.cast("int").alias("predicted"),
        meets_threshold.alias("kept"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), MATCH_THRESHOLDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage, then read back each record's metadata."""
    index = write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark).path
    )
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
