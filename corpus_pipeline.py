"""Clean raw documents and pack them into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables, and processes the full
output of the previous stage. The first four stages only filter rows and preserve any input columns:

- language identification drops texts that are null, contain no letters or match no learned language;
- exact deduplication keeps one row per group of duplicates, and near deduplication one per near-duplicate cluster;
- decontamination drops documents that quote a benchmark item.

Null ids and very long texts are treated like any others, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.decontamination import decontaminate
from cardsieve.llm.exact_dedup import drop_exact_duplicates
from cardsieve.llm.language import fit_language_model, filter_by_language
from cardsieve.llm.queries import (
    MATCH_THRESHOLDS,
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    pack_documents,
    read_table,
)
from cardsieve.llm.sampling import is_held_out
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.runtime.scratch import materialize
from cardsieve.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and keep documents in one of the learned languages.

    If no languages are learned, for example when `lang` is all null, keep every text that contains a letter.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes `benchmark`. Removing only the matched span could still leak the answer."""
    return decontaminate(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        MATCH_THRESHOLDS,
        max_hit_share=0.0,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
