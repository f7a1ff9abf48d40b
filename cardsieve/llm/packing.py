"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and records every document's offset within it. Prefix sums of the partition
token counts convert these to global offsets, so the second pass can split without sorting or shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import (
    map_text_blocks,
    broadcast_with_code,
    sanitized_text,
    with_struct_fields,
)
from cardsieve.llm.pretokens import BLOCK_BYTES, TOKEN_ID_DTYPE, PretokenEncoder
from cardsieve.llm.texts import TextBlock, iter_block_slices
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime.scratch import materialize


def pack_segments(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment. All sequences but the last are full.

    Each document is encoded as its token ids followed by `end_id`, so a null or empty text yields only `end_id`.
    Input order is preserved. Duplicate rows and null ids are packed normally, and other columns are ignored.

    Returns:
        `doc_id`; `start`, the segment's token offset in the document; `length`; `ids`, as little-endian unsigned
        32-bit integers; `doc_tokens`; the zero-based `sequence_id`; and `offset`, the position in that sequence.
    """
    if sequence_length <= 0:
        raise ValueError("sequence_length must be positive")
    # Materialize so that both passes see the same partitions in the same order, even if a task is retried.
    tokenized_df = materialize(
        _tokenize_documents(docs, tokenizer_path, end_id), "zstd"
    )
    with_offsets_df = lookup_join(
        tokenized_df, _compute_partition_offsets(tokenized_df), ["partition"]
    )
    with_offsets_df = with_offsets_df.withColumn(
        "first", F.col("partition_offset") + F.col("local_offset")
    )

    sequence_ids = F.expr(
        f"sequence(first DIV {sequence_length}, (first + doc_tokens - 1) DIV {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest("first", sequence_start)
    offset_in_doc = segment_start - F.col("first")
    length = (
        F.least(F.col("first") + F.col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    ids = F.col("ids").substr(
        (offset_in_doc * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return with_offsets_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Aggregate the output of `pack_segments` into rows of `sequence_id`, `boundaries`, `n_tokens` and `input_ids`.

    `boundaries` lists each segment's `offset`, `length`, `doc_id` and `start`, for masking attention between
    documents. A short sequence is padded to `sequence_length` unless its own length is a power of two.
    """

    def pad_sequences(block: TextBlock) -> dict:
        sequences = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).astype(np.int32) for ids in block
        ]
        pad_lengths = [
            0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            for ids in sequences
        ]
        return {
            "n_tokens": [len(ids) for ids in sequences],
            "input_ids": [
                np.pad(ids, (0, pad_length), constant_values=pad_id)
                for ids, pad_length in zip(sequences, pad_lengths)
            ],
        }

    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces")
    )
    sequences_df = sequences_df.select(
        "sequence_id",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    return with_struct_fields(
        sequences_df,
        map_text_blocks(
            pad_sequences, "n_tokens long, input_ids array<int>", F.col("ids")
        ),
    ).drop("ids")


def _tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, PretokenEncoder(tokenizer_path)
    )
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
                ids = broadcast_encoder.value.encode(
                    TextBlock(batch["text"][row_slice])
                ).cast(pa.binary())
                ids = pc.binary_join_element_wise(ids, end_token_bytes, b"")
                token_counts = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // TOKEN_ID_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "partition": batch["partition"][row_slice],
                        "local_offset": token_offset
                        + np.cumsum(token_counts)
                        - token_counts,
                        "doc_tokens": token_counts,
                        "ids": ids,
                    }
                )
                token_offset += token_counts.sum()

    input_cols = F.col("doc_id").cast("long").alias(
        "doc_id"
    ), F.spark_partition_id().alias("partition")
    schema = (
        "doc_id long, partition int, local_offset long, doc_tokens long, ids binary"
    )
    return docs.select(*input_cols, sanitized_text().alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _compute_partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Return each partition's global token offset. Collects one count per first-pass task to the driver."""
    totals = (
        tokenized_df.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = pc.subtract(pc.cumulative_sum(totals["tokens"]), totals["tokens"])
    return tokenized_df.sparkSession.createDataFrame(
        totals.select(["partition"]).append_column("partition_offset", offsets)
    )
