"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ne su ta ri vo pe du".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 200_000)

# Nulls in both columns, blank and very long texts, a duplicate row, a duplicate ID, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, "Twice the very same row"),
    (5, "Twice the very same row"),
    (6, "One id for"),
    (6, "two different texts"),
    (None, "No id at all"),
    (None, None),
    (-7, "ÉCOLE İstanbul ΣΟΦΟΣ é 漢字　かな 🙂 x\x00y\x1cz <|endoftext|> it's 12,5%"),
    (2**63 - 1, "x" * 5_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own columns, plus one whose name needs quoting."""
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in (*names, "`a.b c`")))


def stored(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def sort_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)
