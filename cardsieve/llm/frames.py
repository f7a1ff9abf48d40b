"""DataFrame helpers for running text functions and models on executors and isolating input from internal columns."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsieve.llm.texts import BLOCK_BYTES, TextBlock, iter_block_slices
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime.scratch import materialize

BlockFunction = Callable[..., Mapping[str, Sequence]]


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def map_text_blocks(
    function: BlockFunction,
    schema: str,
    *columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `function` to blocks of texts in an Arrow UDF and return a struct column of type `schema`.

    The first of `columns` is the text, and defaults to `sanitized_text`. `function` takes a `TextBlock` and the
    matching values of the other columns, and returns one sequence per field.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        texts, *extra_arrays = arrays
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_block_slices(texts, block_bytes):
            result = function(
                TextBlock(texts[row_slice]),
                *(array[row_slice] for array in extra_arrays),
            )
            values = [pa.array(result[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(chunks)

    # The UDF is deterministic, but marking it otherwise stops the optimizer from re-evaluating it for filters on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        *(columns or [sanitized_text()])
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def pack_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a `row` struct and add a row id (`place`) and `columns`. Ids are stable once materialized."""
    return df.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("place"),
        *columns,
    )


def unpack_rows(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct into columns and append `extra_cols`, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    columns = {**{name: F.col("row")[name] for name in names}, **extra_cols}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def drop_rows_by_id(packed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the materialized output of `pack_rows` against `excluded_df` on the row id `place`.

    Excluded ids are encoded as one bitmask per 64 consecutive rows. The masks for about 90 million rows fit within
    the default broadcast threshold however many rows are dropped, which avoids shuffling `packed_df`. Above that
    limit the rows are shuffled, on a join key that cannot be skewed.
    """
    mask_index = F.shiftright("place", 6)
    bit_index = (F.col("place") % 64).cast("int")
    row_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    masks_df = materialize(
        excluded_df.groupBy(mask_index.alias("run")).agg(
            F.bit_or(row_mask).alias("mask")
        )
    )
    joined_df = lookup_join(
        packed_df.withColumn("run", mask_index), masks_df, ["run"], "left"
    )
    return joined_df.where(~F.getbit("mask", bit_index).eqNullSafe(1)).select(
        packed_df.columns
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code.

    Each Python worker deserializes it once and reuses it, including any cached state, for all tasks of a job.
    """
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
