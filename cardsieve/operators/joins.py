"""Joins that handle skewed keys.

Adaptive query execution splits skewed joins only when neither side has just been aggregated on the join key.
Most joins here follow such an aggregation, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from cardsieve.functions.columns import quoted
from cardsieve.runtime import tuning

_SAMPLES_PER_SALT = 32
_SAMPLE_SEED = 11


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    size_exprs = [str(8 + 8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return F.expr(f"coalesce(sum(0L + {' + '.join(size_exprs)}), 0)")


def can_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    return df.agg(estimate_size_bytes(df)).first()[0] <= tuning.get_setting(
        df.sparkSession, tuning.BROADCAST_BYTES
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    `lookup` is evaluated twice, so it should be materialized or cheap to compute.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads each hot key of `left` across several tasks."""
    left, right, salt_cols = _salt_hot_keys(left, right, on, "_salt")
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner join that handles hot keys on either or both sides. `right` is usually the smaller side."""
    if can_broadcast(right):
        return left.join(F.broadcast(right), list(on))
    left, right, left_salt_cols = _salt_hot_keys(left, right, on, "_left_salt")
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, [*on, *left_salt_cols], "_right_salt"
    )
    return left.join(right, [*on, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def filter_new_rows(df: DataFrame, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `existing`. Keys are unique on each side, so no salting is needed."""
    return df.join(existing.select(*on), list(on), "left_anti")


def build_upsert_rows(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert into `existing` to apply `changes`, which must have one row per key.

    For existing keys, the `kept` columns retain their stored values and the other columns of `changes`
    overwrite theirs, including nulls in both cases. No-op changes are dropped. `is_new` marks the keys
    that are not in `existing`.
    """
    update_columns = [name for name in changes.columns if name not in (*keys, *kept)]
    existing_values = existing.select(
        *keys, F.struct(*kept, *update_columns).alias("_stored")
    )
    is_new = F.col("_stored").isNull()

    def get_preserved_value(name: str) -> Column:
        initial = F.col(name) if name in changes.columns else F.lit(None)
        return F.when(is_new, initial).otherwise(F.col("_stored")[name])

    is_unchanged = F.struct(*update_columns).eqNullSafe(
        F.struct(*(F.col("_stored")[name].alias(name) for name in update_columns))
    )
    return (
        changes.join(existing_values, list(keys), "left")
        .filter(is_new | ~is_unchanged)
        .withColumns(
            {**{name: get_preserved_value(name) for name in kept}, "is_new": is_new}
        )
        .drop("_stored")
    )


def _salt_hot_keys(
    skewed: DataFrame, replicated: DataFrame, on: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `skewed`, and copy the matching rows of `replicated` once per salt value."""
    hot_keys = _detect_hot_keys(skewed, on)
    if hot_keys is None:
        return skewed, replicated, []
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salts must be deterministic across task retries, regardless of input row order.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, skewed.columns))
    is_hot = _key_hash(skewed, on) == F.col("_key_hash")
    skewed = skewed.join(hot_keys, is_hot, "left").withColumn(
        salt_col, F.pmod(row_hash, num_salts).cast("int")
    )
    replicated = replicated.join(hot_keys, is_hot, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        skewed.drop(*hot_keys.columns),
        replicated.drop(*hot_keys.columns),
        [salt_col],
    )


def _key_hash(reference_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash a join key of any width, including nulls. A collision only causes a key to be salted unnecessarily."""
    dtypes = dict(reference_df.dtypes)
    return F.expr(
        f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtypes[name]})' for name in on)})"
    )


def _detect_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Sample `df` and return a broadcast table of hot key hashes and the `_salts` each needs, or None.

    Each hot key has more than one slice's share of the rows, so there are fewer hot keys than slices. They are
    collected to the driver because both sides of the join must see exactly the same sample.
    """
    spark = df.sparkSession
    row_count = df.count()
    threshold = tuning.hot_group_rows(spark, row_count)
    if row_count <= threshold:
        return None
    key_hashes = df.select(_key_hash(df, on).alias("_key_hash"))
    sampled = key_hashes.sample(min(1.0, _SAMPLES_PER_SALT / threshold), _SAMPLE_SEED)
    num_salts = F.ceil(F.count("*") / _SAMPLES_PER_SALT).cast("int").alias("_salts")
    hot_keys = (
        sampled.groupBy("_key_hash").agg(num_salts).filter("_salts > 1").toArrow()
    )
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None
