"""Skew-resistant window aggregates over the preceding rows of a group.

A regular window sorts each group in one task, and an unpartitioned window does so with the whole table. This
module samples boundaries that split each large group into consecutive slices. A pass over only the required
columns computes what each slice needs from the preceding ones: running totals and the last few rows. These are
added to the slice as carryover rows, a regular window runs per slice, and the carryover rows are dropped. The
result matches a regular window for any boundaries, and the full rows are still shuffled only once. Only a
group's slice summaries, one row each, are ever gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardsieve.functions.columns import as_column, evaluate_once, quoted
from cardsieve.operators.dedup import top_n_per_key
from cardsieve.runtime import tuning

_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 7
_SLICE_COLUMN = "_slice"
_IS_INPUT_ROW_COLUMN = "_own_row"


class Measure(NamedTuple):
    """An aggregate function that ignores nulls, and the value to apply it to."""

    aggregate: Callable[[str], Column]
    value: Column | str


@dataclass(frozen=True)
class SliceSpec:
    """Grouping keys, sort order and the slice boundaries of large groups.

    The boundaries are literals, so slice assignment is deterministic across passes and task retries.

    Attributes:
        cuts: The number of slice boundaries.
        number: A row's slice number, non-decreasing in its group's sort order.
        in_cut_group: True for all rows of the groups that are split into slices.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    cuts: int
    number: Column
    in_cut_group: Column


def plan_group_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> SliceSpec:
    """Choose slice boundaries for the groups of `df`, using a row count and a small sample per slice.

    `order_by` is ascending and must be unique within a group. If `keys` is empty, the table is one group.
    The spec is valid for any DataFrame with these columns, and balanced for similarly distributed data.
    """
    keys, order_by = tuple(keys), tuple(map(as_column, order_by))
    single_slice_spec = SliceSpec(keys, order_by, 0, F.lit(0), F.lit(False))
    row_count = df.count()
    slice_size = (tuning.hot_group_rows if keys else tuning.even_share)(
        df.sparkSession, row_count
    )
    if row_count <= slice_size:
        return single_slice_spec

    sort_key = F.struct(
        *(
            as_column(column).alias(f"p{index}")
            for index, column in enumerate((*keys, *order_by))
        )
    )
    group_hash = f"xxhash64({', '.join(['0', *map(quoted, keys)])})"
    sort_keys = df.select(F.expr(group_hash).alias("group"), sort_key.alias("place"))
    sampled = sort_keys.sample(min(1.0, _SAMPLES_PER_SLICE / slice_size), _SAMPLE_SEED)
    group_boundaries = F.filter(
        F.sort_array(F.collect_list("place")),
        lambda _, index: (index > 0) & (index % _SAMPLES_PER_SLICE == 0),
    )
    sliced_groups = (
        sampled.groupBy("group")
        .agg(group_boundaries.alias("cuts"))
        .filter(F.size("cuts") > 0)
    )
    all_boundaries = F.flatten(F.collect_list("cuts"))
    num_boundaries, boundaries_json, groups = sliced_groups.agg(
        F.size(all_boundaries), F.to_json(all_boundaries), F.collect_list("group")
    ).first()
    if not num_boundaries:
        return single_slice_spec

    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json), ArrayType(sort_keys.schema["place"].dataType)
        )
    )
    in_sliced_group = F.expr(
        f"{group_hash} IN ({', '.join(f'{group}L' for group in groups)})"
    )
    slice_number = F.when(
        in_sliced_group,
        evaluate_once(
            sort_key, lambda key: _count_at_most(boundaries, num_boundaries, key)
        ),
    ).otherwise(0)
    return SliceSpec(keys, order_by, num_boundaries, slice_number, in_sliced_group)


def with_lookback_aggregates(
    df: DataFrame,
    slice_spec: SliceSpec,
    *,
    totals: Mapping[str, Measure] | None = None,
    recent: Mapping[str, Measure] | None = None,
    depth: int = 1,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Args:
        totals: Measures over all preceding rows, keyed by output column. Applying the aggregate to its own
            partial results must give the total, as with `sum`, `min` and `max`.
        recent: Measures over the previous `depth` rows, keyed by output column.
    """
    totals, recent = dict(totals or {}), dict(recent or {})
    order_columns = {
        f"_order_{index}": column for index, column in enumerate(slice_spec.order)
    }
    input_columns = {
        _input_column_name(name): as_column(measure.value)
        for name, measure in {**totals, **recent}.items()
    }
    prepared = df.withColumns(
        {
            **order_columns,
            **input_columns,
            _SLICE_COLUMN: slice_spec.number,
            _IS_INPUT_ROW_COLUMN: F.lit(True),
        }
    )

    if slice_spec.cuts:
        sliced_rows = prepared.filter(slice_spec.in_cut_group)
        if totals:
            prepared = prepared.unionByName(
                _build_carryover_totals(sliced_rows, slice_spec.keys, totals),
                allowMissingColumns=True,
            )
        if recent:
            overlap_rows = _build_overlap_rows(
                sliced_rows,
                slice_spec.keys,
                list(order_columns),
                [_input_column_name(name) for name in recent],
                depth,
            )
            prepared = prepared.unionByName(overlap_rows, allowMissingColumns=True)

    slice_window = Window.partitionBy(*slice_spec.keys, _SLICE_COLUMN).orderBy(
        *order_columns
    )
    frames = ((totals, Window.unboundedPreceding), (recent, -depth))
    aggregates = {
        name: measure.aggregate(_input_column_name(name)).over(
            slice_window.rowsBetween(start, -1)
        )
        for measures, start in frames
        for name, measure in measures.items()
    }
    return (
        prepared.withColumns(aggregates)
        .filter(_IS_INPUT_ROW_COLUMN)
        .drop(*order_columns, *input_columns, _SLICE_COLUMN, _IS_INPUT_ROW_COLUMN)
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    strides = F.lit([2**power for power in reversed(range(length.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _build_carryover_totals(
    sliced_rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Measure]
) -> DataFrame:
    """Build one row per slice with the totals of all preceding slices. Its null order columns make it sort first."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        _input_column_name(name): measure.aggregate(_input_column_name(name))
        for name, measure in totals.items()
    }
    per_slice = sliced_rows.groupBy(*keys, _SLICE_COLUMN).agg(
        *(total.alias(name) for name, total in aggregates.items())
    )
    return per_slice.withColumns(
        {name: total.over(preceding_slices) for name, total in aggregates.items()}
    )


def _build_overlap_rows(
    sliced_rows: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    value_columns: Sequence[str],
    depth: int,
) -> DataFrame:
    """Build carryover copies of the `depth` rows before each slice, which may span up to `depth` preceding slices."""
    last_rows = top_n_per_key(
        sliced_rows,
        [*keys, _SLICE_COLUMN],
        [F.desc(name) for name in order_columns],
        depth,
        "_from_end",
    )
    tails = last_rows.groupBy(*keys, _SLICE_COLUMN).agg(
        F.collect_list(F.struct(*order_columns, *value_columns)).alias("tail")
    )
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN).rowsBetween(-depth, -1)
    )
    latest_first = F.sort_array(
        F.flatten(F.collect_list("tail").over(preceding_slices)), asc=False
    )
    return tails.withColumn("tail", F.slice(latest_first, 1, depth)).select(
        *keys, _SLICE_COLUMN, F.inline("tail")
    )
