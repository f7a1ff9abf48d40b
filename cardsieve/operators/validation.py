"""Record-level and table-level validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    alias_columns,
    all_failed_rules,
    columns_to_array,
    first_failed_rule,
)
from cardsieve.functions.hashing import text_digest
from cardsieve.functions.numbers import is_finite, to_cents
from cardsieve.operators.cleaning import with_parsed_numbers
from cardsieve.operators.dedup import flag_duplicates
from cardsieve.operators.projection import with_computed_columns
from cardsieve.schemas import NUMERIC_FIELDS, RECORD_FIELDS, VALIDATION_FLAGS


def record_reject_reason(time: Column, amount: Column, label: Column) -> Column:
    """Return the first producer-side validation rule that a record fails, or null.

    The inputs are doubles, with null representing a non-numeric value. Validation is deliberately lenient:
    it accepts a NaN time or amount, and any label that truncates to 0 or 1.
    """
    return first_failed_rule(
        [
            ("type_error", time.isNull()),
            ("negative_time", time < 0),
            ("type_error", amount.isNull()),
            ("negative_amount", amount < 0),
            ("type_error", label.isNull() | F.isnan(label)),
            ("bad_class", (label <= -1) | (label >= 2)),
        ]
    )


def value_rules() -> dict[str, Column]:
    """Return the table validation rules on the `numbers` struct, in precedence order. No rule evaluates to null."""
    label = F.col("numbers.is_fraud")
    return {
        "not_numeric": _any_null(NUMERIC_FIELDS, "numbers."),
        "bad_label": ~(label.eqNullSafe(0.0) | label.eqNullSafe(1.0)),
        "negative_time": F.coalesce(F.col("numbers.time") < 0, F.lit(False)),
        "negative_amount": F.coalesce(F.col("numbers.amount") < 0, F.lit(False)),
    }


def with_validation_flags(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add one flag per table validation rule, plus `valid`. A missing required column is treated as null.

    A row is a duplicate if a row with a lower `id_col` has identical text in all record fields.
    """
    record_hash = text_digest([name for name in df.columns if name in RECORD_FIELDS])
    duplicate_flags_df = flag_duplicates(df, [record_hash], [id_col], "is_duplicate")
    flagged_df = with_computed_columns(
        with_parsed_numbers(duplicate_flags_df), **value_rules()
    ).drop("numbers")
    return flagged_df.withColumn("valid", ~F.expr(" OR ".join(VALIDATION_FLAGS)))


def split_valid_invalid(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with their original columns, and the invalid rows with their validation flags."""
    return flagged_df.filter("valid").drop(
        "valid", *VALIDATION_FLAGS
    ), flagged_df.filter("NOT valid").drop("valid")


def summarize_validation(df: DataFrame) -> DataFrame:
    """Return one row with a table's validation failure counts and its missing and unexpected columns.

    Duplicates fail the same rules, so grouping by record hash avoids the join in `with_validation_flags`.
    """
    present_cols = [name for name in df.columns if name in RECORD_FIELDS]
    rules = value_rules()
    record_counts_df = (
        with_parsed_numbers(df)
        .groupBy(text_digest(present_cols), *alias_columns(rules))
        .agg(F.count("*").alias("copies"))
    )

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)")

    total_count = count_rows_where("true")
    valid_count = F.count_if(~F.expr(" OR ".join(rules)))
    return record_counts_df.agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_rows"),
        (total_count - valid_count).alias("invalid_rows"),
        (total_count - F.count("*")).alias("duplicates"),
        count_rows_where("not_numeric").alias("type_errors"),
        count_rows_where("bad_label").alias("bad_labels"),
        count_rows_where("negative_time OR negative_amount").alias("negative_values"),
        F.lit(",".join(sorted(set(RECORD_FIELDS) - set(present_cols)))).alias(
            "missing_columns"
        ),
        F.lit(",".join(sorted(set(df.columns) - set(present_cols)))).alias(
            "unexpected_columns"
        ),
    )


def with_storable_values(landing_df: DataFrame) -> DataFrame:
    """Add the parsed `numbers` struct and `cents`, the amount at the raw table's precision."""
    cents = to_cents(F.col("amount").cast("string"), F.col("numbers.amount"))
    return with_parsed_numbers(landing_df).withColumn("cents", cents)


def raw_constraints() -> dict[str, Column]:
    """Return the violation condition for each raw table constraint, to apply to `with_storable_values` output."""
    return {
        "not_null": _any_null(RECORD_FIELDS),
        **_shared_constraints(),
        "amount_precision": is_finite(F.col("numbers.amount"))
        & F.col("cents").isNull(),
    }


def processed_constraints() -> dict[str, Column]:
    """Return the violation conditions for the processed table, which allows null PCA fields but no negative time."""
    return {
        "not_null": _any_null(("time", "amount", "is_fraud")),
        **_shared_constraints(),
        "time_check": F.col("numbers.time") < 0,
    }


def find_constraint_violations(
    landing_df: DataFrame, id_col: str = "row_id"
) -> DataFrame:
    """Return one row per input row, `target` table and constraint that the row would violate.

    An otherwise valid row violates `unique_record` if a valid row with a lower `id_col` has the same values.
    """
    targets = {
        "raw": (raw_constraints(), F.col("cents").cast("double")),
        "processed": (processed_constraints(), F.col("numbers.amount")),
    }
    target_results = [
        F.struct(
            F.lit(target).alias("target"),
            all_failed_rules(rules).alias("broken"),
            amount.alias("stored_amount"),
        )
        for target, (rules, amount) in targets.items()
    ]
    non_amount_cols = [name for name in RECORD_FIELDS if name != "amount"]
    validated_df = with_storable_values(landing_df).select(
        id_col,
        columns_to_array(non_amount_cols, "double", "numbers").alias("others"),
        F.inline(F.array(*target_results)),
    )
    is_valid = F.size("broken") == 0
    flagged_df = flag_duplicates(
        validated_df,
        [is_valid, "stored_amount", "others"],
        [id_col, "target"],
        "repeated",
    )
    violations = F.when(
        is_valid & F.col("repeated"), F.array(F.lit("unique_record"))
    ).otherwise(F.col("broken"))
    return flagged_df.select(id_col, "target", F.explode(violations).alias("violation"))


def _shared_constraints() -> dict[str, Column]:
    parse_failed_sql = " OR ".join(
        f"({name} IS NOT NULL AND numbers.{name} IS NULL)" for name in RECORD_FIELDS
    )
    return {
        "not_numeric": F.expr(parse_failed_sql),
        "amount_check": F.col("numbers.amount") < 0,
        "label_check": F.expr("numbers.is_fraud != 0 AND numbers.is_fraud != 1"),
    }


def _any_null(columns: Sequence[str], prefix: str = "") -> Column:
    return F.expr(" OR ".join(f"{prefix}{name} IS NULL" for name in columns))
