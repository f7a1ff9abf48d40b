"""Validation, cleaning and hashing queries for a staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.hashing import fingerprint, transaction_hash
from cardsieve.operators import validation
from cardsieve.operators.cleaning import (
    clean_lenient,
    clean_strict,
    with_parsed_numbers,
)
from cardsieve.plans.landing import validate_and_split_landed
from cardsieve.schemas import VALIDATION_FLAGS
from cardsieve.sources.warehouse import Warehouse, load


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged batch into valid and invalid tables, and return each row's validation flags."""
    warehouse = Warehouse.temporary(spark)
    valid_table = warehouse.table(schemas.STAGED_VALID)
    invalid_table = warehouse.table(schemas.STAGED_INVALID)
    validate_and_split_landed(
        load(spark, data_dir, schemas.STAGED), valid_table, invalid_table
    )
    valid_df = valid_table.read().selectExpr(
        "row_id", *(f"false AS {flag}" for flag in VALIDATION_FLAGS), "true AS valid"
    )
    return valid_df.union(
        invalid_table.read().select("row_id", *VALIDATION_FLAGS, F.lit(False))
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged batch's validation errors by type, and list missing and unexpected columns."""
    # Read with the stored schema instead of enforcing the expected one, since the columns are being validated.
    return validation.summarize_validation(
        Warehouse(spark, data_dir, data_dir).as_stored(schemas.STAGED)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and processed table constraints that each staged row would violate."""
    return validation.find_constraint_violations(load(spark, data_dir, schemas.STAGED))


def clean_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the staged batch, dropping incomplete rows and duplicates."""
    return clean_strict(load(spark, data_dir, schemas.STAGED), row_id="row_id")


def fill_and_filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staged rows with a valid label, cast their columns and fill missing values."""
    return clean_lenient(load(spark, data_dir, schemas.STAGED))


def transaction_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged row's content hash and extended fingerprint, both independent of number formatting."""
    return with_parsed_numbers(load(spark, data_dir, schemas.STAGED)).select(
        "row_id",
        transaction_hash("numbers").alias("transaction_hash"),
        fingerprint("numbers").alias("fingerprint"),
    )
