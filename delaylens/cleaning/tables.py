"""Clean individual marketplace tables, whose schemas are known and need no type inference."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.cleaning.profile import profile_columns, normalize_values
from delaylens.cleaning.rules import (
    DROPPED,
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    REQUIRED,
    validate_thresholds,
    choose_column_action,
)
from delaylens.functions.names import named, quoted
from delaylens.operators.frames import block_filter_pushdown
from delaylens.sources import files
from delaylens.sources.csv_files import CSV_SUFFIX, read_csv, write_csv
from delaylens.sources.schemas import ORDERS, REVIEWS
from delaylens.sources.scratch import scratch_path
from delaylens.sources.tables import cleaned_path, dataset_name, read_raw_tables


def plan_column_actions(
    df: DataFrame, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD
) -> dict[str, str]:
    """Classify each column as dropped, required or kept based on its null rate."""
    validate_thresholds(high, low)
    profile_df = profile_columns(
        df, dict.fromkeys(df.columns, {"missing": "count(*) - count({0})"})
    )
    return dict(
        profile_df.select(
            "column_name", choose_column_action("missing", "row_count", high, low)
        ).collect()
    )


def lacks_required_value(actions: Mapping[str, str]) -> Column:
    null_checks = (
        f"{quoted(name)} IS NULL"
        for name, action in actions.items()
        if action == REQUIRED
    )
    return F.expr(" OR ".join(["false", *null_checks]))


def cleaned_rows(
    df: DataFrame, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD
) -> DataFrame:
    """Parse timestamps, then drop sparse columns and rows that are missing a required value."""
    normalized_df = normalize_values(df)
    actions = plan_column_actions(normalized_df, high, low)
    output_columns = (
        named(name) for name, action in actions.items() if action != DROPPED
    )
    return (
        block_filter_pushdown(normalized_df)
        .filter(~lacks_required_value(actions))
        .select(*output_columns)
    )


def clean_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    cleaned_folder: str | None = None,
    high: float = HIGH_THRESHOLD,
    low: float = LOW_THRESHOLD,
) -> DataFrame:
    """Write ``<table>_cleaned.csv``, to scratch space unless a folder is named, and return its rows.

    The result keeps the table's shape: a column that the file lacks is there, but null throughout.
    """
    raw_df = read_raw_tables(spark, folder, table_name)[table_name]
    cleaned_df = cleaned_rows(raw_df, high, low)
    write_csv(
        cleaned_df,
        cleaned_path(
            cleaned_folder or scratch_path(spark, "cleaned"),
            dataset_name(spark, table_name),
        ),
    )
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in normalize_values(raw_df).dtypes
        if name not in cleaned_df.columns
    }
    return cleaned_df.withColumns(null_columns).select(*map(named, raw_df.columns))


def clean_orders(
    spark: SparkSession, folder: str, cleaned_folder: str | None = None
) -> DataFrame:
    """Clean the orders table and parse its timestamps for downstream stages.

    If few orders are undelivered, the delivery timestamp becomes required and all undelivered orders are dropped.
    """
    return clean_table(spark, folder, ORDERS, cleaned_folder)


def clean_reviews(
    spark: SparkSession, folder: str, cleaned_folder: str | None = None
) -> DataFrame:
    """Clean the reviews table for downstream stages, dropping sparse columns and preserving comment text."""
    return clean_table(spark, folder, REVIEWS, cleaned_folder)


def csv_review_round_trip(
    spark: SparkSession, folder: str, export_folder: str | None = None
) -> DataFrame:
    """Write the reviews to CSV and read them back. Text is preserved, except that null markers become null."""
    reviews_df = read_raw_tables(spark, folder, REVIEWS)[REVIEWS]
    path = files.join_path(
        export_folder or scratch_path(spark, "export"), REVIEWS + CSV_SUFFIX
    )
    write_csv(reviews_df, path)
    return read_csv(spark, path, reviews_df.schema)
