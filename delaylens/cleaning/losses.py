"""Dry-run reports on the data that cleaning would drop from the marketplace tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.cleaning.profile import normalize_values
from delaylens.cleaning.rules import (
    DROPPED,
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    REQUIRED,
    choose_column_action,
)
from delaylens.cleaning.tables import plan_column_actions, lacks_required_value
from delaylens.functions.measures import total
from delaylens.functions.names import quoted, text_literal
from delaylens.operators.frames import union_by_name
from delaylens.sources.schemas import ARCHIVE_TABLES, ORDERS, PAYMENTS
from delaylens.sources.tables import read_raw_tables, with_types


def evaluate_cleaning_thresholds(
    tables: Mapping[str, DataFrame],
    high_thresholds: Sequence[float],
    low_thresholds: Sequence[float],
) -> DataFrame:
    """Compute each column's cleaning outcome for every threshold pair, in one pass over each table.

    Cleaning depends only on which of a row's values are null. Rows are therefore counted per null pattern
    (at most 2^n for a table with n columns), and all other results are derived from those counts.
    """
    exploded_df = (
        union_by_name(
            _count_null_patterns(dataset, df) for dataset, df in tables.items()
        )
        .groupBy("dataset", "names", "gaps")
        .agg(F.sum("rows").alias("rows"))
        .repartition("dataset")
        .selectExpr(
            "dataset",
            "gaps AS pattern",
            "rows",
            "inline(arrays_zip(names, gaps)) AS (column_name, is_gap)",
        )
        .withColumn("high", F.explode(F.lit(list(high_thresholds))))
        .withColumn("low", F.explode(F.lit(list(low_thresholds))))
    )
    group_keys = ("dataset", "high", "low")
    column_window = Window.partitionBy(*group_keys, "column_name")
    pattern_window = Window.partitionBy(*group_keys, "pattern")
    null_count = F.expr("IF(is_gap, rows, 0)")
    outcomes_df = (
        exploded_df.withColumns(
            {
                "missing_before": F.sum(null_count).over(column_window),
                "row_count": F.sum("rows").over(column_window),
            }
        )
        .withColumn(
            "action",
            choose_column_action(
                "missing_before", "row_count", F.col("high"), F.col("low")
            ),
        )
        .withColumn(
            "survives",
            ~F.bool_or(F.col("is_gap") & (F.col("action") == REQUIRED)).over(
                pattern_window
            ),
        )
    )
    return outcomes_df.groupBy(
        *group_keys, "column_name", "missing_before", "action"
    ).agg(
        total(F.when(F.col("survives"), F.col("rows"))).alias("final_rows"),
        F.when(
            F.col("action") != DROPPED, total(F.when(F.col("survives"), null_count))
        ).alias("missing_after"),
    )


def cleaning_column_report(
    spark: SparkSession,
    folder: str,
    high: float = HIGH_THRESHOLD,
    low: float = LOW_THRESHOLD,
) -> DataFrame:
    """Report each column's action (dropped, required or kept) and its null counts before and after cleaning."""
    outcomes_df = evaluate_cleaning_thresholds(
        read_raw_tables(spark, folder, *ARCHIVE_TABLES), [high], [low]
    )
    return outcomes_df.select(
        "dataset", "column_name", "missing_before", "action", "missing_after"
    )


def cleaning_threshold_sweep(
    spark: SparkSession,
    folder: str,
    high_pcts: Sequence[int] = (50, 90),
    low_pcts: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Count the rows and columns that each table retains for every threshold pair."""
    high_thresholds, low_thresholds = (
        [pct / 100 for pct in pcts] for pcts in (high_pcts, low_pcts)
    )
    outcomes_df = evaluate_cleaning_thresholds(
        read_raw_tables(spark, folder, *ARCHIVE_TABLES), high_thresholds, low_thresholds
    )
    pct_columns = (
        F.rint(F.col(name) * 100).cast("int").alias(f"{name}_pct")
        for name in ("high", "low")
    )
    return outcomes_df.groupBy("dataset", *pct_columns, "final_rows").agg(
        F.count_if(F.col("action") != DROPPED).cast("int").alias("final_cols")
    )


def cleaning_loss_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orders and revenue that cleaning excludes from downstream analyses, by order status."""
    tables = read_raw_tables(spark, folder, ORDERS, PAYMENTS)
    is_dropped = lacks_required_value(
        plan_column_actions(normalize_values(tables[ORDERS]))
    )
    # The join key is the raw order ID, even if it looks like a null marker. A struct exempts it from normalization.
    orders_df = normalize_values(
        tables[ORDERS].withColumn("exported", F.struct("order_id"))
    ).select("exported.order_id", "order_status", is_dropped.alias("is_dropped"))
    payment_totals_df = (
        with_types(tables[PAYMENTS], PAYMENTS)
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    return (
        orders_df.join(payment_totals_df, "order_id", "left")
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_dropped").alias("dropped_orders"),
            total("paid").alias("revenue"),
            total(F.when(F.col("is_dropped"), F.col("paid"))).alias("dropped_revenue"),
        )
    )


def _count_null_patterns(dataset: str, df: DataFrame) -> DataFrame:
    flags = [f"gap_{index}" for index in range(len(df.columns))]
    null_checks = (
        F.expr(f"{quoted(name)} IS NULL AS {flag}")
        for name, flag in zip(df.columns, flags)
    )
    pattern_counts_df = (
        normalize_values(df).groupBy(*null_checks).agg(F.count("*").alias("rows"))
    )
    # Add a zero-count pattern so that an empty table's columns still appear in the result.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *(["false"] * len(flags)), "0L"
    )
    return pattern_counts_df.union(placeholder_df).selectExpr(
        f"{text_literal(dataset)} AS dataset",
        f"array({', '.join(map(text_literal, df.columns))}) AS names",
        f"array({', '.join(flags)}) AS gaps",
        "rows",
    )
