"""SCD Type 2 order history: every order version with its validity period, for reproducing past metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.operators.frames import union_by_name
from delaylens.orders.facts import DELAY, delay_days
from delaylens.sources.schemas import EXPORTED_COLUMNS, ORDER_UPDATES, ORDERS
from delaylens.sources.scratch import materialize, scratch_path
from delaylens.sources.tables import (
    read_stored,
    read_tables,
    require_columns,
    write_table,
)

HISTORY = "order_history"
_VERSION_COLUMNS = (
    "order_id",
    "version",
    "change_id",
    "valid_from",
    "valid_to",
    "is_current",
)


def order_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per order version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Versions are numbered from 1 within each order. The row in ``orders`` is the initial version and has a null
    (unbounded) ``valid_from``. Change records are deduplicated.
    """
    order_columns = list(EXPORTED_COLUMNS[ORDERS])
    initial_versions = require_columns(orders, ORDERS, order_columns).select(
        *order_columns
    )
    changes = updates.select(
        *order_columns, "change_id", F.col("exported_at").alias("valid_from")
    ).distinct()
    sort_columns = ["valid_from", "change_id"]
    # Range partitioning can split an order with many versions across partitions. Materialize the result,
    # because recomputing it would sample different range boundaries.
    versions = union_by_name([initial_versions, changes]).repartitionByRange(
        "order_id", *sort_columns
    )
    partitioned = materialize(versions.withColumn("range", F.spark_partition_id()))

    # This window holds at most one row per shuffle partition for each order.
    order_window = Window.partitionBy("order_id").orderBy("range")
    range_offsets = (
        partitioned.groupBy("order_id", "range")
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("begins"))
        .select(
            "order_id",
            "range",
            (F.sum("versions").over(order_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("begins").over(order_window).alias("ends"),
        )
    )
    partition_window = Window.partitionBy("order_id", "range").orderBy(*sort_columns)
    scd_columns = {
        "version": (
            F.col("earlier_versions") + F.row_number().over(partition_window)
        ).cast("int"),
        "valid_to": F.coalesce(F.lead("valid_from").over(partition_window), "ends"),
    }
    versioned = partitioned.join(range_offsets, ["order_id", "range"]).withColumns(
        scd_columns
    )
    history = versioned.withColumn("is_current", F.col("valid_to").isNull())
    return history.select(
        *_VERSION_COLUMNS, *order_columns[1:], delay_days().alias(DELAY)
    )


def order_history_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the order history and return each version's validity period, status and delay."""
    history = order_history(*read_tables(spark, folder, ORDERS, ORDER_UPDATES))
    stored = write_table(
        history, output_folder or scratch_path(spark, "history"), HISTORY
    )
    return stored.select(*_VERSION_COLUMNS, "order_status", DELAY)


def orders_as_of(
    spark: SparkSession, history_folder: str, timestamp: datetime | str
) -> DataFrame:
    """Return a snapshot of the stored history as of a timezone-naive timestamp, in the ``market_orders`` schema."""
    as_of = F.lit(str(timestamp)).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    has_not_ended = F.col("is_current") | (F.col("valid_to") > as_of)
    history = read_stored(spark, history_folder, HISTORY)
    return history.filter(has_started & has_not_ended).select(*EXPORTED_COLUMNS[ORDERS])
