"""Top-N and running total operators that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.sources.scratch import materialize

_SALT_BUCKETS = 256


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``ordinal``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("ordinal", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``ordinal``.

    Rows are first ranked within salt buckets, so the final ranking sees at most ``n`` rows from each
    bucket, regardless of group size.
    """

    def keep_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        ordinal = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn("ordinal", ordinal).filter(F.col("ordinal") <= n)

    salted_df = df.withColumn(
        "_lane", F.pmod(F.spark_partition_id(), F.lit(_SALT_BUCKETS))
    )
    return keep_top_n(
        keep_top_n(salted_df, *keys, "_lane").drop("_lane", "ordinal"), *keys
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` and ``overall_<column>`` over a total ordering of all rows.

    Rows are range-partitioned. Each partition computes its own running sum, offset by the preceding partitions' total.
    """
    # Materialize, because recomputing would sample different range boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overall_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per shuffle partition, which keeps the unpartitioned window and the broadcast small.
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_range",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in columns
            ),
            *(
                F.sum(name).over(overall_window).alias(f"overall_{name}")
                for name in columns
            ),
        )
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        partitioned_df.join(F.broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
