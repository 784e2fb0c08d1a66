"""Skew-aware helpers for joining group aggregates back to rows when one group may hold much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.joins import lookup_join


def null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    ``lookup_join`` salts keys that are too large for one task. Packing the keys into a struct also gives ``lookup_df``
    its own shuffle, even directly after an aggregation, so adaptive query execution can split any remaining skew.
    """
    join_key = F.struct(*keys)
    return lookup_join(
        df.withColumn("_key", join_key),
        lookup_df.withColumn("_key", join_key).drop(*keys),
        "_key",
        how,
    ).drop("_key")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    bucket_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows in the same group.

    Rows are ordered by ``bucket_cols`` and then ``order_by``. Each bucket column subdivides the previous one. Buckets
    are summed independently and offset by the total of the preceding buckets, so no task processes an entire group.
    Leave ``bucket_cols`` empty only if the groups are known to be small.
    """
    keys = [group_col, *bucket_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_prefix_sum = F.sum(weight).over(running_window) - weight
    if not bucket_cols:
        return df.withColumn(output_col, bucket_prefix_sum)
    totals_df = df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    offsets_df = with_exclusive_prefix_sum(
        totals_df,
        output_col,
        F.col("_total"),
        group_col,
        bucket_cols[:-1],
        bucket_cols[-1:],
    ).drop("_total")
    return df.join(offsets_df, keys).withColumn(
        output_col, F.col(output_col) + bucket_prefix_sum
    )


def num_range_buckets(df: DataFrame) -> int:
    """Return a bucket count large enough to spread one group evenly across all shuffle partitions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
