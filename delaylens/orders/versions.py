"""Order version resolution for the change feed, which may deliver duplicate and out-of-order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Versions are compared lexicographically on these columns; the greater one is newer.
VERSION_KEY = ("exported_at", "change_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest record for each order. Partial aggregation reduces the versions before the shuffle."""
    record = F.struct(*(name for name in updates.columns if name != "order_id"))
    latest = updates.groupBy("order_id").agg(
        F.max_by(record, F.struct(*VERSION_KEY)).alias("newest")
    )
    return latest.select("order_id", "newest.*")


def filter_newer_versions(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter the output of ``get_latest_versions`` to new orders and versions newer than the stored one.

    ``stored`` may contain multiple rows per order.
    """
    stored_versions = stored.groupBy("order_id").agg(
        F.max(F.struct(*VERSION_KEY)).alias("previous")
    )
    is_newer = F.col("previous").isNull() | (F.struct(*VERSION_KEY) > F.col("previous"))
    return (
        latest.join(stored_versions, "order_id", "left")
        .filter(is_newer)
        .drop("previous")
    )
