"""Streaming metrics on order delivery delays."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylens.functions.bands import DELAY_BUCKETS
from delaylens.functions.measures import percent, sum_columns, total
from delaylens.operators.frames import (
    block_filter_pushdown,
    union_by_name,
    pad_label_combinations,
)
from delaylens.orders.facts import DELAY, with_delay
from delaylens.orders.versions import VERSION_KEY
from delaylens.sources import files
from delaylens.sources.schemas import DELIVERED, ORDER_UPDATES, ORDERS
from delaylens.sources.tables import with_types
from delaylens.sources.versioned import VersionedTable
from delaylens.streaming.feeds import start_foreach_batch

NO_BUCKET = "No Bucket"


class LiveDelayBuckets:
    """Counts orders per delay bucket, using the latest version of each order in the change feed.

    Spark's state store holds each order's latest version. Each micro-batch retracts the changed orders from
    their old buckets and adds them to their new ones, without reading any other order.
    """

    _COUNTERS = ("orders", "delay_count", "delay_sum")

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._buckets = VersionedTable(spark, files.join_path(output_dir, "buckets"))

    def start(
        self, updates: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        deltas = _compute_delay_deltas(with_delay(with_types(updates, ORDER_UPDATES)))
        return [
            start_foreach_batch(
                deltas, "append", self._store, self._folder, every, growing_state=True
            )
        ]

    def read(self) -> DataFrame:
        avg_delay = F.try_divide("delay_sum", "delay_count").alias("avg_delay_days")
        return self._buckets.read().select("delay_bucket", "orders", avg_delay)

    def _store(self, deltas: DataFrame, batch_label: str) -> bool:
        delay = F.col("delay").try_cast("int")
        sign = F.col("sign")
        bucket_deltas = deltas.select(
            F.coalesce(DELAY_BUCKETS.label(delay), F.lit(NO_BUCKET)).alias(
                "delay_bucket"
            ),
            sign.alias("orders"),
            F.when(delay.isNotNull(), sign).alias("delay_count"),
            (delay * sign).alias("delay_sum"),
        )
        counts = union_by_name(
            [bucket_deltas, self._buckets.read()]
            if self._buckets.exists()
            else [bucket_deltas]
        )
        buckets = (
            pad_label_combinations(
                counts, delay_bucket=[*DELAY_BUCKETS.labels, NO_BUCKET]
            )
            .groupBy("delay_bucket")
            .agg(*(total(name).alias(name) for name in self._COUNTERS))
        )
        return self._buckets.replace(buckets, batch_label)


def _compute_delay_deltas(updates: DataFrame) -> DataFrame:
    """For each order with a newer version, emit its new ``delay`` with ``sign`` 1 and retract the old one with -1.

    Both UDFs are nested functions, so they are pickled by value and executors do not need this library installed.
    """

    def keep_latest_versions(batches):
        # Deduplicate within each Arrow batch, so that an order with many versions shuffles only a few of them.
        for pdf in batches:
            yield pdf.sort_values(list(VERSION_KEY)).drop_duplicates(
                "order_id", keep="last"
            )

    def update_state(_, batches, state):
        latest = max(
            (row[1:] for pdf in batches for row in pdf.to_numpy().tolist()),
            key=lambda row: row[:2],
        )
        previous = [state.get] if state.exists else []
        if all(tuple(latest[:2]) > version[:2] for version in previous):
            state.update(tuple(latest))
            yield pd.DataFrame(
                [(latest[2], 1), *((version[2], -1) for version in previous)],
                columns=["delay", "sign"],
            )

    # Cast to string so that timestamps sort correctly in any time zone and pandas need not represent a null delay.
    stringified = updates.selectExpr(
        "order_id", "string(exported_at)", "change_id", f"string({DELAY}) AS delay"
    )
    versions = stringified.fillna({"exported_at": "", "change_id": -1, "delay": ""})
    by_order = versions.mapInPandas(keep_latest_versions, versions.schema).groupBy(
        "order_id"
    )
    state_schema = "exported_at string, change_id long, delay string"
    return by_order.applyInPandasWithState(
        update_state, "delay string, sign long", state_schema, "append", "NoTimeout"
    )


class WeeklyLateRate:
    """Computes the late delivery rate over sliding windows of ``days`` days, one starting at each midnight.

    The stream aggregates by calendar day, so it keeps one state row per day and does not replicate orders per window.
    """

    def __init__(self, spark: SparkSession, output_dir: str, days: int = 7):
        self._folder = output_dir
        self._days = days
        self._table = VersionedTable(spark, files.join_path(output_dir, "windows"))

    def start(
        self, orders: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        delivered = with_delay(with_types(orders, ORDERS)).select(
            F.col(DELIVERED).cast("date").alias("day"), DELAY
        )
        daily_counts = (
            block_filter_pushdown(delivered)
            .dropna()
            .groupBy("day")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(F.col(DELAY) > 0).alias("late_deliveries"),
            )
        )
        return [
            start_foreach_batch(
                daily_counts, "complete", self._store, self._folder, every
            )
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, daily_counts: DataFrame, batch_label: str) -> bool:
        windows = (
            daily_counts.withColumn(
                "days_back", F.explode(F.lit(list(range(self._days))))
            )
            .withColumn("window_start", F.date_sub("day", "days_back"))
            .groupBy("window_start")
            .agg(*sum_columns("deliveries", "late_deliveries"))
        )
        return self._table.replace(
            windows.withColumn("late_pct", percent("late_deliveries", "deliveries")),
            batch_label,
        )
