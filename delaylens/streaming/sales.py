"""Streaming metrics from item and payment streams joined to a static orders table.

Each micro-batch is pre-aggregated, joined to the orders and merged into the stored totals. A stream-static
join could neither pre-aggregate nor split the rows of a heavily skewed order.

The orders are reduced and materialized once at startup, so that micro-batches do not parse them again. Each
batch applies a map-side Bloom filter to shuffle only the orders it needs. Orders added later are picked up
on the next restart.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylens.functions.measures import percent, sum_columns
from delaylens.functions.times import period_start
from delaylens.operators.frames import block_filter_pushdown, union_by_name
from delaylens.operators.joins import lookup_join
from delaylens.operators.membership import bloom_prefilter
from delaylens.orders.facts import DELAY, with_delay
from delaylens.orders.tallies import compute_totals_per_item
from delaylens.sellers.performance import LATE_PCT, late_row_count, with_risk_level
from delaylens.sources import files
from delaylens.sources.schemas import PAYMENTS, PURCHASED
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import with_types
from delaylens.sources.versioned import VersionedTable
from delaylens.streaming.feeds import deduplicate_stream, start_foreach_batch


class LiveSellerRisk:
    """Tracks each seller's late rate and risk level. Each micro-batch upserts only the sellers it changed."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._table = VersionedTable(
            spark, files.join_path(output_dir, "sellers"), ["seller_id"]
        )

    def start(
        self,
        items: DataFrame,
        orders: DataFrame,
        reviews: DataFrame,
        payments: DataFrame,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        order_weights = materialize(
            compute_totals_per_item(orders, reviews, payments).select(
                "order_id", DELAY, "joined_rows"
            )
        )
        order_items = items.select("order_id", "seller_id").dropna()
        return [
            start_foreach_batch(
                order_items,
                "append",
                partial(self._store, order_weights),
                self._folder,
                every,
            )
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(
        self, order_weights: DataFrame, order_items: DataFrame, batch_label: str
    ) -> bool:
        order_items = materialize(
            order_items.groupBy("order_id", "seller_id").agg(
                F.count("*").alias("items")
            )
        )
        sellers = (
            lookup_join(
                order_items,
                bloom_prefilter(order_weights, order_items, "order_id"),
                "order_id",
                "inner",
            )
            .withColumn("joined_rows", F.col("joined_rows") * F.col("items"))
            .groupBy("seller_id")
            .agg(*sum_columns("joined_rows"), late_row_count().alias("late_rows"))
        )
        if self._table.exists():
            deltas = materialize(sellers)
            existing = self._table.read_keys(deltas)
            sellers = (
                union_by_name([deltas, existing])
                .groupBy("seller_id")
                .agg(*sum_columns("joined_rows", "late_rows"))
            )
        return self._table.upsert(
            with_risk_level(
                sellers.withColumn(LATE_PCT, percent("late_rows", "joined_rows"))
            ),
            batch_label,
        )


class LiveRevenueByDelay:
    """Tracks monthly revenue by order delay status. Duplicate payment records are counted once."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._table = VersionedTable(spark, files.join_path(output_dir, "revenue"))

    def start(
        self, payments: DataFrame, orders: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        month = period_start(PURCHASED, "month").alias("purchase_month")
        order_lookup = materialize(
            block_filter_pushdown(
                with_delay(orders).select("order_id", month, "is_delayed")
            ).dropna()
        )
        valid_payments = with_types(payments, PAYMENTS).filter(
            "payment_value IS NOT NULL"
        )
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        deduplicated = deduplicate_stream(
            valid_payments.withColumn("payment_value", F.col("payment_value") + 0.0)
        )
        return [
            start_foreach_batch(
                deduplicated,
                "update",
                partial(self._store, order_lookup),
                self._folder,
                every,
                growing_state=True,
            )
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(
        self, order_lookup: DataFrame, payments: DataFrame, batch_label: str
    ) -> bool:
        agg_exprs = F.count("*").alias("payments"), F.sum("payment_value").alias(
            "total_revenue"
        )
        order_totals = materialize(payments.groupBy("order_id").agg(*agg_exprs))
        deltas = order_totals.join(
            bloom_prefilter(order_lookup, order_totals, "order_id"), "order_id"
        )
        revenue = (
            union_by_name(
                [deltas, self._table.read()] if self._table.exists() else [deltas]
            )
            .groupBy("purchase_month", "is_delayed")
            .agg(*sum_columns("payments", "total_revenue"))
        )
        return self._table.replace(
            revenue.withColumn("avg_payment", F.expr("total_revenue / payments")),
            batch_label,
        )
