"""A seller table updated incrementally with new orders, without reprocessing historical ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import sum_columns
from delaylens.operators.membership import bloom_prefilter
from delaylens.orders.facts import DELAY
from delaylens.orders.tallies import (
    ORDER_TOTAL_COLUMNS,
    build_delay_histogram,
    compute_seller_item_totals,
)
from delaylens.sellers.performance import SELLER_COLUMNS, seller_performance
from delaylens.sources.scratch import materialize, short_lived_scratch
from delaylens.sources.versioned import VersionedTable

_COUNTERS = ("orders", *ORDER_TOTAL_COLUMNS)


class CurrentSellers:
    """The seller table, stored with each seller's delay histogram.

    A histogram has one bin per day of delay, regardless of the seller's order volume. Histograms are additive,
    and every metric, including exact quantiles, can be derived from them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, ["seller_id"])

    def read(self) -> DataFrame:
        return self._table.read().select(*SELLER_COLUMNS)

    def add_load(
        self,
        load_id: str,
        orders: DataFrame,
        items: DataFrame,
        reviews: DataFrame,
        payments: DataFrame,
    ) -> bool:
        """Add a batch of new orders. Return False without changing the table if ``load_id`` was already applied.

        ``orders`` must not overlap with earlier loads. Items, reviews and payments of other orders are ignored.
        """
        if self._table.has(load_id):
            return False
        # Apply a Bloom filter at scan time to avoid shuffling rows from earlier loads.
        order_ids = orders.select("order_id")
        items, reviews, payments = (
            bloom_prefilter(df, order_ids, "order_id")
            for df in (items, reviews, payments)
        )
        histogram = build_delay_histogram(
            compute_seller_item_totals(orders, items, reviews, payments), "seller_id"
        )
        entries = F.collect_list(F.struct(DELAY, *_COUNTERS))
        with short_lived_scratch(orders.sparkSession):
            if self._table.exists():
                histogram = self._with_history(materialize(histogram))
            return self._table.upsert(
                seller_performance(histogram, histogram_entries=entries), load_id
            )

    def _with_history(self, histogram: DataFrame) -> DataFrame:
        affected_sellers = self._table.read_keys(histogram)
        combined = histogram.unionByName(
            affected_sellers.select("seller_id", F.inline("histogram_entries"))
        )
        return (
            combined.repartition("seller_id")
            .groupBy("seller_id", DELAY)
            .agg(*sum_columns(*_COUNTERS))
        )
