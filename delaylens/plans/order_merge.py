"""An order fact table updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators.membership import bloom_semi_join
from delaylens.orders.facts import order_facts
from delaylens.orders.versions import (
    VERSION_KEY,
    get_latest_versions,
    filter_newer_versions,
)
from delaylens.sources.schemas import EXPORTED_COLUMNS, ORDER_UPDATES, ORDERS
from delaylens.sources.scratch import materialize, short_lived_scratch
from delaylens.sources.versioned import VersionedTable

_ORDER_COLUMNS = [*EXPORTED_COLUMNS[ORDERS], *VERSION_KEY]


class CurrentOrderFacts:
    """The order facts with version columns, which are null until the change feed first updates the order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, ["order_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def initialize(self, orders: DataFrame, items: DataFrame) -> None:
        """Write the initial version of the table. No-op if it is already initialized."""
        null_version_columns = {
            name: F.lit(None).cast(EXPORTED_COLUMNS[ORDER_UPDATES][name])
            for name in VERSION_KEY
        }
        self._table.replace(
            order_facts(
                orders.withColumns(null_version_columns).select(*_ORDER_COLUMNS), items
            ),
            "initial",
        )

    def merge(self, updates: DataFrame, items: DataFrame) -> int:
        """Upsert the orders that are new or have a newer version in the batch, and return their count.

        Merges are atomic and idempotent, and batches may arrive out of order.
        Only the stored facts and items that belong to the batch's orders are shuffled or written.
        """
        with short_lived_scratch(updates.sparkSession):
            latest = materialize(get_latest_versions(updates))
            changed_orders = materialize(
                filter_newer_versions(latest, self._table.read_keys(latest)).select(
                    *_ORDER_COLUMNS
                )
            )
            changed_count, max_change_id = changed_orders.agg(
                F.count("*"), F.max("change_id")
            ).first()
            if changed_count:
                affected_items = materialize(
                    bloom_semi_join(
                        items, changed_orders.select("order_id"), "order_id"
                    )
                )
                self._table.upsert(
                    order_facts(changed_orders, affected_items),
                    f"change{max_change_id}",
                )
        return changed_count
