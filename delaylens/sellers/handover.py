"""Attribution of late deliveries to the seller or the carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import percent
from delaylens.operators.frames import block_filter_pushdown
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import with_delay
from delaylens.sources.schemas import ITEMS, ORDERS, SHIPPED
from delaylens.sources.tables import read_tables


def seller_handover_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count each seller's missed carrier handover deadlines and the late deliveries that follow them.

    An order counts once per seller, against that seller's earliest deadline in the order, and only if both the
    deadline and the handover time are non-null. ``late_after_met`` counts late deliveries attributed to the carrier.
    """
    orders, items = read_tables(spark, folder, ORDERS, ITEMS)
    handovers = block_filter_pushdown(
        with_delay(orders).select("order_id", SHIPPED, "is_delayed")
    ).dropna()
    deadlines = (
        items.groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
        .dropna()
    )
    return (
        lookup_join(deadlines, handovers, "order_id", "inner", sampled_from=items)
        .withColumn("is_missed", F.col(SHIPPED) > F.col("deadline"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if("is_missed").alias("missed_deadlines"),
            F.expr("count_if(is_delayed AND is_missed) AS late_after_missed"),
            F.expr("count_if(is_delayed AND NOT is_missed) AS late_after_met"),
        )
        .withColumn("missed_pct", percent("missed_deadlines", "shipments"))
    )
