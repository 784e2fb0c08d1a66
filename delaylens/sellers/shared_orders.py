"""Effects of multi-item and multi-seller orders on seller metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import total
from delaylens.operators.components import connected_components
from delaylens.operators.joins import lookup_join
from delaylens.orders.tallies import summarise_orders
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables


def seller_revenue_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each seller's reported revenue with its allocated share of actual payments.

    The seller table counts an order's full payment once per item and review. Allocated revenue
    splits the payment evenly across the order's items.
    """
    orders, items, reviews, payments = read_tables(
        spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS
    )
    revenue_per_item = summarise_orders(
        orders.select("order_id"), items=items, reviews=reviews, payments=payments
    ).selectExpr(
        "order_id",
        "payment_sum * greatest(score_rows, 1) AS reported",
        "try_divide(payment_sum, item_rows) AS allocated",
    )
    return (
        lookup_join(
            items.select("order_id", "seller_id").dropna(),
            revenue_per_item,
            "order_id",
            "inner",
        )
        .groupBy("seller_id")
        .agg(
            total("reported").alias("reported_revenue"),
            total("allocated").alias("allocated_revenue"),
        )
        .withColumn("inflation", F.try_divide("reported_revenue", "allocated_revenue"))
    )


def multiseller_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of sellers linked by shared orders. Metrics within a component are interdependent."""
    return find_seller_groups(*read_tables(spark, folder, ITEMS))


def find_seller_groups(items: DataFrame) -> DataFrame:
    """Return each seller's group ID (the group's lowest seller ID), group size and own shared order count."""
    order_sellers = items.select("order_id", "seller_id").dropna()
    # Linking an order's sellers to one anchor seller gives the same components as linking every pair.
    anchors = (
        order_sellers.groupBy("order_id")
        .agg(F.min("seller_id").alias("anchor"), F.max("seller_id").alias("other"))
        .filter("anchor != other")
        .drop("other")
    )
    shared_order_id = F.when(F.col("anchor").isNotNull(), F.col("order_id"))
    edges = materialize(
        lookup_join(order_sellers, anchors, "order_id")
        .groupBy("seller_id", "anchor")
        .agg(F.count_distinct(shared_order_id).alias("orders"))
    )
    components = connected_components(edges.selectExpr("seller_id AS a", "anchor AS b"))
    members = materialize(
        edges.groupBy("seller_id")
        .agg(F.sum("orders").alias("shared_orders"))
        .join(components.withColumnRenamed("vertex", "seller_id"), "seller_id", "left")
        .withColumn("component", F.coalesce("component", "seller_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("seller_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component").select(
        "seller_id", "group_id", "group_size", "shared_orders"
    )
