"""Delay breakdowns by month, region, distance, route and delivery stage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.delays.impact import late_vs_on_time_aggregates, mean_order_review_score
from delaylens.functions.measures import (
    haversine_km,
    percent,
    ratio_of_sums,
    sum_columns,
)
from delaylens.functions.times import (
    SECONDS_PER_HOUR,
    days_between,
    period_start,
    seconds_between,
)
from delaylens.operators.frames import block_filter_pushdown
from delaylens.operators.joins import lookup_join
from delaylens.operators.quantiles import exact_quantiles
from delaylens.orders.facts import DELAY, is_late, build_shipments, with_delay
from delaylens.orders.tallies import summarise_orders
from delaylens.sources.schemas import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PROMISED,
    PURCHASED,
    REVIEWS,
    SELLERS,
    SHIPPED,
)
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

DELIVERY_STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, SHIPPED),
    "transit": (SHIPPED, DELIVERED),
}
UNKNOWN_DISTANCE = -1


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate, its month-over-month change and mean review scores per purchase month."""
    orders, reviews = read_tables(spark, folder, ORDERS, REVIEWS)
    purchase_month = period_start(PURCHASED, "month").alias("purchase_month")
    orders_with_month = with_delay(orders).select(
        "order_id", "is_delayed", purchase_month
    )
    monthly_stats = (
        summarise_orders(orders_with_month, reviews=reviews)
        .filter("purchase_month IS NOT NULL")
        .withColumn("review", mean_order_review_score())
        .groupBy("purchase_month")
        .agg(*late_vs_on_time_aggregates())
        .withColumn("late_pct", percent("late_orders", "orders"))
    )
    # An unpartitioned window is safe here: the input has at most one row per calendar month.
    prev_month_window = Window.orderBy(
        F.expr("year(purchase_month) * 12 + month(purchase_month)")
    ).rangeBetween(-1, -1)
    late_pct_change = (
        F.col("late_pct") - F.max("late_pct").over(prev_month_window)
    ).alias("late_pct_change")
    return monthly_stats.select(
        "purchase_month",
        "orders",
        "late_orders",
        "late_pct",
        "avg_review_late",
        "avg_review_other",
        late_pct_change,
    )


def delay_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays by customer city, with state subtotals and a grand total."""
    orders, customers = read_tables(spark, folder, ORDERS, CUSTOMERS)
    region_columns = ["customer_state", "customer_city"]
    city_stats = (
        lookup_join(
            with_delay(orders).select("customer_id", DELAY),
            customers.select("customer_id", *region_columns),
            "customer_id",
        )
        .groupBy(*region_columns)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_late()).alias("late_orders"),
            F.count(DELAY).alias("delay_count"),
            F.sum(DELAY).alias("delay_sum"),
        )
    )
    # Roll up the city aggregates instead of the orders to avoid replicating every order once per grouping level.
    region_stats = city_stats.rollup(*region_columns).agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level"
        ),
        *sum_columns("orders", "late_orders"),
        ratio_of_sums("delay_sum", "delay_count").alias("avg_delay_days"),
    )
    late_pct = percent("late_orders", "orders").alias("late_pct")
    return region_stats.select(
        "level", *region_columns, "orders", "late_orders", late_pct, "avg_delay_days"
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lng`` per ``zip_prefix``. The median is robust to outliers."""
    points = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ).dropna()
    return exact_quantiles(
        points,
        ["zip_prefix"],
        {"lat": ("geolocation_lat", 0.5), "lng": ("geolocation_lng", 0.5)},
    )


def delay_by_distance(
    spark: SparkSession, folder: str, band_km: int = 250
) -> DataFrame:
    """Aggregate delays by seller-to-customer distance band, using -1 for unknown distances."""
    orders, items, customers, sellers, geolocation = read_tables(
        spark, folder, ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    zip_centroids = materialize(compute_zip_centroids(geolocation))

    def geocode(df: DataFrame, role: str) -> DataFrame:
        addresses = df.selectExpr(f"{role}_id", f"{role}_zip_code_prefix AS zip_prefix")
        geocoded = lookup_join(addresses, zip_centroids, "zip_prefix", "inner")
        return geocoded.selectExpr(
            f"{role}_id", f"lat AS {role}_lat", f"lng AS {role}_lng"
        )

    delays = with_delay(orders).select("order_id", "customer_id", DELAY)
    destinations = lookup_join(
        delays, geocode(customers, "customer"), "customer_id"
    ).drop("customer_id")
    origins = materialize(geocode(sellers, "seller"))
    routes = lookup_join(
        build_shipments(items, destinations), origins, "seller_id", sampled_from=items
    )

    distance_km = haversine_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    band_start = F.coalesce(
        F.floor(distance_km / band_km) * band_km, F.lit(UNKNOWN_DISTANCE)
    ).cast("int")
    return routes.groupBy(band_start.alias("band_start_km")).agg(
        F.count("*").alias("shipments"),
        F.count_if(is_late()).alias("late_shipments"),
        F.avg(DELAY).alias("avg_delay_days"),
    )


def promise_accuracy_by_route(
    spark: SparkSession, folder: str, on_time_share: float = 0.95
) -> DataFrame:
    """Compare promised and actual delivery days for each pair of seller state and customer state.

    ``days_to_add`` is the shift in promised dates that would put ``on_time_share`` of the route's shipments on time;
    a negative value indicates slack. Orders with an unknown delay are excluded, and null states form their own group.
    """
    orders, items, customers, sellers = read_tables(
        spark, folder, ORDERS, ITEMS, CUSTOMERS, SELLERS
    )
    duration_columns = (
        days_between(PURCHASED, end).alias(name)
        for name, end in (("promised", PROMISED), ("taken", DELIVERED))
    )
    delivered_orders = block_filter_pushdown(
        orders.select("order_id", "customer_id", *duration_columns)
    ).dropna(subset=["promised", "taken"])
    orders_with_state = lookup_join(
        delivered_orders,
        customers.select("customer_id", "customer_state"),
        "customer_id",
        sampled_from=orders,
    )
    shipments = build_shipments(items, orders_with_state.drop("customer_id"))
    # Whole-day durations have low cardinality, so exact quantiles need little memory on any route.
    return (
        lookup_join(
            shipments,
            sellers.select("seller_id", "seller_state"),
            "seller_id",
            sampled_from=items,
        )
        .withColumn(DELAY, F.expr("taken - promised"))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("shipments"),
            percent(F.count_if(is_late()), F.count("*")).alias("late_pct"),
            F.median("promised").alias("median_promised_days"),
            F.median("taken").alias("median_delivery_days"),
            F.percentile(DELAY, on_time_share).alias("days_to_add"),
        )
    )


def delivery_stage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize hours spent in approval, seller handling and transit for late versus other orders."""
    (orders,) = read_tables(spark, folder, ORDERS)
    wide_durations = with_delay(orders).select(
        "is_delayed",
        *(
            seconds_between(*bounds).alias(stage)
            for stage, bounds in DELIVERY_STAGES.items()
        ),
    )
    durations = (
        block_filter_pushdown(wide_durations)
        .unpivot("is_delayed", list(DELIVERY_STAGES), "stage", "seconds")
        .dropna()
    )
    stage_stats = exact_quantiles(
        durations,
        ["stage", "is_delayed"],
        {"median": ("seconds", 0.5), "p90": ("seconds", 0.9)},
        F.count("*").alias("orders"),
        F.count_if(F.col("seconds") < 0).alias("negative_orders"),
        F.avg("seconds").alias("avg"),
    )
    hour_columns = (
        (F.col(name) / SECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("avg", "median", "p90")
    )
    return stage_stats.select(
        "stage", "is_delayed", "orders", "negative_orders", *hour_columns
    )
