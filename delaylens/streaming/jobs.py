"""Registry of streaming jobs and their input tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from delaylens.sources import files
from delaylens.sources.schemas import ITEMS, ORDER_UPDATES, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.tables import read_tables
from delaylens.streaming.deliveries import LiveDelayBuckets, WeeklyLateRate
from delaylens.streaming.feeds import read_feed, await_queries
from delaylens.streaming.reviews import LateReviewAlerts, ReviewIngest
from delaylens.streaming.sales import LiveRevenueByDelay, LiveSellerRisk


class Stream(NamedTuple):
    job: type
    arriving: tuple[str, ...]
    at_rest: tuple[str, ...] = ()


STREAMS = {
    "review_ingest": Stream(ReviewIngest, (REVIEWS,)),
    "late_review_alerts": Stream(LateReviewAlerts, (ORDERS, REVIEWS)),
    "delay_buckets": Stream(LiveDelayBuckets, (ORDER_UPDATES,)),
    "weekly_late_rate": Stream(WeeklyLateRate, (ORDERS,)),
    "seller_risk": Stream(LiveSellerRisk, (ITEMS,), (ORDERS, REVIEWS, PAYMENTS)),
    "revenue_by_delay": Stream(LiveRevenueByDelay, (PAYMENTS,), (ORDERS,)),
}


def run_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    output_dir: str,
    tables_dir: str | None = None,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a job on the files in ``<landing_dir>/<table>`` until it terminates, and return its output table.

    Without ``every``, it stops after processing the available data. When restarted with the same output
    directory, it resumes from its checkpoint.
    """
    stream = STREAMS[name]
    if stream.at_rest and tables_dir is None:
        raise ValueError(
            f"{name} needs a folder with the tables {', '.join(stream.at_rest)}"
        )
    job = stream.job(spark, output_dir)
    feeds = (
        read_feed(spark, files.join_path(landing_dir, table), table, file_format)
        for table in stream.arriving
    )
    await_queries(
        job.start(*feeds, *read_tables(spark, tables_dir, *stream.at_rest), every=every)
    )
    return job.read()
