"""Test the physical plans of the main reports with automatic broadcast joins disabled."""

import re

import pytest

from delaylens.catalog import REPORTS


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(report: str) -> str:
        REPORTS[report](session, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_delay_bucket_analysis_shuffles_by_order_once_without_join(plan_of):
    plan = plan_of("delay_bucket_analysis")
    assert (
        shuffle_keys(plan) == ["order_id", "delivery_delay_days", "delay_bucket"]
        and "Join" not in plan
    )


def test_detail_report_shuffles_each_table_once(plan_of):
    assert shuffle_keys(plan_of("order_facts_reviews_revenue")) == ["order_id"] * 4


def test_seller_order_count_reuses_join_partitioning(plan_of):
    plan = plan_of("top_risky_sellers")
    assert (
        shuffle_keys(plan) == ["order_id", "order_id", "seller_id"]
        and "TakeOrderedAndProject" in plan
    )


def test_scans_prune_unused_columns(plan_of):
    assert sorted(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of("seller_checks"))
    ) == [
        "order_id:string",
        "order_id:string",
        "order_id:string,order_purchase_timestamp:string,order_delivered_customer_date:string,"
        "order_estimated_delivery_date:string",
        "order_id:string,seller_id:string",
    ]


@pytest.mark.parametrize(
    "report",
    ["missing_value_profile", "cleaning_column_report", "cleaning_threshold_sweep"],
)
def test_cleaning_reports_scan_each_table_once(plan_of, report):
    assert plan_of(report).count("ReadSchema") == 8
