"""Tests for the full pipeline, resumed runs and incrementally updated tables."""

import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from delaylens.charts.axes import describe_axes
from delaylens.charts.datasets import CHARTS, WARNING_THRESHOLD
from delaylens.cleaning import archive
from delaylens.definitions import load_query
from delaylens.plans import previews, stages
from delaylens.plans.comparison import compare_analysis_runs, compare_runs
from delaylens.plans.csv_run import analysis_csv_job
from delaylens.plans.full_run import CONTROL_COLUMNS, AnalysisRun
from delaylens.plans.order_merge import CurrentOrderFacts
from delaylens.plans.seller_refresh import CurrentSellers
from delaylens.sources import csv_files
from delaylens.sources.schemas import (
    ARCHIVE_TABLES,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
)
from delaylens.sources.tables import CSV, MissingColumnError, read_stored, read_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    sql_records,
    write_expected_cleaned_tables,
)
from tests.marketplace import (
    item,
    order,
    payment,
    review,
    update,
    write_archive,
    write_marketplace,
)


@pytest.fixture(scope="module")
def finished(spark, odd_folder, tmp_path_factory):
    """Run the pipeline on the dirty marketplace dataset and return the run and its check results."""
    folder = tmp_path_factory.mktemp("run")
    analysis = AnalysisRun(
        spark,
        write_archive(spark, odd_folder, folder / "archive"),
        str(folder / "output"),
    )
    return analysis, analysis.run()


@pytest.fixture
def analysis(finished, tmp_path):
    """Return a copy of the completed run that a test can safely modify."""
    shutil.copytree(finished[0].output_folder, tmp_path / "output")
    return replace(finished[0], output_folder=str(tmp_path / "output"))


@pytest.fixture(scope="module")
def cleaned_folder(odd_folder, tmp_path_factory):
    return write_expected_cleaned_tables(odd_folder, tmp_path_factory.mktemp("cleaned"))


def list_part_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


@pytest.mark.parametrize(
    "table, defined_as",
    [
        (stages.ORDER_PRODUCTS, "order_products_table"),
        (stages.DELAY_IMPACT, "delay_impact"),
        (stages.DELAY_BUCKET_TABLE, "delay_bucket_analysis"),
        (stages.SELLER_TABLE, "seller_performance"),
        (stages.RISK_LEVEL_TABLE, "seller_risk_buckets"),
        (stages.PRODUCT_TABLE, "product_analysis"),
        (stages.CATEGORY_TABLE, "category_analysis"),
    ],
)
def test_run_output_matches_reference_sql_on_cleaned_tables(
    finished, cleaned_folder, table, defined_as
):
    assert_matches_sql(finished[0].table(table), load_query(defined_as), cleaned_folder)


def test_run_writes_all_outputs_and_reports_checks(finished):
    analysis, checks = finished
    outputs = {
        analysis.cleaned_folder: [f"{name}_cleaned" for name in ARCHIVE_TABLES],
        analysis.analytics_folder: CONTROL_COLUMNS,
        analysis.charts_folder: CHARTS,
    }
    for folder, names in outputs.items():
        assert sorted(path.stem for path in Path(folder).iterdir()) == sorted(names)

    row_counts = {
        row.table_name: row.row_count for row in analysis.control_totals().collect()
    }
    assert checks["cleaning"][ITEMS]["final_rows"] == row_counts[stages.ORDER_PRODUCTS]
    assert (
        checks["facts"][stages.ORDER_FACTS]["number_of_rows"]
        == row_counts[stages.ORDER_FACTS]
    )
    assert (
        checks["facts"][stages.ORDER_FACTS]["unique_orders"]
        == checks["cleaning"][ORDERS]["final_rows"]
    )
    assert (
        checks["sellers"][stages.SELLER_TABLE]["total_sellers"]
        == row_counts[stages.SELLER_TABLE]
    )


def test_chart_data_includes_all_plot_elements(spark, finished):
    histogram = read_stored(
        spark, finished[0].charts_folder, "seller_delay_distribution"
    )
    assert dict(histogram.groupBy("layer").count().collect()) == {
        "bars": 25,
        "curve": 200,
        "warning_line": 1,
    }
    assert histogram.where("layer = 'warning_line'").first().x == WARNING_THRESHOLD

    points = read_stored(
        spark, finished[0].charts_folder, "revenue_vs_reviews"
    ).toPandas()
    assert (points.marker_size.min(), points.marker_size.max()) == (20, 200)
    assert (points.mean_revenue[0], points.mean_review[0]) == pytest.approx(
        (points.x.mean(), points.value.mean())
    )


def test_rerun_overwrites_all_files_and_is_idempotent(analysis):
    files = list_part_files(analysis.output_folder)
    totals = analysis.control_totals().collect()
    analysis.run()
    assert not files & list_part_files(analysis.output_folder)
    assert_same_rows(analysis.control_totals().collect(), totals)


def test_run_resumes_from_failed_stage(analysis, monkeypatch):
    totals = analysis.control_totals().collect()
    attempts = []
    seller_path = Path(analysis.analytics_folder, f"{stages.SELLER_TABLE}.parquet")
    non_seller_files = {
        path
        for path in list_part_files(analysis.analytics_folder)
        if "seller" not in path.parent.name
    }
    preserved_files = list_part_files(analysis.cleaned_folder) | non_seller_files

    def fail_during_write(*_):
        attempts.append(1)
        # Simulate a partially written Parquet file.
        (seller_path / "part-torn.parquet").write_text("PAR1")
        raise ConnectionError("the cluster went away")

    (seller_path / "_SUCCESS").unlink()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, "score_sellers", fail_during_write)
        analysis.run(resume=True)
    assert len(attempts) == 4

    assert list(analysis.run(resume=True)) == [
        "cleaning",
        "facts",
        "delays",
        "sellers",
        "products",
        "charts",
    ]
    assert preserved_files <= list_part_files(analysis.output_folder)
    assert_same_rows(analysis.control_totals().collect(), totals)


def test_resume_reuses_outputs_only_if_config_is_unchanged(analysis):
    files = list_part_files(analysis.output_folder)
    analysis.run(resume=True)
    assert list_part_files(analysis.output_folder) == files
    # At this threshold, cleaning drops every column with more than a few nulls, so the fact tables cannot be built.
    with pytest.raises(MissingColumnError, match="order_delivered_customer_date"):
        replace(analysis, high=0.01, low=0).run(resume=True)


def test_stale_output_does_not_mask_corrupt_or_missing_input(analysis, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / f"{ORDERS}.csv").touch()
    (tmp_path / "archive" / f"{GEOLOCATION}.csv").touch()
    error_pattern = f"{ORDERS}: BrokenCsvError.*{GEOLOCATION}: BrokenCsvError.*{ITEMS}: not in the archive"
    with pytest.raises(Exception, match=error_pattern):
        replace(analysis, archive_folder=str(tmp_path / "archive")).run()


def test_resume_rebuilds_dataset_after_transient_error_and_parses_only_raw_csv(
    analysis, monkeypatch
):
    totals = analysis.control_totals().collect()
    clean_dataset = archive.clean_dataset
    read_records = csv_files.read_records
    pending_errors = [ConnectionError("the store went away")]
    parsed_folders = set()

    def flaky_clean_dataset(spark, path, *options):
        if GEOLOCATION in path and pending_errors:
            raise pending_errors.pop()
        return clean_dataset(spark, path, *options)

    def spy_read_records(spark, path, first_part):
        parsed_folders.add(Path(path).parent)
        return read_records(spark, path, first_part)

    monkeypatch.setattr(archive, "clean_dataset", flaky_clean_dataset)
    monkeypatch.setattr(csv_files, "read_records", spy_read_records)
    cleaned_path = Path(analysis.cleaned_folder, f"{GEOLOCATION}_cleaned.csv")
    (cleaned_path / "_SUCCESS").unlink()
    analysis.run(resume=True)
    assert not pending_errors and [path.name for path in cleaned_path.glob("_*")] == [
        "_SUCCESS"
    ]
    assert parsed_folders == {Path(analysis.archive_folder)}
    assert_same_rows(analysis.control_totals().collect(), totals)


def test_seller_job_reads_detail_table_without_rewriting_it(
    spark, analysis, cleaned_folder, empty_folder
):
    detail_files = list_part_files(
        f"{analysis.analytics_folder}/{stages.DETAIL}.parquet"
    )
    sellers = previews.seller_performance_job(
        spark, empty_folder, analysis.analytics_folder
    )
    assert_matches_sql(sellers, load_query("seller_performance"), cleaned_folder)
    assert (
        list_part_files(f"{analysis.analytics_folder}/{stages.DETAIL}.parquet")
        == detail_files
    )


def test_delivery_before_purchase_logs_warning(spark, tmp_path, caplog):
    orders = [order("a day before", -121), order("at once", -120)]
    folder = write_marketplace(
        tmp_path / "tables",
        market_orders=orders,
        order_items=[item("a day before")] * 2,
    )
    with caplog.at_level(logging.WARNING):
        stages.build_facts(spark, folder, str(tmp_path / "analytics"))
    assert "order_fact_table: 2 row(s) have negative delivery_days" in caplog.text


def test_axis_ranges_match_analysis_tables(spark, finished, cleaned_folder):
    charts = {
        name: read_stored(spark, finished[0].charts_folder, name) for name in CHARTS
    }
    axes = {(row.chart, row.axis): row for row in describe_axes(charts).collect()}
    assert len(axes) == 30 and sum(row.is_numeric for row in axes.values()) == 19
    for row in axes.values():
        assert row.caption and row.is_numeric == (row.min_value is not None)
        assert (row.line_value is None) == (row.line_label is None)

    late_pcts = [
        row["percentage_late_deliveries"]
        for row in sql_records(load_query("seller_performance"), cleaned_folder)
    ]
    revenues = [
        row["total_revenue"]
        for row in sql_records(load_query("product_analysis"), cleaned_folder)
    ]
    assert axes["seller_delay_distribution", "x"][4:7] == (
        min(late_pcts),
        max(late_pcts),
        20,
    )
    assert axes["seller_delay_distribution", "y"].min_value == 0
    assert axes["top_risky_sellers", "x"][4:7] == (
        pytest.approx(sorted(late_pcts)[-10]),
        max(late_pcts),
        None,
    )
    mean_revenue = sum(revenues) / len(revenues)
    assert axes["revenue_vs_reviews", "x"][4:7] == pytest.approx(
        (min(revenues), max(revenues), mean_revenue)
    )

    stored = charts["seller_delay_distribution"].first()
    x_axis = axes["seller_delay_distribution", "x"]
    assert (stored.value_axis, stored.x_caption, stored.x_line_label) == (
        "y",
        x_axis.caption,
        x_axis.line_label,
    )


def test_run_comparison_reports_changes_from_cleaning(spark, sample_folder, tmp_path):
    folders = sample_folder, write_expected_cleaned_tables(
        sample_folder, tmp_path / "cleaned"
    )
    entities = {
        "seller": ("seller_performance", "seller_risk"),
        "product": ("product_analysis", "product_segment"),
    }
    expected = []
    for entity, (table, label_column) in entities.items():
        before, after = (
            {
                row[f"{entity}_id"]: (row[label_column], round(row["total_revenue"], 2))
                for row in records
            }
            for records in (
                sql_records(load_query(table), folder) for folder in folders
            )
        )
        for key in before:
            (old_label, old_revenue), (new_label, new_revenue) = before[key], after.get(
                key, (None, None)
            )
            change = (
                "removed"
                if key not in after
                else "reclassified" if old_label != new_label else "revenue_changed"
            )
            if before[key] != after.get(key):
                expected.append(
                    (
                        entity,
                        key,
                        change,
                        old_label,
                        new_label,
                        old_revenue,
                        new_revenue,
                    )
                )
    assert {row[2] for row in expected} == {
        "removed",
        "reclassified",
        "revenue_changed",
    }
    assert_same_rows(
        compare_analysis_runs(spark, sample_folder, str(tmp_path)).collect(), expected
    )

    before, after, output = (
        str(tmp_path / name) for name in ("before", "after", "output")
    )
    added = compare_runs(spark, after, before, output).where("change = 'added'")
    assert added.count() == sum(row[2] == "removed" for row in expected)
    assert compare_runs(spark, before, before, output).collect() == []
    with pytest.raises(FileNotFoundError, match=stages.SELLER_TABLE):
        compare_runs(spark, before, output, output)


def test_stage_tables_round_trip_through_csv(spark, tmp_path):
    city = 'é,"\r\n'
    customer = dict(
        customer_id="buyer a",
        customer_zip_code_prefix="00123",
        customer_city=city,
        customer_state="NA",
    )
    folder = write_marketplace(
        tmp_path / "tables",
        market_orders=[
            order("a", 2, "2022-03-13 02:30:00"),
            order("b", None, "2022-01-01 00:00:07"),
        ],
        market_customers=[customer],
        order_items=[item("a", price=0.1 + 0.2), item("a", "null", price=1e-9)],
        order_reviews=[review("a", 4)],
        order_payments=[payment("a", 5.0), payment("a", float("nan"))],
        products=[{"product_id": "p", "product_category_name": "toys"}],
    )
    output = tmp_path / "analytics"
    totals = {
        (row[0], row[1]): row[2:]
        for row in analysis_csv_job(spark, folder, str(output)).collect()
    }
    assert sorted(path.name for path in output.iterdir()) == sorted(
        f"{table}.csv" for table in CONTROL_COLUMNS
    )
    expected = {
        (stages.ORDER_FACTS, "order_purchase_timestamp"): (
            3,
            0,
            2 * (71 * 86_400 + 9_000) + 7,
        ),
        (stages.ORDER_FACTS, "customer_zip_code_prefix"): (3, 1, 10),
        (stages.ORDER_FACTS, "customer_city"): (3, 1, 10),
        (stages.ORDER_FACTS, "customer_state"): (3, 3, 0),
        (stages.ORDER_FACTS, "price"): (3, 1, 0.1 + 0.2 + 1e-9),
        (stages.DETAIL, "is_delayed"): (5, 0, 4),
        (stages.DETAIL, "payment_value"): (5, 3, 10),
        (stages.SELLER_TABLE, "seller_id"): (1, 0, 1),
        (stages.RISK_LEVEL_TABLE, "avg_revenue"): (3, 2, 5),
        (stages.CATEGORY_TABLE, "total_sales"): (1, 0, 2),
    }
    assert {key: totals[key] for key in expected} == expected
    assert (
        read_stored(spark, str(output), stages.DETAIL, CSV)
        .where("order_id = 'a'")
        .first()
        .customer_city
        == city
    )


def test_stages_raise_on_missing_inputs(spark, tmp_path):
    folder = str(tmp_path)
    for stage in (
        stages.build_facts,
        stages.measure_delay_impact,
        stages.analyse_products,
        stages.write_chart_data,
    ):
        with pytest.raises(FileNotFoundError):
            stage(spark, folder, folder)
    with pytest.raises(FileNotFoundError, match=stages.DETAIL):
        stages.score_sellers(spark, folder)
    assert not list(tmp_path.iterdir())


def test_merge_upserts_latest_version_of_each_order(spark, tmp_path):
    folder = write_marketplace(
        tmp_path / "tables",
        market_orders=[order("changed", 5), order("untouched", 1)],
        order_items=map(item, ["changed", "changed", "new"]),
        order_updates=[
            update(1, 9, order("changed", None, order_status=None)),
            update(2, 1, order("new", 0)),
            update(3, 8, order("changed", 7)),
            update(4, 1, order("new", 3)),
        ],
    )
    orders, items, updates = read_tables(spark, folder, ORDERS, ITEMS, ORDER_UPDATES)
    facts = CurrentOrderFacts(spark, str(tmp_path / "facts"))
    facts.initialize(orders, items)
    batch_filters = ["change_id <= 2", "change_id > 2", "change_id <= 2"]
    assert [
        facts.merge(updates.where(batch_filter), items)
        for batch_filter in batch_filters
    ] == [2, 1, 0]

    facts.initialize(orders, items)
    actual = facts.read().select(
        "order_id", "seller_id", "order_status", "delivery_delay_days", "change_id"
    )
    updated_rows = [("changed", "s", None, None, 1)] * 2
    expected = [
        *updated_rows,
        ("new", "s", "delivered", 3, 4),
        ("untouched", None, "delivered", 1, None),
    ]
    assert_same_rows(actual.collect(), expected)


def test_incremental_loads_match_full_refresh(spark, odd_folder, tmp_path):
    orders, *child_tables = read_tables(
        spark, odd_folder, ORDERS, ITEMS, REVIEWS, PAYMENTS
    )
    sellers = CurrentSellers(spark, str(tmp_path))
    loads = [
        (f"load{bucket}", orders.where(f"pmod(hash(order_id), 3) = {bucket}"))
        for bucket in (0, 1, 1, 2)
    ]
    applied = [sellers.add_load(*load, *child_tables) for load in loads]
    assert applied == [True, True, False, True]
    assert_matches_sql(sellers.read(), load_query("seller_performance"), odd_folder)
