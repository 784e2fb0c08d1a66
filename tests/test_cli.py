"""Tests for the CLI, run in-process with the shared test Spark session."""

import json

import pytest

from delaylens.catalog import REPORTS
from delaylens.cli import main
from delaylens.sources.csv_files import read_csv_text
from delaylens.sources.tables import read_stored
from tests.marketplace import order, write_archive, write_rows


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_stages_run_individually_and_export_as_csv(run, spark, sparse_folder, tmp_path):
    analytics_folder = tmp_path / "analytics"
    assert (
        json.loads(run("facts", sparse_folder, analytics_folder))["order_fact_table"][
            "unique_orders"
        ]
        == 2
    )
    run("delays", sparse_folder, analytics_folder)
    assert (
        json.loads(run("sellers", analytics_folder))["seller_performance_table"][
            "total_sellers"
        ]
        == 1
    )
    run("products", sparse_folder, analytics_folder)
    assert "seller_delay_distribution" in run(
        "charts", analytics_folder, tmp_path / "charts"
    )
    assert len(json.loads(run("export", analytics_folder, tmp_path / "csv"))) == 9
    assert (
        read_csv_text(
            spark, str(tmp_path / "csv" / "delay_bucket_analysis.csv")
        ).count()
        == 5
    )


def test_clean_writes_valid_datasets_before_exiting_with_error(run, tmp_path):
    (tmp_path / "sound.csv").write_text("id\n1\n")
    (tmp_path / "empty.csv").touch()
    with pytest.raises(SystemExit, match="not cleaned: empty"):
        run("clean", tmp_path, tmp_path / "cleaned", "--high", 0.5)
    assert (tmp_path / "cleaned" / "sound_cleaned.csv" / "_SUCCESS").exists()


def test_clean_file_prints_report_and_rejects_missing_file(run, tmp_path):
    (tmp_path / "sent.csv").write_text("id,sent_at\n2,2023-03-25\n1,3/25/23 10:00\n")
    stdout = run(
        "clean-file",
        tmp_path / "sent.csv",
        tmp_path / "cleaned",
        "--guess-times",
        "--order-by",
        "id",
    )
    timestamp_column = json.loads(stdout)["columns"][1]
    assert (timestamp_column["notation"], timestamp_column["earliest"]) == (
        "M/d/yy H:mm",
        "2023-03-25 10:00:00",
    )
    with pytest.raises(SystemExit, match="no such file"):
        run("clean-file", tmp_path / "absent.csv", tmp_path / "cleaned")


def test_orders_as_of_writes_snapshot_readable_by_reports(run, sparse_folder, tmp_path):
    run(
        "report",
        "order_history_job",
        sparse_folder,
        "--set",
        f"output_folder={tmp_path}",
    )
    run("orders-as-of", tmp_path, "2023-09-01", tmp_path / "past")
    assert "2023-01-01" in run("report", "daily_order_backlog", tmp_path / "past")


def test_full_run_writes_csv_and_self_comparison_finds_no_changes(
    run, spark, odd_folder, tmp_path
):
    run(
        "run",
        write_archive(spark, odd_folder, tmp_path / "archive"),
        tmp_path,
        "--format",
        "csv",
    )
    assert [
        len(list((tmp_path / folder).glob("*.csv")))
        for folder in ("analytics", "charts")
    ] == [9, 15]
    run(
        "compare",
        tmp_path / "analytics",
        tmp_path / "analytics",
        tmp_path,
        "--format",
        "csv",
    )
    assert read_stored(spark, str(tmp_path), "run_changes").collect() == []


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(
        SystemExit, match="no such table: .*order_facts_reviews_revenue"
    ):
        run("sellers", tmp_path)


def test_report_is_printed_and_saved(run, spark, sparse_folder, tmp_path):
    assert "Low Risk" in run(
        "report", "seller_risk_buckets", sparse_folder, "--output", tmp_path
    )
    assert read_stored(spark, str(tmp_path), "seller_risk_buckets").count() == 3


def test_report_accepts_parameter_overrides(run, spark, sparse_folder, tmp_path):
    run(
        "report",
        "seller_late_threshold",
        sparse_folder,
        "--set",
        "thresholds=[5, 50]",
        "--output",
        tmp_path,
    )
    assert [
        row.threshold
        for row in read_stored(spark, str(tmp_path), "seller_late_threshold").collect()
    ] == [5, 50]


def test_incremental_commands_report_changes(run, sparse_folder, tmp_path):
    merge_output = run("merge-orders", sparse_folder, sparse_folder, tmp_path / "facts")
    assert json.loads(merge_output) == {"changed_orders": 0}
    results = [
        json.loads(
            run("refresh-sellers", "monday", sparse_folder, tmp_path / "sellers")
        )
        for _ in range(2)
    ]
    assert results == [{"added": True}, {"added": False}]


def test_stream_processes_available_data_and_stops(run, tmp_path):
    write_rows(
        tmp_path / "landing" / "market_orders" / "1.parquet",
        "market_orders",
        [order("o", 1)],
    )
    assert "2023-05-02" in run(
        "stream", "weekly_late_rate", tmp_path / "landing", tmp_path / "output"
    )


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in REPORTS)
