"""Clean a single CSV dataset or all CSV datasets in a folder."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from delaylens.cleaning.cleaner import (
    TIMESTAMP,
    DatasetReport,
    clean_dataset,
    log_report,
)
from delaylens.cleaning.rules import HIGH_THRESHOLD, LOW_THRESHOLD, validate_thresholds
from delaylens.operators.frames import create_literal_table
from delaylens.session import parallel_map
from delaylens.sources import files
from delaylens.sources.csv_files import (
    CSV_SUFFIX,
    UNCOMPRESSED,
    find_datasets,
    read_csv,
)
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.schemas import KEY_COLUMNS
from delaylens.sources.scratch import short_lived_scratch
from delaylens.sources.tables import cleaned_path, stored_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveReport:
    """Cleaning results: a report for each cleaned dataset and an error message for each failed one."""

    spark: SparkSession
    cleaned_folder: str
    cleaned: Mapping[str, DatasetReport]
    failed: Mapping[str, str]

    def read(self, dataset: str) -> DataFrame:
        """Read a cleaned dataset with the schema inferred during cleaning."""
        return read_csv(
            self.spark,
            cleaned_path(self.cleaned_folder, dataset),
            self.cleaned[dataset].schema,
        )

    def summary(self) -> DataFrame:
        """Return the original, final and dropped row and column counts for each cleaned dataset."""
        shapes = (
            (
                name,
                report.original_rows,
                len(report.columns),
                report.final_rows,
                len(report.final_columns),
            )
            for name, report in self.cleaned.items()
        )
        schema = "dataset string, original_rows bigint, original_cols int, final_rows bigint, final_cols int"
        return create_literal_table(self.spark, shapes, schema).selectExpr(
            "*",
            "original_rows - final_rows AS rows_dropped",
            "original_cols - final_cols AS cols_dropped",
        )

    def statuses(self) -> DataFrame:
        """Return each dataset's status, with final row and column counts on success or the error on failure."""
        rows = [
            (name, "failed", None, None, error) for name, error in self.failed.items()
        ]
        rows += [
            (name, "cleaned", report.final_rows, len(report.final_columns), None)
            for name, report in self.cleaned.items()
        ]
        schema = "dataset string, status string, final_rows bigint, final_cols int, error string"
        return create_literal_table(self.spark, rows, schema)

    def columns(self) -> DataFrame:
        """Return each column's type and missing value count before and after cleaning."""
        rows = (
            (name, *astuple(column))
            for name, report in self.cleaned.items()
            for column in report.columns
        )
        schema = (
            "dataset string, column_name string, inferred_type string, final_type string, notation string, "
            "missing_before bigint, times_lost bigint, action string, missing_after bigint, "
            "earliest timestamp_ntz, latest timestamp_ntz"
        )
        return create_literal_table(self.spark, rows, schema)

    def time_columns(self) -> DataFrame:
        """Return each timestamp column's format and its counts of parsed and unparseable values."""
        timestamp_stats = (
            self.columns()
            .filter(f"final_type = '{TIMESTAMP}'")
            .join(self.summary(), "dataset")
        )
        parsed_expr = "original_rows - missing_before - times_lost AS parsed"
        return timestamp_stats.selectExpr(
            "dataset",
            "column_name",
            "notation",
            "missing_before",
            parsed_expr,
            "times_lost",
            "action",
            "final_rows",
        )


def clean_archive(
    spark: SparkSession,
    archive_folder: str,
    cleaned_folder: str,
    high: float = HIGH_THRESHOLD,
    low: float = LOW_THRESHOLD,
    guess_times: bool = False,
    verbatim: Collection[str] = KEY_COLUMNS,
    order_by: str | None = None,
    typed_folder: str | None = None,
    compression: str = UNCOMPRESSED,
) -> ArchiveReport:
    """Run ``clean_file`` on each ``<name>.csv`` in the folder. A failure in one dataset does not stop the others.

    Malformed datasets are reported as failed. Any other error may be transient and is raised after all datasets
    have been attempted.
    """
    validate_thresholds(high, low)
    datasets = find_datasets(spark, archive_folder)

    def try_clean(name: str) -> DatasetReport | str:
        try:
            options = guess_times, verbatim, order_by, typed_folder, compression
            return clean_file(
                spark, datasets[name], cleaned_folder, high, low, *options
            )
        except BrokenCsvError as error:
            return f"{type(error).__name__}: {error}"

    results = dict(zip(datasets, parallel_map(spark, try_clean, datasets)))
    return ArchiveReport(
        spark,
        cleaned_folder,
        cleaned={
            name: result
            for name, result in results.items()
            if isinstance(result, DatasetReport)
        },
        failed={
            name: result for name, result in results.items() if isinstance(result, str)
        },
    )


def clean_file(
    spark: SparkSession,
    path: str,
    cleaned_folder: str,
    high: float = HIGH_THRESHOLD,
    low: float = LOW_THRESHOLD,
    guess_times: bool = False,
    verbatim: Collection[str] = KEY_COLUMNS,
    order_by: str | None = None,
    typed_folder: str | None = None,
    compression: str = UNCOMPRESSED,
) -> DatasetReport:
    """Write one ``<name>.csv`` of any size as ``<name>_cleaned.csv``, and log its report: see ``clean_dataset``.

    If that fails, whatever an earlier run wrote for the dataset is marked as withdrawn, and is read no more.
    """
    name = files.get_entry(spark, path).name.removesuffix(CSV_SUFFIX)
    output_path = cleaned_path(cleaned_folder, name)
    typed_path = typed_folder and stored_path(typed_folder, name)
    validate_thresholds(high, low)
    options = guess_times, verbatim, order_by, typed_path, compression
    try:
        with short_lived_scratch(spark):
            report = clean_dataset(spark, path, output_path, high, low, *options)
    except Exception as error:
        log.error("%s could not be cleaned: %s", name, error)
        for stale_path in filter(None, (output_path, typed_path)):
            files.mark_stale(spark, stale_path, f"{path} could not be cleaned: {error}")
        raise
    log_report(name, report)
    return report
