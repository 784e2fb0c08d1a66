"""Clean a dataset in two passes: profile it, then write the cleaned output and collect its metrics."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from delaylens.cleaning import profile, rules
from delaylens.cleaning.notations import (
    DEFAULT_TIMESTAMP_FORMAT,
    TimestampFormat,
    infer_timestamp_formats,
)
from delaylens.functions.missing import missing_to_null
from delaylens.functions.names import named, quoted
from delaylens.operators.frames import block_filter_pushdown
from delaylens.sources.csv_files import (
    OVERLONG,
    PLACE,
    UNCOMPRESSED,
    read_csv_with_metadata,
    write_csv,
)
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.parquet_files import parquet_options

log = logging.getLogger(__name__)

TIMESTAMP, CATEGORY = "timestamp", "category"
_SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
    CATEGORY: "string",
    TIMESTAMP: "timestamp_ntz",
    **{width: spark_type for width, (_, _, spark_type) in rules.INTEGER_WIDTHS.items()},
}


@dataclass(frozen=True)
class ColumnReport:
    """Cleaning results for one column.

    ``missing_before`` counts empty cells and null markers; ``times_lost`` counts other values that failed to parse.
    When timestamp formats are inferred, ``earliest`` and ``latest`` help check that the format is plausible.
    """

    name: str
    inferred_type: str
    final_type: str
    notation: str | None
    missing_before: int
    times_lost: int
    action: str
    missing_after: int | None
    earliest: datetime | None
    latest: datetime | None


@dataclass(frozen=True)
class DatasetReport:
    original_rows: int
    final_rows: int
    columns: tuple[ColumnReport, ...]

    @property
    def final_columns(self) -> list[ColumnReport]:
        return [column for column in self.columns if column.action != rules.DROPPED]

    @property
    def schema(self) -> str:
        """The output schema as a DDL string, since CSV does not preserve types."""
        return ", ".join(
            f"{quoted(column.name)} {_SPARK_TYPES[column.final_type]}"
            for column in self.final_columns
        )


def clean_dataset(
    spark: SparkSession,
    path: str,
    output_path: str,
    high: float = rules.HIGH_THRESHOLD,
    low: float = rules.LOW_THRESHOLD,
    guess_times: bool = False,
    verbatim: Collection[str] = (),
    order_by: str | None = None,
    parquet_path: str | None = None,
    compression: str = UNCOMPRESSED,
) -> DatasetReport:
    """Infer a CSV dataset's types, drop sparse columns and incomplete rows, and overwrite the output CSV.

    Columns with a null rate of at least ``high`` are dropped, as are rows with a null in any column whose
    null rate is below ``low``. Null rates include unparseable timestamps and are computed before anything is
    dropped. Rows are not deduplicated. Nothing is written if the dataset is malformed.

    Timestamps must match ``yyyy-MM-dd HH:mm:ss`` unless ``guess_times`` is set, which infers each column's format
    from its first valid timestamp, ordered by the ``order_by`` column if it exists and by file order otherwise.
    Columns listed in ``verbatim`` remain strings, even if all their values look numeric.

    If ``parquet_path`` is set, the same rows are also written there as Parquet so downstream readers can skip parsing.
    ``compression`` is the codec for the CSV part files.
    """
    rules.validate_thresholds(high, low)
    raw_df = read_csv_with_metadata(spark, path)
    formats = dict.fromkeys(profile.text_time_columns(raw_df), DEFAULT_TIMESTAMP_FORMAT)
    if guess_times:
        formats |= infer_timestamp_formats(
            raw_df,
            list(formats),
            named(order_by if order_by in raw_df.columns else PLACE),
        )
    normalized_df = missing_to_null(raw_df.drop(PLACE))

    plan = _build_cleaning_plan(
        normalized_df, formats, guess_times, verbatim, high, low
    )
    if plan[0].overlong_rows:
        raise BrokenCsvError(
            f"{plan[0].overlong_rows} row(s) have more fields than the header"
        )
    return _write(
        normalized_df.drop(OVERLONG),
        plan,
        formats,
        output_path,
        parquet_path,
        compression,
    )


def log_report(dataset: str, report: DatasetReport) -> None:
    for column in report.columns:
        log.info("%s: %s", dataset, column)
        if column.times_lost:
            log.warning(
                "%s.%s: %d value(s) are not valid times",
                dataset,
                column.name,
                column.times_lost,
            )
        if column.times_lost > report.original_rows / 2:
            log.warning(
                "%s.%s is probably not written as %s; see guess_times",
                dataset,
                column.name,
                column.notation,
            )
    log.info(
        "%s: %d of %d rows and %d of %d columns are left",
        dataset,
        report.final_rows,
        report.original_rows,
        len(report.final_columns),
        len(report.columns),
    )


def _build_cleaning_plan(
    df: DataFrame,
    formats: Mapping[str, TimestampFormat],
    guess_times: bool,
    verbatim: Collection[str],
    high: float,
    low: float,
) -> list[Row]:
    """Return one row per column with its statistics, final type and cleaning action."""
    parse_exprs = {name: fmt.parse_sql("{0}") for name, fmt in formats.items()}
    statistics = {
        name: {
            **profile.type_inference_stats(samples),
            **profile.LOW_CARDINALITY_STATS,
            "usable": f"count({parse_exprs.get(name, '{0}')})",
            "is_guessed": str(guess_times),
            "earliest": (
                f"min({parse_exprs[name]})"
                if guess_times and name in formats
                else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
            "latest": (
                f"max({parse_exprs[name]})"
                if guess_times and name in formats
                else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
            "overlong_rows": f"count_if({OVERLONG})",
        }
        for name, samples in profile.sample_column_values(df.drop(OVERLONG)).items()
    }
    is_verbatim = F.col("column_name").isin(list(verbatim)) & (F.col("present") > 0)
    inferred_type = F.when(is_verbatim, "text").otherwise(rules.inferred_type())
    profile_df = profile.profile_columns(df, statistics).withColumn(
        "inferred_type", inferred_type
    )
    # Names like "update_count" are false positives: numeric and boolean columns with no timestamps keep their type.
    is_timestamp_compatible = F.expr(
        "inferred_type = 'text' OR usable > 0 OR present = 0"
    )
    is_timestamp = F.col("column_name").isin(list(formats)) & is_timestamp_compatible
    width = rules.narrowest_integer_type(
        is_complete=F.expr("inferred_type = 'integer' AND present = row_count")
    )
    final_type = (
        F.when(is_timestamp, TIMESTAMP)
        .when(width != rules.UNCHANGED, width)
        .otherwise(F.col("inferred_type"))
    )
    null_count = F.col("row_count") - F.when(is_timestamp, F.col("usable")).otherwise(
        F.col("present")
    )
    plan_df = profile_df.withColumns({"final_type": final_type, "missing": null_count})
    return plan_df.withColumn(
        "action", rules.choose_column_action("missing", "row_count", high, low)
    ).collect()


def _write(
    df: DataFrame,
    plan: list[Row],
    formats: Mapping[str, TimestampFormat],
    output_path: str,
    parquet_path: str | None,
    compression: str,
) -> DatasetReport:
    output_columns = [column for column in plan if column.action != rules.DROPPED]
    if not output_columns:
        raise BrokenCsvError("no column has enough values to be kept")

    input_metrics = Observation()
    output_metrics = Observation()
    # Profiling showed that these columns have low cardinality, which bounds the size of collect_set.
    category_candidates = [
        column
        for column in plan
        if column.final_type == "text" and column.may_be_category
    ]
    typed_df = _observe_metrics(
        df, input_metrics, "size(collect_set({0}))", category_candidates
    ).selectExpr(
        *(
            f"{_cast_sql(column, formats)} AS {quoted(column.column_name)}"
            for column in output_columns
        )
    )
    required_columns = [
        quoted(column.column_name)
        for column in output_columns
        if column.action == rules.REQUIRED
    ]
    cleaned_df = _observe_metrics(
        block_filter_pushdown(typed_df).dropna(subset=required_columns),
        output_metrics,
        "count_if({0} IS NULL)",
        output_columns,
    )
    if parquet_path:
        cleaned_df.write.options(**parquet_options(cleaned_df)).parquet(
            parquet_path, mode="overwrite"
        )
        cleaned_df = df.sparkSession.read.schema(cleaned_df.schema).parquet(
            parquet_path
        )
    write_csv(cleaned_df, output_path, compression)
    reports = (
        _build_column_report(column, formats, input_metrics.get, output_metrics.get)
        for column in plan
    )
    return DatasetReport(plan[0].row_count, output_metrics.get["rows"], tuple(reports))


def _cast_sql(column: Row, formats: Mapping[str, TimestampFormat]) -> str:
    quoted_name = quoted(column.column_name)
    if column.final_type == TIMESTAMP:
        return formats[column.column_name].parse_sql(quoted_name)
    return f"CAST({quoted_name} AS {_SPARK_TYPES[column.final_type]})"


def _observe_metrics(
    df: DataFrame, observation: Observation, metric_template: str, columns: list[Row]
) -> DataFrame:
    """Attach an observation that collects the row count and one metric per column without an extra scan."""
    metrics = (
        F.expr(metric_template.format(quoted(column.column_name))).alias(
            str(column.ordinal)
        )
        for column in columns
    )
    return df.observe(observation, F.count("*").alias("rows"), *metrics)


def _build_column_report(
    column: Row,
    formats: Mapping[str, TimestampFormat],
    distinct_counts: Mapping,
    null_counts: Mapping,
) -> ColumnReport:
    is_category = profile.is_category(distinct_counts.get(str(column.ordinal), 0))
    has_format = column.final_type == TIMESTAMP and (
        column.usable or not column.is_guessed
    )
    return ColumnReport(
        name=column.column_name,
        inferred_type=column.inferred_type,
        final_type=CATEGORY if is_category else column.final_type,
        notation=formats[column.column_name].pattern if has_format else None,
        missing_before=column.row_count - column.present,
        times_lost=column.missing - (column.row_count - column.present),
        action=column.action,
        missing_after=null_counts.get(str(column.ordinal)),
        earliest=column.earliest,
        latest=column.latest,
    )
