"""Quarantine the rows that cleaning rejects so they can be corrected and resubmitted."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from delaylens.cleaning.profile import text_time_columns, normalize_values
from delaylens.cleaning.rules import LOW_THRESHOLD, REQUIRED
from delaylens.cleaning.tables import plan_column_actions
from delaylens.functions.missing import missing_to_null_sql
from delaylens.functions.names import quoted, text_literal
from delaylens.functions.times import parse_time_sql
from delaylens.operators.frames import union_by_name
from delaylens.session import parallel_map
from delaylens.sources.schemas import ARCHIVE_TABLES
from delaylens.sources.scratch import scratch_path
from delaylens.sources.tables import read_raw_tables, write_table

REJECT_REASON_COLUMNS = ("absent_columns", "unreadable_columns", "unreadable_values")


def rejected_rows(df: DataFrame, low: float = LOW_THRESHOLD) -> DataFrame:
    """Return the raw rejected rows, annotated with the required columns that are missing or have invalid timestamps.

    A column is required if its fraction of missing or unparseable values is below ``low``.
    """
    actions = plan_column_actions(normalize_values(df), high=max(low, 1.0), low=low)
    required_exprs = {
        field.name: missing_to_null_sql(field)
        for field in df.schema
        if actions[field.name] == REQUIRED
    }
    missing_checks = {
        name: f"({expr}) IS NULL" for name, expr in required_exprs.items()
    }
    unparseable_checks = {
        name: f"NOT {missing_checks[name]} AND {parse_time_sql(quoted(name))} IS NULL"
        for name in text_time_columns(df)
        if name in required_exprs
    }
    reason_exprs = (
        _conditional_array_sql(
            (condition, text_literal(name))
            for name, condition in missing_checks.items()
        ),
        _conditional_array_sql(
            (condition, text_literal(name))
            for name, condition in unparseable_checks.items()
        ),
        _conditional_array_sql(
            (condition, quoted(name)) for name, condition in unparseable_checks.items()
        ),
    )
    rejected_df = df.filter(
        " OR ".join(["false", *missing_checks.values(), *unparseable_checks.values()])
    )
    return rejected_df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for expr, name in zip(reason_exprs, REJECT_REASON_COLUMNS)
        ),
    )


def cleaning_rejects_job(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    low: float = LOW_THRESHOLD,
) -> DataFrame:
    """Write rejected rows to ``<table>_rejects`` and return each row's key and rejection reasons.

    Every table's output is overwritten, even if it no longer has any rejected rows.
    """
    output_folder = output_folder or scratch_path(spark, "rejects")
    tables = read_raw_tables(spark, folder, *ARCHIVE_TABLES)

    def write_rejects(name: str) -> DataFrame:
        rejected_df = write_table(
            rejected_rows(tables[name], low), output_folder, f"{name}_rejects"
        )
        key_expr = f"string({quoted(rejected_df.columns[0])}) AS row_key"
        return rejected_df.selectExpr(
            f"'{name}' AS dataset", key_expr, *REJECT_REASON_COLUMNS
        )

    return union_by_name(parallel_map(spark, write_rejects, tables))


def _conditional_array_sql(entries: Iterable[tuple[str, str]]) -> str:
    """Build SQL for an array of the values whose conditions are true."""
    values = "".join(
        f", IF({condition}, {value}, NULL)" for condition, value in entries
    )
    return f"array_compact(array(string(NULL){values}))"
