"""Run the four analysis stages with CSV as the storage format, for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from delaylens.cleaning.profile import profile_columns
from delaylens.operators.frames import union_by_name
from delaylens.plans import stages
from delaylens.session import parallel_map, run_concurrently
from delaylens.sources.scratch import scratch_path
from delaylens.sources.tables import CSV, read_stored

# The expression summed for a column's control total, by data type. Numeric and boolean values are summed directly.
_CONTROL_TOTAL_EXPRESSIONS = {
    "string": "length({0})",
    "timestamp_ntz": "CAST({0} - TIMESTAMP_NTZ '2022-01-01 00:00:00' AS BIGINT)",
}


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count and control total, so consumers can reconcile what they read."""
    statistics = {
        name: {
            "null_count": "count(*) - count({0})",
            "control_total": f"coalesce(sum(double({_CONTROL_TOTAL_EXPRESSIONS.get(dtype, '{0}')})), 0)",
        }
        for name, dtype in df.dtypes
    }
    return profile_columns(df, statistics).select(
        "column_name", "row_count", "null_count", "control_total"
    )


def analysis_csv_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write all nine analysis tables as CSV and return the control totals for every column of the written files."""
    output_folder = output_folder or scratch_path(spark, "analytics")

    def run_delay_and_seller_stages() -> None:
        stages.measure_delay_impact(spark, folder, output_folder, CSV)
        stages.score_sellers(spark, output_folder, CSV)

    def summarise_table(table: str) -> DataFrame:
        return compute_control_totals(
            read_stored(spark, output_folder, table, CSV)
        ).selectExpr(f"'{table}' AS table_name", "*")

    stages.build_facts(spark, folder, output_folder, CSV)
    run_concurrently(
        spark,
        run_delay_and_seller_stages,
        lambda: stages.analyse_products(spark, folder, output_folder, CSV),
    )
    return union_by_name(
        parallel_map(
            spark,
            summarise_table,
            [table for tables in stages.TABLES_OF_STAGE.values() for table in tables],
        )
    )
