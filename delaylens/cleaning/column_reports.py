"""Column profiling reports for the raw marketplace tables. Each report reads each table once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.cleaning import profile, rules
from delaylens.functions.measures import percent
from delaylens.functions.missing import missing_to_null
from delaylens.functions.times import is_time_column, parse_time_sql
from delaylens.operators.frames import create_literal_table, union_by_name
from delaylens.operators.ranking import top_n_per_group
from delaylens.session import parallel_map
from delaylens.sources.schemas import ARCHIVE_TABLES, ITEMS, PAYMENTS, PRODUCTS, REVIEWS
from delaylens.sources.tables import read_raw_tables

_COLUMN_KEY = ("dataset", "column_name")
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values (nulls, NaNs and null markers) in each column."""
    profile_df = _profile_tables(
        _read_normalized_tables(spark, folder),
        _all_columns,
        {"missing_count": "count(*) - count({0})"},
    )
    missing_pct = percent("missing_count", "row_count").alias("missing_pct")
    return profile_df.select(*_COLUMN_KEY, "row_count", "missing_count", missing_pct)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type each column would have when read from CSV, using all of its values."""
    tables = _read_normalized_tables(spark, folder)

    def profile_dataset(dataset: str) -> DataFrame:
        df = tables[dataset]
        samples = profile.sample_column_values(df)
        statistics = {
            name: _type_counts(dtype, samples[name]) for name, dtype in df.dtypes
        }
        return profile.profile_columns(df, statistics).withColumn(
            "dataset", F.lit(dataset)
        )

    profile_df = union_by_name(parallel_map(spark, profile_dataset, tables))
    return profile_df.select(
        *_COLUMN_KEY, "ordinal", rules.inferred_type().alias("inferred_type")
    )


def timestamp_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each timestamp column's missing, parsed and unparseable counts, and the range of its parsed values."""
    timestamp_sql = parse_time_sql("{0}")
    statistics = {
        "missing_before": "count(*) - count({0})",
        "parsed": f"count({timestamp_sql})",
        "became_null": f"count({{0}}) - count({timestamp_sql})",
        "earliest": f"min({timestamp_sql})",
        "latest": f"max({timestamp_sql})",
    }
    return _profile_tables(
        _read_normalized_tables(spark, folder), profile.text_time_columns, statistics
    ).select(*_COLUMN_KEY, *statistics)


def integer_narrowing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the narrowest storage type that each integer column can be safely downcast to."""
    tables = _read_normalized_tables(
        spark, folder, (ITEMS, PAYMENTS, REVIEWS, PRODUCTS)
    )
    statistics = {
        "min_value": "min({0})",
        "max_value": "max({0})",
        "null_count": "count(*) - count({0})",
    }
    storage_type = rules.narrowest_integer_type(
        is_complete=F.col("null_count") == 0
    ).alias("storage_type")
    return _profile_tables(tables, _integer_columns, statistics).select(
        *_COLUMN_KEY, *statistics, storage_type
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality to identify keys and categorical columns without a shuffle."""
    sketch = f"hll_sketch_agg(xxhash64({{0}}), {_SKETCH_BITS}) FILTER (WHERE {{0}} IS NOT NULL)"
    estimate = f"least(hll_sketch_estimate({sketch}), count({{0}}))"
    statistics = {"present_count": "count({0})", "approx_distinct": estimate}
    return _profile_tables(
        _read_normalized_tables(spark, folder), _all_columns, statistics
    ).select(*_COLUMN_KEY, *statistics)


def categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flag low-cardinality string columns as categorical and list their distinct values.

    A first pass rules out most columns; only the remaining candidates are rescanned for their values.
    """
    tables = _read_normalized_tables(spark, folder)
    column_profiles = (
        _profile_tables(tables, _text_columns, profile.LOW_CARDINALITY_STATS)
        .select(*_COLUMN_KEY, "may_be_category")
        .collect()
    )
    placeholder_rows = ((row.dataset, row.column_name, None) for row in column_profiles)
    value_dfs = [
        create_literal_table(
            spark, placeholder_rows, "dataset string, column_name string, value string"
        )
    ]
    for dataset, df in tables.items():
        if candidates := [
            row.column_name
            for row in column_profiles
            if row.dataset == dataset and row.may_be_category
        ]:
            value_dfs.append(
                profile.distinct_values(df, candidates).withColumn(
                    "dataset", F.lit(dataset)
                )
            )

    # One value over the cardinality limit is enough to show that a column is not categorical.
    top_values_df = top_n_per_group(
        union_by_name(value_dfs),
        _COLUMN_KEY,
        [F.asc_nulls_last("value")],
        rules.MOST_CATEGORIES + 1,
    )
    categories_df = top_values_df.groupBy(*_COLUMN_KEY).agg(
        F.sort_array(F.collect_list("value")).alias("listed")
    )
    is_categorical = F.size("listed").between(
        rules.FEWEST_CATEGORIES, rules.MOST_CATEGORIES
    )
    return categories_df.select(
        *_COLUMN_KEY,
        is_categorical.alias("is_categorical"),
        F.when(is_categorical, F.size("listed")).alias("category_count"),
        F.when(is_categorical, F.col("listed")).alias("categories"),
    )


def _read_normalized_tables(
    spark: SparkSession, folder: str, table_names: Sequence[str] = ARCHIVE_TABLES
) -> dict[str, DataFrame]:
    return {
        name: missing_to_null(df)
        for name, df in read_raw_tables(spark, folder, *table_names).items()
    }


def _profile_tables(
    tables: Mapping[str, DataFrame],
    column_selector: Callable[[DataFrame], list[str]],
    statistics: profile.Statistics,
) -> DataFrame:
    return union_by_name(
        profile.profile_columns(df, dict.fromkeys(columns, statistics)).withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset, df in tables.items()
        if (columns := column_selector(df))
    )


def _type_counts(dtype: str, samples: Sequence) -> profile.Statistics:
    """Build type inference counts. Numeric columns get the counts their CSV text would, without a cast to string."""
    non_null_count = "count({0})"
    integer_count = "count({0})" if dtype == "bigint" else "0L"
    counts = {
        "present": non_null_count,
        "integers": integer_count,
        "numbers": non_null_count,
        "booleans": "0L",
    }
    if dtype in ("bigint", "double"):
        return counts
    inference_stats = profile.type_inference_stats([str(sample) for sample in samples])
    return {name: inference_stats[name] for name in counts}


def _all_columns(df: DataFrame) -> list[str]:
    return df.columns


def _integer_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "bigint"]


def _text_columns(df: DataFrame) -> list[str]:
    """Return columns that remain strings after cleaning, excluding timestamps and zip prefixes (cast to integers)."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return [
        name
        for name in string_columns
        if not is_time_column(name) and not name.endswith("_zip_code_prefix")
    ]
