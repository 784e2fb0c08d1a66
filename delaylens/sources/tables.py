"""Read and write named tables in a folder, covering both marketplace inputs and analysis outputs."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylens.functions.missing import missing_to_null, nan_to_null
from delaylens.functions.times import is_time_column, parse_time_sql
from delaylens.session import parallel_map
from delaylens.sources import files
from delaylens.sources.buckets import (
    BucketSpec,
    read_bucket_spec,
    read_bucketed,
    write_bucketed,
)
from delaylens.sources.csv_files import (
    CSV_SUFFIX,
    UNCOMPRESSED,
    read_csv,
    read_csv_text,
    run_compression,
    write_csv,
)
from delaylens.sources.parquet_files import parquet_options
from delaylens.sources.schemas import EXPORTED_COLUMNS

PARQUET, CSV = TABLE_FORMATS = ("parquet", "csv")
PARQUET_SUFFIX = ".parquet"
# Used in place of an input folder: "catalog:shop" selects a database, and "catalog:" the session's tables and views.
CATALOG_PREFIX = "catalog:"
# Config key prefix. Append a table name to override its dataset name when the export names its files differently.
DATASET_NAME_SETTING = "spark.delaylens.dataset."

# CSV is untyped, so the schema is stored in this sidecar file. CSV readers skip it because of the leading underscore.
_SCHEMA_FILE = "_schema.json"
_ZIP_DIGITS = 5


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    df: DataFrame, table: str, required_columns: Iterable[str]
) -> DataFrame:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table} lacks the column(s) {', '.join(missing_columns)}"
        )
    return df


def dataset_name(spark: SparkSession, table: str) -> str:
    return spark.conf.get(DATASET_NAME_SETTING + table, table)


def cleaned_path(folder: str, dataset: str) -> str:
    return files.join_path(folder, f"{dataset}_cleaned{CSV_SUFFIX}")


def stored_path(folder: str, table: str, table_format: str = PARQUET) -> str:
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"tables are stored as {' or '.join(TABLE_FORMATS)}, not as {table_format}"
        )
    return files.join_path(folder, f"{table}.{table_format}")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read marketplace tables and prepare them for analysis using ``with_types``. No rows are dropped or repaired."""

    def read_table(table: str) -> DataFrame:
        df, is_cleaned = _read_input(spark, folder, table)
        return with_types(df, table, allow_fraction=is_cleaned)

    return parallel_map(spark, read_table, tables)


def read_raw_tables(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    """Read marketplace tables as exported, leaving timestamp strings unparsed."""
    return dict(
        zip(
            tables,
            parallel_map(
                spark, lambda table: _read_input(spark, folder, table)[0], tables
            ),
        )
    )


def with_types(df: DataFrame, table: str, allow_fraction: bool = False) -> DataFrame:
    """Parse timestamp columns, and convert invalid timestamps and NaN values to null."""
    timestamp_columns = {
        name: F.expr(
            parse_time_sql(name, allow_fraction)
            if dtype == "string"
            else f"CAST({name} AS TIMESTAMP_NTZ)"
        )
        for name, dtype in df.dtypes
        if name in EXPORTED_COLUMNS[table] and is_time_column(name)
    }
    return nan_to_null(df).withColumns(timestamp_columns)


def write_table(
    df: DataFrame,
    folder: str,
    table: str,
    table_format: str = PARQUET,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Write a table, overwriting any existing one in that format, and read it back. Bucketing is Parquet-only."""
    spark = df.sparkSession
    path = stored_path(folder, table, table_format)
    if table_format == PARQUET and buckets:
        write_bucketed(df, path, buckets)
        return read_bucketed(spark, path, buckets)
    if table_format == PARQUET:
        df.write.options(**parquet_options(df)).parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)
    _write_typed_csv(df, path, run_compression(spark))
    return read_csv(spark, path, df.schema)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    table_format: str = PARQUET,
) -> dict[str, DataFrame]:
    """Write several independent tables in parallel using ``write_table``."""
    stored_dfs = parallel_map(
        spark,
        lambda name: write_table(tables[name], folder, name, table_format),
        tables,
    )
    return dict(zip(tables, stored_dfs))


def is_stored(
    spark: SparkSession, folder: str, table: str, table_format: str = PARQUET
) -> bool:
    """Return whether ``write_table`` finished writing this table."""
    final_marker = files.COMPLETION_MARKER if table_format == PARQUET else _SCHEMA_FILE
    path = stored_path(folder, table, table_format)
    return files.is_complete(spark, path) and files.exists(
        spark, files.join_path(path, final_marker)
    )


def read_stored(
    spark: SparkSession, folder: str, table: str, table_format: str = PARQUET
) -> DataFrame:
    """Read a table written by ``write_table``. Raise if it is missing, incomplete or stale."""
    path = _require_complete(spark, stored_path(folder, table, table_format))
    if table_format == PARQUET:
        return spark.read.parquet(path)
    if not is_stored(spark, folder, table, table_format):
        raise FileNotFoundError(f"{path} was never written to its end")
    schema = json.loads(files.read_text(spark, files.join_path(path, _SCHEMA_FILE)))
    return read_csv(spark, path, StructType.fromJson(schema))


def read_stored_with_buckets(
    spark: SparkSession, folder: str, table: str, table_format: str = PARQUET
) -> tuple[DataFrame, BucketSpec | None]:
    """Like ``read_stored``, but use the table's bucketing, if any, and also return its bucket spec."""
    df = read_stored(spark, folder, table, table_format)
    path = stored_path(folder, table, table_format)
    buckets = read_bucket_spec(spark, path)
    return (read_bucketed(spark, path, buckets) if buckets else df), buckets


def export_as_csv(spark: SparkSession, folder: str, csv_folder: str) -> list[str]:
    """Export each Parquet table in a folder to ``<table>.csv``, overwriting earlier exports. Return the table names."""
    entries = files.list_folder(spark, folder)
    tables = [
        entry.name.removesuffix(PARQUET_SUFFIX)
        for entry in entries
        if entry.name.endswith(PARQUET_SUFFIX)
    ]

    def export_table(table: str) -> None:
        _write_typed_csv(
            read_stored(spark, folder, table), stored_path(csv_folder, table, CSV)
        )

    parallel_map(spark, export_table, tables)
    return tables


def _write_typed_csv(df: DataFrame, path: str, compression: str = UNCOMPRESSED) -> None:
    write_csv(df, path, compression)
    files.write_text(
        df.sparkSession, files.join_path(path, _SCHEMA_FILE), df.schema.json()
    )


def _read_input(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, bool]:
    """The first that exists of ``<name>_cleaned.csv``, ``<name>.parquet`` and ``<name>.csv``; true if it is cleaned."""
    name = dataset_name(spark, table)
    is_cleaned = False
    raw_csv_path = files.join_path(folder, name + CSV_SUFFIX)
    if str(folder).startswith(CATALOG_PREFIX):
        database = folder.removeprefix(CATALOG_PREFIX)
        df = spark.table(f"{database}.{name}" if database else name)
    elif files.exists(spark, cleaned_path(folder, name)):
        df = read_csv_text(spark, _require_complete(spark, cleaned_path(folder, name)))
        is_cleaned = True
    elif files.exists(spark, stored_path(folder, name)):
        df = spark.read.parquet(stored_path(folder, name))
    elif files.exists(spark, raw_csv_path):
        df = missing_to_null(read_csv_text(spark, raw_csv_path))
    else:
        raise FileNotFoundError(f"table {name} not found in {folder}")
    return _with_declared_types(df, table, is_cleaned), is_cleaned


def _with_declared_types(df: DataFrame, table: str, is_cleaned: bool) -> DataFrame:
    casts = {}
    for name, dtype in df.dtypes:
        declared_type = EXPORTED_COLUMNS[table].get(name, dtype)
        if name.endswith("_zip_code_prefix") and (is_cleaned or dtype != "string"):
            # ZIP prefixes inferred as numbers lose their leading zeros and would no longer match in joins.
            zip_prefix = F.col(name).cast("string")
            should_pad = zip_prefix.rlike(rf"^\d{{1,{_ZIP_DIGITS}}}\z")
            casts[name] = F.when(
                should_pad, F.lpad(zip_prefix, _ZIP_DIGITS, "0")
            ).otherwise(zip_prefix)
            continue
        if dtype == declared_type or is_time_column(name):
            continue
        # Tools without nullable integers export 5 as "5.0".
        is_integer_string = (dtype, declared_type) == ("string", "bigint")
        casts[name] = (
            F.regexp_replace(name, r"\.0*$", "") if is_integer_string else F.col(name)
        ).cast(declared_type)
    return df.withColumns(casts) if casts else df


def _require_complete(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no such table: {path}")
    if files.is_folder(spark, path) and not files.is_complete(spark, path):
        raise FileNotFoundError(f"{path} was never written to its end")
    if files.is_stale(spark, path):
        reason = files.read_text(spark, files.join_path(path, files.STALE_MARKER))
        raise FileNotFoundError(f"{path} is out of date: {reason}")
    return path
