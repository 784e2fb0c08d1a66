"""Read and write CSV with a header row. Quotes are escaped by doubling, and quoted fields may contain line breaks."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylens.functions.missing import missing_to_null
from delaylens.functions.names import named, quoted
from delaylens.operators.frames import block_filter_pushdown
from delaylens.sources import files
from delaylens.sources.csv_records import (
    DIALECT,
    BrokenCsvError,
    read_records,
    with_fields,
)

CSV_SUFFIX = ".csv"
OVERLONG = "_has_surplus_fields"
PLACE = "_place_in_dataset"
COMPRESSION_SETTING = "spark.delaylens.csvCompression"
UNCOMPRESSED = "none"

_COMPRESSED_OPTIONS = {
    # Compressed part files are not splittable, so cap the number of records a single task must read.
    "maxRecordsPerFile": 100_000,
    # IDs and numbers produce many short, random matches that cost gzip more to encode than they save.
    "zlib.compress.strategy": "FILTERED",
}
_FILE_OPTIONS = {**DIALECT, "header": True, "encoding": "UTF-8"}
# Options for Spark's built-in CSV source, which streaming reads require.
READ_OPTIONS = {**_FILE_OPTIONS, "multiLine": True}


def find_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map dataset names to paths for each ``<name>.csv`` in the folder, either a file or a folder of part files."""
    datasets = {
        entry.name.removesuffix(CSV_SUFFIX): entry.path
        for entry in files.list_folder(spark, folder)
        if entry.name.endswith(CSV_SUFFIX)
    }
    if not datasets:
        raise FileNotFoundError(f"no CSV datasets in {folder}")
    return datasets


def dataset_parts(spark: SparkSession, path: str) -> list[files.Entry]:
    """List the dataset's non-empty files, sorted by name."""
    entry = files.get_entry(spark, path)
    return [
        part
        for part in (files.list_folder(spark, path) if entry.is_folder else [entry])
        if part.size
    ]


def run_compression(spark: SparkSession) -> str:
    """Return the compression codec for the CSV output of an analysis run."""
    return spark.conf.get(COMPRESSION_SETTING, "gzip")


def write_csv(df: DataFrame, path: str, compression: str = UNCOMPRESSED) -> None:
    """Overwrite ``path`` with CSV part files. Timestamps use ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds."""
    column_exprs = (
        (
            f"string({quoted(name)}) AS {quoted(name)}"
            if dtype == "timestamp_ntz"
            else quoted(name)
        )
        for name, dtype in df.dtypes
    )
    # In single-column output, an unquoted null would be a blank line, which readers skip.
    writer = df.selectExpr(*column_exprs).write.options(
        **_FILE_OPTIONS, quoteAll=len(df.columns) == 1
    )
    if compression != UNCOMPRESSED:
        writer = writer.options(compression=compression, **_COMPRESSED_OPTIONS)
    writer.csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with missing-value markers as null. Fail if the header, a row or a value does not match ``schema``."""
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    field_count_check = F.assert_true(
        ~F.col(OVERLONG), f"a row of {path} has more fields than the header"
    ).isNull()
    raw_df = (
        read_csv_with_metadata(spark, path)
        .filter(field_count_check)
        .drop(OVERLONG, PLACE)
    )
    if raw_df.columns != expected_schema.names:
        raise BrokenCsvError(
            f"{path} has the header {raw_df.columns} instead of {expected_schema.names}"
        )
    return missing_to_null(raw_df).select(
        *(named(field.name).cast(field.dataType) for field in expected_schema)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the header as a string. Short rows are padded with nulls."""
    return read_csv_with_metadata(spark, path).drop(OVERLONG, PLACE)


def read_csv_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_csv_text``, but add each row's position (``PLACE``) and a flag for extra fields (``OVERLONG``)."""
    parts = dataset_parts(spark, path)
    if not parts:
        raise BrokenCsvError(f"{path} is empty: it has no header line")
    header, records = read_records(spark, path, parts[0].path)
    column_exprs = (
        f"nullif(get(fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(_disambiguate_header(header))
    )
    metadata_exprs = f"place AS {PLACE}", f"size(fields) > {len(header)} AS {OVERLONG}"
    # A pushed-down filter would repeat the parsing and would also run on lines that are not records.
    return block_filter_pushdown(
        with_fields(records, len(header)).drop("text")
    ).selectExpr(*column_exprs, *metadata_exprs)


def _disambiguate_header(header: Sequence[str]) -> list[str]:
    """Disambiguate empty or duplicate column names with their index, as Spark's CSV source does."""
    counts = Counter(name.lower() for name in header)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]
