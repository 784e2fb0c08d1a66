"""Detection of missing values and their normalization to null."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from delaylens.functions.names import quoted, text_literal

# Strings that spreadsheets and CSV tools write for missing values. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MARKERS_SQL = ", ".join(map(text_literal, MISSING_MARKERS))
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    if not any(map(_is_floating, df.schema)):
        return df
    return df.selectExpr(
        *(f"{_nan_to_null_sql(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaN with null in every column."""
    return df.selectExpr(
        *(
            f"{missing_to_null_sql(field)} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


def missing_to_null_sql(field: StructField) -> str:
    """Build a SQL expression that replaces a column's missing-value markers or NaN with null."""
    if not isinstance(field.dataType, StringType):
        return _nan_to_null_sql(field)
    column = quoted(field.name)
    # Check the length first to skip the set lookup for long values such as IDs, timestamps and comments.
    return f"CASE WHEN octet_length({column}) > {_MAX_MARKER_LENGTH} OR {column} NOT IN ({_MARKERS_SQL}) THEN {column} END"


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def _nan_to_null_sql(field: StructField) -> str:
    return (
        f"nanvl({quoted(field.name)}, NULL)"
        if _is_floating(field)
        else quoted(field.name)
    )
