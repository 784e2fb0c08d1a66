"""Compute statistics for all columns of a table in a single pass.

Statistics are SQL templates with ``{0}`` as the column placeholder. A wide table needs hundreds of
aggregates, and Spark parses them from SQL much faster than Python can build them through the Column API.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.cleaning.rules import FEWEST_CATEGORIES, MOST_CATEGORIES
from delaylens.functions.missing import missing_to_null
from delaylens.functions.names import quoted, text_literal
from delaylens.functions.times import is_time_column, parse_time_sql

Statistics = Mapping[str, str]

# Regexes for integers, numbers and booleans, written to behave the same in Python and Java.
_TYPE_PATTERNS = (
    " *+[+-]?[0-9]++ *+",
    " *+[+-]?(?:(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)) *+",
    "(?i:true|false)",
)
_SAMPLE_ROWS = 50

# Each value hashes to one of 64 bits, so the number of set bits is a lower bound on cardinality. This
# cheaply rules out IDs and free text, and only the remaining columns need an exact distinct count.
_HASH_BIT_COUNT_SQL = (
    "bit_count(bit_or(shiftleft(1L, hash({0}) & 63)) FILTER (WHERE {0} IS NOT NULL))"
)
LOW_CARDINALITY_STATS = {
    "may_be_category": f"coalesce({_HASH_BIT_COUNT_SQL} <= {MOST_CATEGORIES}, false)"
}


def profile_columns(df: DataFrame, statistics: Mapping[str, Statistics]) -> DataFrame:
    """Return one row per requested column: ``column_name``, 1-based ``ordinal``, ``row_count`` and its statistics."""

    def build_struct_sql(name: str, templates: Statistics) -> str:
        fields = [
            f"{text_literal(name)} AS column_name",
            f"{df.columns.index(name) + 1} AS ordinal",
        ]
        fields += (
            f"{template.replace('{0}', quoted(name))} AS {alias}"
            for alias, template in templates.items()
        )
        return f"struct(count(*) AS row_count, {', '.join(fields)})"

    structs_sql = ", ".join(
        build_struct_sql(name, templates) for name, templates in statistics.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS described").selectExpr(
        "inline(described)"
    )


def sample_column_values(df: DataFrame) -> dict[str, list]:
    """Return each column's non-null values from the first few rows."""
    rows = df.head(_SAMPLE_ROWS)
    return {
        name: [row[name] for row in rows if row[name] is not None]
        for name in df.columns
    }


def type_inference_stats(samples: Sequence[str]) -> Statistics:
    """Build aggregates for the number of values matching each type in a string column, and its integer range.

    A single mismatch rules out a type, so any type that fails on a sample is skipped and gets a count of 0.
    """
    is_integer, is_number, is_boolean = (
        (
            rf"{{0}} RLIKE r'^{pattern}\z'"
            if all(re.fullmatch(pattern, sample, re.ASCII) for sample in samples)
            else "false"
        )
        for pattern in _TYPE_PATTERNS
    )
    integer_sql = f"CASE WHEN {is_integer} THEN try_cast({{0}} AS BIGINT) END"
    return {
        "present": "count({0})",
        "integers": f"count({integer_sql})",
        "numbers": f"count_if({is_number})",
        "booleans": f"count_if({is_boolean})",
        "min_value": f"min({integer_sql})",
        "max_value": f"max({integer_sql})",
    }


def text_time_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose names indicate timestamps."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and is_time_column(name)
    ]


def normalize_values(df: DataFrame) -> DataFrame:
    """Parse timestamp columns and replace null markers, NaNs and invalid timestamps with null."""
    parsed_timestamps = {
        name: F.expr(parse_time_sql(quoted(name))) for name in text_time_columns(df)
    }
    return missing_to_null(df.withColumns(parsed_timestamps))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given string columns into distinct, non-null (``column_name``, ``value``) pairs."""
    pairs = ", ".join(f"{text_literal(name)}, {quoted(name)}" for name in columns)
    return (
        df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
        .dropna()
        .distinct()
    )


def is_category(distinct_count: int) -> bool:
    return FEWEST_CATEGORIES <= distinct_count <= MOST_CATEGORIES
