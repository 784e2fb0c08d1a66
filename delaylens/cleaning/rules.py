"""Column cleaning rules, defined as expressions over column statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DROPPED = "dropped"
REQUIRED = "required"
KEPT = "kept"
HIGH_THRESHOLD, LOW_THRESHOLD = 0.9, 0.05

# A string column is categorical if its distinct count is within this inclusive range.
FEWEST_CATEGORIES, MOST_CATEGORIES = 2, 9

# Integer widths in priority order: (min value, max value, Spark storage type).
INTEGER_WIDTHS = {
    "uint8": (0, 2**8 - 1, "smallint"),
    "uint16": (0, 2**16 - 1, "int"),
    "uint32": (0, 2**32 - 1, "bigint"),
    "int8": (-(2**7), 2**7 - 1, "tinyint"),
    "int16": (-(2**15), 2**15 - 1, "smallint"),
    "int32": (-(2**31), 2**31 - 1, "int"),
    "int64": (-(2**63), 2**63 - 1, "bigint"),
}
UNCHANGED = "unchanged"


def validate_thresholds(high: float, low: float) -> None:
    if not 0 <= low <= high:
        raise ValueError(
            f"thresholds must satisfy 0 <= low <= high, not low={low} and high={high}"
        )


def choose_column_action(
    null_count_col: str, row_count_col: str, high: Column | float, low: Column | float
) -> Column:
    """Drop a column if its null rate is at least ``high``. Below ``low``, require it, dropping rows where it is null."""
    null_rate = F.try_divide(null_count_col, row_count_col)
    return (
        F.when(null_rate >= high, DROPPED)
        .when(null_rate < low, REQUIRED)
        .otherwise(KEPT)
    )


def inferred_type() -> Column:
    """Return the first type that matches all of a column's values, based on ``profile.type_inference_stats``."""
    return F.expr("""CASE
            WHEN present > 0 AND integers = present THEN 'integer'
            WHEN numbers = present THEN 'float'
            WHEN booleans = present THEN 'boolean'
            ELSE 'text'
        END""")


def narrowest_integer_type(is_complete: Column) -> Column:
    """Return the narrowest type that fits ``min_value`` and ``max_value``. Only columns without nulls are downcast."""
    width = F.when(~is_complete | F.col("min_value").isNull(), UNCHANGED)
    for name, (lower_bound, upper_bound, _) in INTEGER_WIDTHS.items():
        width = width.when(
            F.expr(f"min_value >= {lower_bound} AND max_value <= {upper_bound}"), name
        )
    return width
