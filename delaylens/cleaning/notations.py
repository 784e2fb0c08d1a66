"""Timestamp format inference and parsing for exports from unknown sources."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named, text_literal
from delaylens.functions.times import TIME_FORMAT, parse_time_sql

# Spark datetime patterns in priority order: common formats first, then every date and time-of-day combination.
# Ambiguous dates are parsed month first.
_COMMON_FORMATS = (
    TIME_FORMAT,
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd",
    "yyyy-MM-dd'T'HH:mm:ss",
    "M/d/yy H:mm",
    "yyyy-MM-dd HH:mm:ss.SSS",
)
_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "M/d/yy",
    "d/M/yy",
    "M-d-yy",
    "d-M-yy",
    "M.d.yy",
    "d.M.yy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)
_TIME_OF_DAY_FORMATS = (
    "",
    " H:mm",
    " H:mm:ss",
    " H:mm:ss.SSSSSSSSS",
    " H:mm:ssXXX",
    " H:mm:ss.SSSSSSSSSXXX",
    " h:mm a",
    " h:mm:ss a",
    "'T'H:mm",
    "'T'H:mm:ss",
    "'T'H:mm:ss.SSSSSSSSS",
    "'T'H:mm:ssXXX",
    "'T'H:mm:ss.SSSSSSSSSXXX",
)

# Regex for each pattern token, written to behave the same in Python and Java.
_TOKEN_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "d": "[0-3]?[0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "h": "(?:0?[1-9]|1[0-2])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
    "SSSSSSSSS": "[0-9]{1,9}",
    "a": "[AaPp][Mm]",
    "XXX": "(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])",
    "'T'": "T",
    ".": "[.]",
}
_FORMAT_TOKEN_PATTERN = re.compile(r"'T'|(.)\1*")
# Two-digit years map to the range from 1969 through this value.
_TWO_DIGIT_YEAR_MAX = 2068


@dataclass(frozen=True)
class TimestampFormat:
    """A timestamp format defined by a Spark datetime pattern."""

    pattern: str

    @cached_property
    def shape(self) -> str:
        return _FORMAT_TOKEN_PATTERN.sub(
            lambda token: _TOKEN_REGEXES.get(token[0], token[0]), self.pattern
        )

    def parse_sql(self, expr: str) -> str:
        """Build SQL to parse ``expr`` as TIMESTAMP_NTZ (null for other formats). Offset values are converted to UTC."""
        if self.pattern == TIME_FORMAT:
            return parse_time_sql(expr)
        # Parse as UTC so that the session time zone and its DST gaps do not affect the result.
        has_offset = self.pattern.endswith("X")
        zoned_expr, pattern = (
            (expr, self.pattern)
            if has_offset
            else (f"concat({expr}, ' Z')", f"{self.pattern} X")
        )
        micros = f"unix_micros(try_to_timestamp({zoned_expr}, {text_literal(pattern)}))"
        timestamp_sql = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {micros} * INTERVAL '0.000001' SECOND"
        if "yyyy" not in self.pattern:
            timestamp_sql = f"{timestamp_sql} - make_ym_interval(IF(year({timestamp_sql}) > {_TWO_DIGIT_YEAR_MAX}, 100, 0))"
        return rf"CASE WHEN {expr} RLIKE r'^{self.shape}\z' THEN {timestamp_sql} END"


TIMESTAMP_FORMATS = tuple(
    map(
        TimestampFormat,
        [
            *_COMMON_FORMATS,
            *(
                date_fmt + time_fmt
                for date_fmt, time_fmt in product(_DATE_FORMATS, _TIME_OF_DAY_FORMATS)
            ),
        ],
    )
)
DEFAULT_TIMESTAMP_FORMAT = TIMESTAMP_FORMATS[0]


def infer_timestamp_format(sample: str | None) -> TimestampFormat:
    """Return the first format that matches the sample, falling back to the default."""
    return next(
        (fmt for fmt in TIMESTAMP_FORMATS if re.fullmatch(fmt.shape, sample or "")),
        DEFAULT_TIMESTAMP_FORMAT,
    )


def infer_timestamp_formats(
    df: DataFrame, columns: Sequence[str], order_by: Column
) -> dict[str, TimestampFormat]:
    """Infer each string column's format from its first valid timestamp, ordered by ``order_by`` and then by value.

    Columns with no valid timestamp in any supported format are omitted.
    """
    if not columns:
        return {}
    unpivoted_df = df.select(
        order_by.alias("place"),
        F.posexplode(F.array(*map(named, columns))).alias("column", "text"),
    )
    first_value = F.min(F.struct(F.col("place").isNull(), "place", "text"))["text"]
    samples = (
        unpivoted_df.filter(_is_timestamp_sql("text"))
        .groupBy("column")
        .agg(first_value)
        .collect()
    )
    return {columns[index]: infer_timestamp_format(sample) for index, sample in samples}


def _is_timestamp_sql(expr: str) -> str:
    """Build a SQL predicate for timestamps in any supported format. Dates are parsed; a regex suffices for times."""
    time_regex = "|".join(
        TimestampFormat(pattern).shape for pattern in _TIME_OF_DAY_FORMATS
    )

    def has_valid_date_sql(date_fmt: TimestampFormat) -> str:
        return (
            date_fmt.parse_sql(
                rf"regexp_extract({expr}, r'^({date_fmt.shape})(?:{time_regex})\z')"
            )
            + " IS NOT NULL"
        )

    return " OR ".join(
        [
            f"{parse_time_sql(expr)} IS NOT NULL",
            *(
                has_valid_date_sql(TimestampFormat(pattern))
                for pattern in _DATE_FORMATS
            ),
        ]
    )
