"""Edge case tests for column expressions."""

import math
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from delaylens.functions.bands import DELAY_BUCKETS, RISK_LEVELS, Bins
from delaylens.functions.measures import (
    haversine_km,
    percent,
    total,
    weighted_mean,
    weighted_stddev,
)
from delaylens.functions.missing import MISSING_MARKERS, missing_to_null
from delaylens.functions.times import days_between, is_time_column, parse_time_sql
from delaylens.operators.frames import create_literal_table
from tests.marketplace import INVALID_TIMES


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic timestamps that are deliberately malformed or out of range.
    invalid = [*INVALID_TIMES, "0000-01-01 00:00:00", "2023-02-29 00:00:00"]
    invalid += ["+023-01-01 00:00:00", "2023-01-01 00:00:1 "]
    assert evaluate(spark, F.expr(parse_time_sql("text")), "text string", invalid) == [
        None
    ] * len(invalid)


def test_timestamp_parsing_preserves_wall_clock_time_in_dst_gap(spark):
    values = [
        "2023-03-12 02:30:00",
        "2024-02-29 23:59:59",
        "0001-01-02 00:00:00",
        "1582-10-10 00:00:00",
    ]
    assert (
        evaluate(
            spark, F.expr(parse_time_sql("text")).cast("string"), "text string", values
        )
        == values
    )


def test_elapsed_days_are_floored(spark):
    noon = datetime(2023, 3, 11, 12)
    ends = [
        datetime(2023, 3, 11),
        datetime(2023, 3, 12, 1),
        datetime(2023, 3, 12, 12),
        datetime(2023, 3, 10, 12),
        None,
    ]
    rows = [(noon, end) for end in ends]
    assert evaluate(
        spark, days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    ) == [-1, 0, 1, -1, None]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Order_Date", True),
        ("created_at", True),
        ("TIMESTAMP", True),
        ("lat", False),
        ("time", False),
    ],
)
def test_time_columns_are_detected_by_name(name, expected):
    assert is_time_column(name) == expected


def test_delay_buckets_include_only_upper_bound(spark):
    expected = {
        -101: None,
        -100: None,
        -99: "On Time",
        0: "On Time",
        1: "1-3 Days",
        3: "1-3 Days",
        4: "4-7 Days",
        7: "4-7 Days",
        8: "8-30 Days",
        30: "8-30 Days",
        31: "30+ Days",
        None: None,
    }
    assert evaluate(
        spark, DELAY_BUCKETS.label(F.col("days")), "days int", expected
    ) == list(expected.values())


def test_late_percentage_at_threshold_gets_lower_risk_level(spark):
    counts = [
        (0, 5),
        (1, 10),
        (7, 70),
        (11, 100),
        (3, 10),
        (21, 70),
        (31, 100),
        (4, 4),
        (0, 0),
    ]
    levels = evaluate(
        spark,
        RISK_LEVELS.label(percent("late", "rows")),
        "late bigint, rows bigint",
        counts,
    )
    assert levels == ["Low Risk"] * 3 + ["Medium Risk"] * 3 + ["High Risk"] * 2 + [None]


@pytest.mark.parametrize(
    "edges, labels", [((0, 1), ("a", "b")), ((0, 2, 1), ("a", "b")), ((0,), ())]
)
def test_bins_reject_invalid_edges(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_missing_markers_require_exact_case_sensitive_match(spark):
    similar = ["none", "na", " NA", "NULL ", "-", "NaN."]
    df = create_literal_table(
        spark,
        ((text, math.nan) for text in [*MISSING_MARKERS, *similar]),
        "`a.b` string, x double",
    )
    expected = [(None, None)] * len(MISSING_MARKERS) + [
        (text, None) for text in similar
    ]
    assert missing_to_null(df).collect() == expected


def test_weighted_mean_and_stddev_match_repeated_values(spark):
    df = create_literal_table(
        spark, [(-700_000, 2), (3, 5), (None, 9), (40, 1)], "days int, weight bigint"
    )
    values = [-700_000] * 2 + [3] * 5 + [40]
    moments = df.agg(
        weighted_mean("days", "weight"), weighted_stddev("days", "weight")
    ).first()
    assert tuple(moments) == pytest.approx(
        (statistics.mean(values), statistics.stdev(values))
    )


def test_stddev_of_single_value_is_null_and_total_of_nulls_is_zero(spark):
    df = create_literal_table(
        spark, [(3, 1, None)], "days int, weight bigint, paid double"
    )
    assert df.agg(weighted_stddev("days", "weight"), total("paid")).first() == (None, 0)


def test_great_circle_distance(spark):
    coordinates = [
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 5.0),
        (0.0, None, 1.0, 1.0),
    ]
    distances = evaluate(
        spark,
        haversine_km(*"abcd"),
        "a double, b double, c double, d double",
        coordinates,
    )
    assert distances == [
        pytest.approx(math.pi * 6371),
        0,
        pytest.approx(math.pi * 6371 / 2),
        None,
    ]
