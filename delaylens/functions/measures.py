"""Arithmetic and aggregate expressions that handle empty groups and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EARTH_RADIUS_KM = 6371.0


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide the sums of two columns, e.g. to compute a mean from partial sums and counts."""
    return F.expr(f"try_divide(sum({numerator}), sum({denominator}))")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage, or null if the denominator is zero. Multiplying first keeps 3 of 10 at exactly 30."""
    return F.try_divide(_as_column(numerator) * 100.0, denominator)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents so that comparisons ignore floating-point summation error."""
    return F.rint(_as_column(amount) * 100)


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the frequency-weighted mean of the non-null values."""
    total_weight, weighted_sum, _ = _weighted_moments(value, weight)
    return F.try_divide(weighted_sum, total_weight)


def weighted_stddev(value: str, weight: str) -> Column:
    """Compute the frequency-weighted sample standard deviation of integer values."""
    total_weight, weighted_sum, sum_of_squares = _weighted_moments(value, weight)
    squared_deviations = F.greatest(
        sum_of_squares - F.try_divide(weighted_sum, total_weight) * weighted_sum,
        F.lit(0.0),
    )
    return F.when(
        total_weight > 1, F.sqrt(F.try_divide(squared_deviations, total_weight - 1))
    )


def wilson_lower_bound(successes: str, trials: str, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval for a proportion, with critical value ``z``."""
    margin = z * F.sqrt(
        F.col(successes) * (1 - F.try_divide(successes, trials)) + z**2 / 4
    )
    return (F.col(successes) + z**2 / 2 - margin) / (F.col(trials) + z**2)


def haversine_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Compute the haversine distance in km between two points in degrees, or null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    hav_angle = haversine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lng1, lng2)
    # Clamp to [0, 1], since floating-point error can push the value just outside that range.
    clamped = F.when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def _weighted_moments(value: str, weight: str) -> tuple[Column, ...]:
    powers = (f"IF({value} IS NULL, 0, 1)", value, f"{value} * {value}")
    return tuple(F.expr(f"sum(CAST({weight} AS DOUBLE) * {power})") for power in powers)


def _as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
