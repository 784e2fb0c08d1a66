"""Exact, linearly interpolated quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.frames import with_scalars
from delaylens.operators.sizing import fits_one_task

_SKETCH_ACCURACY = 10_000
# Three times the sketch's rank error, which leaves two ranks of slack in groups of over _SKETCH_ACCURACY values.
_RANK_MARGIN = 3 / _SKETCH_ACCURACY
# Caps the broadcast list of brackets. Any group past the cap holds under 1/100,000 of the rows.
_MAX_BRACKETED_GROUPS = 100_000

Quantiles = Mapping[str, tuple[str, float]]


def histogram_quantiles(
    histogram: DataFrame,
    key: str,
    value: str,
    weight: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` and the named quantiles per key from a histogram with one row per key and value.

    Intended for low-cardinality values, such as whole days: the work per key is bounded by the cardinality.
    """
    window = Window.partitionBy(key).orderBy(value)
    non_null_weight = F.sum(F.when(F.col(value).isNotNull(), F.col(weight)))
    cumulative_df = histogram.withColumns(
        {
            "_through": non_null_weight.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_size": non_null_weight.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def interpolate_quantile(fraction: float) -> Column:
        rank = f"(_size - 1) * {fraction}D"
        lower, upper = (
            f"min({value}) FILTER (WHERE _through > {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})")

    return cumulative_df.groupBy(key).agg(
        *aggregates,
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, *aggregates: Column
) -> DataFrame:
    """Compute per-group ``aggregates`` and quantiles of any numeric columns, given as ``{name: (column, fraction)}``.

    Spark's ``percentile`` buffers every distinct value of a group in one task, but a quantile depends
    only on the two values adjacent to it in rank. A first pass brackets those values using a sketch with
    bounded rank error, and values outside the bracket are clamped to its bounds. This leaves the quantile
    unchanged and reduces the distinct values seen by ``percentile`` to under 0.1% of the group size.
    """
    values = {name: F.col(column) for name, (column, _) in quantiles.items()}
    if not fits_one_task(df):
        df = _with_quantile_brackets(df, keys, quantiles)
        values = {
            name: _clamp(value, F.col(f"_bracket_{name}"))
            for name, value in values.items()
        }
    percentile_exprs = [
        F.percentile(values[name], fraction).alias(name)
        for name, (_, fraction) in quantiles.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *percentile_exprs)


def _with_quantile_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles
) -> DataFrame:
    brackets = [
        _approx_quantile_bracket(*quantile).alias(f"_bracket_{name}")
        for name, quantile in quantiles.items()
    ]
    if not keys:
        return with_scalars(df, df.agg(*brackets))
    group_key = F.struct(*keys).alias("_group")
    largest_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *brackets)
        .filter(F.col("_rows") > _SKETCH_ACCURACY)
        .orderBy(F.desc("_rows"))
        .limit(_MAX_BRACKETED_GROUPS)
        .select(group_key, *(f"_bracket_{name}" for name in quantiles))
    )
    # Joining on a struct is null-safe, so null keys also match their bracket.
    return df.select("*", group_key).join(F.broadcast(largest_groups), "_group", "left")


def _approx_quantile_bracket(column: str, fraction: float) -> Column:
    bounds = [max(fraction - _RANK_MARGIN, 0.0), min(fraction + _RANK_MARGIN, 1.0)]
    return F.when(
        F.count(column) > _SKETCH_ACCURACY,
        F.percentile_approx(column, bounds, _SKETCH_ACCURACY),
    )


def _clamp(value: Column, bracket: Column) -> Column:
    return (
        F.when(value < bracket[0], bracket[0])
        .when(value > bracket[1], bracket[1])
        .otherwise(value)
    )
