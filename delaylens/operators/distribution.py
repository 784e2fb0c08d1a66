"""Histogram and kernel density estimate for a numeric column."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.frames import create_literal_table
from delaylens.sources.scratch import materialize

_EDGE_TOLERANCE = 1e-9


class Distribution:
    """The distribution of a column's non-null values, materialized once as value counts."""

    def __init__(self, df: DataFrame, column: str, bins: int = 25):
        non_null_df = df.select(F.col(column).cast("double").alias("value")).dropna()
        self._counts = materialize(
            non_null_df.groupBy("value").agg(F.count("*").alias("weight"))
        )
        self._bins = bins
        self._size, self._lowest, self._highest, self._mean = self._counts.agg(
            F.sum("weight"),
            F.min("value"),
            F.max("value"),
            F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")),
        ).first()

    @property
    def extremes(self) -> tuple[float | None, float | None]:
        return self._lowest, self._highest

    def histogram(self) -> DataFrame:
        """Return equal-width bins from the minimum to the maximum, including empty bins; no rows if there are no values.

        Each bin includes its lower edge, and the last bin also includes its upper edge. If all values
        are equal, the range extends by 0.5 on each side.
        """
        spark = self._counts.sparkSession
        schema = "bin int, lower_edge double, upper_edge double"
        if not self._size:
            return create_literal_table(spark, [], f"{schema}, count bigint")
        padding = 0.5 if self._lowest == self._highest else 0.0
        start = self._lowest - padding
        span = self._highest - self._lowest + 2 * padding
        edges = [start + span * index / self._bins for index in range(self._bins + 1)]
        bins = create_literal_table(
            spark, zip(range(1, self._bins + 1), edges, edges[1:]), schema
        )

        bin_number = (
            F.floor((F.col("value") - start + _EDGE_TOLERANCE) / span * self._bins) + 1
        )
        counts = self._counts.groupBy(
            F.least(bin_number, F.lit(self._bins)).cast("int").alias("bin")
        ).agg(F.sum("weight").alias("count"))
        return bins.join(F.broadcast(counts), "bin", "left").fillna(0, ["count"])

    def density(self, points: int = 200) -> DataFrame:
        """Return a Gaussian KDE with Scott's bandwidth; no rows if there are fewer than two distinct values.

        ``curve_height`` scales the density to the histogram's counts.
        """
        if self._lowest == self._highest:
            schema = "point int, x double, density double, curve_height double"
            return create_literal_table(self._counts.sparkSession, [], schema)
        span = self._highest - self._lowest
        bandwidth = self._standard_deviation() * self._size ** (-1 / 5)

        def grid_x() -> Column:
            return self._lowest + (F.col("point") - 1) / (points - 1) * span

        distance = (grid_x() - F.col("value")) / bandwidth
        kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
        return (
            self._counts.withColumn(
                "point", F.explode(F.sequence(F.lit(1), F.lit(points)))
            )
            .groupBy("point")
            .agg((F.sum(kernel * F.col("weight")) / self._size).alias("density"))
            .select(
                "point",
                grid_x().alias("x"),
                "density",
                (F.col("density") * (self._size * span / self._bins)).alias(
                    "curve_height"
                ),
            )
        )

    def _standard_deviation(self) -> float:
        sum_of_squares = self._counts.agg(
            F.sum(F.pow(F.col("value") - self._mean, 2) * F.col("weight"))
        ).first()[0]
        return math.sqrt(sum_of_squares / (self._size - 1))
