"""General-purpose helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of labels or metadata, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pad_label_combinations(df: DataFrame, **labels: Sequence) -> DataFrame:
    """Add one otherwise null row per label combination, so that every combination appears when grouping."""
    placeholders = df.sparkSession.range(1, numPartitions=1)
    for name, values in labels.items():
        placeholders = placeholders.withColumn(name, F.explode(F.lit(list(values))))
    return union_by_name([df, placeholders.select(*labels)])


def with_scalars(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary to every row, as a scalar subquery instead of a join."""
    scalars = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows, preventing downstream filters from being pushed below the projection.

    Spark pushes a filter below a projection by inlining the expressions it references. For parsed
    timestamps, that repeats the most expensive step of the scan. Filters are not pushed through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")
