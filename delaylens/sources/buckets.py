"""Bucketed Parquet tables, which let downstream joins and aggregations on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so the folder is temporarily registered as an external table
while it is written or opened. The bucket spec is persisted in a sidecar file. Other readers see plain Parquet.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from delaylens.functions.names import quoted, text_literal
from delaylens.sources import files
from delaylens.sources.parquet_files import parquet_options

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    key: str
    count: int


def write_bucketed(df: DataFrame, path: str, buckets: BucketSpec) -> None:
    """Overwrite ``path`` with bucketed Parquet. Input partitioned to match the buckets yields one file per bucket."""
    spark = df.sparkSession
    options = {"path": files.qualify_path(spark, path), **parquet_options(df)}
    with _temporary_table(spark) as table:
        df.write.bucketBy(buckets.count, buckets.key).saveAsTable(
            table, "parquet", "overwrite", **options
        )
    files.write_text(
        spark, files.join_path(path, _LAYOUT_FILE), json.dumps(asdict(buckets))
    )


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec saved by a completed ``write_bucketed`` call, or None if there is none."""
    spec_path = files.join_path(path, _LAYOUT_FILE)
    if not files.exists(spark, spec_path):
        return None
    try:
        return BucketSpec(**json.loads(files.read_text(spark, spec_path)))
    except json.JSONDecodeError:
        return None


def read_bucketed(spark: SparkSession, path: str, buckets: BucketSpec) -> DataFrame:
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    location = text_literal(files.qualify_path(spark, path))
    bucket_clause = f"CLUSTERED BY ({quoted(buckets.key)}) INTO {buckets.count} BUCKETS"
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {location}"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table from the catalog on exit. Its data files are kept."""
    table = f"spark_catalog.default.delaylens_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
