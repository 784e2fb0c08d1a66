"""Task sizing heuristics. The checks use plan statistics and Parquet footers, so they trigger no Spark job."""

from contextlib import closing
from functools import lru_cache
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.delaylens.rowsPerTask"
BUCKET_BYTES_SETTING = "spark.delaylens.bucketBytes"

# Compressed data expands about 7x in memory, where each task sorts its bucket twice.
_DEFAULT_BUCKET_BYTES = 8 * 2**20
_DEFAULT_ROWS_PER_TASK = 100_000
# Hot key detection takes about as long as a single task processing this multiple of its target row count.
_MAX_OVERLOAD_FACTOR = 2
# Tables with more files than this are assumed to be large, which bounds footer reads during planning.
_MAX_FOOTER_READS = 32


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is known to be small enough for a single task."""
    spark = rows.sparkSession
    max_rows = _MAX_OVERLOAD_FACTOR * rows_per_task(spark)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        _row_count_upper_bound(spark, leaves.apply(index)) <= max_rows
        for index in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def bucket_count(*tables: DataFrame) -> int:
    """Return the join bucket count, a multiple of the core count, or 0 if the tables are small or bucketing is off."""
    spark = tables[0].sparkSession
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))
    if not bucket_bytes or all(map(fits_one_task, tables)):
        return 0
    total_bytes = sum(map(estimated_bytes, tables))
    cores = spark.sparkContext.defaultParallelism
    num_buckets = cores * ceil(total_bytes / bucket_bytes / cores)
    # A table of unknown size is estimated as effectively infinite, so it exceeds the limit and is not bucketed.
    return (
        num_buckets
        if num_buckets <= int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        else 0
    )


def estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _row_count_upper_bound(spark: SparkSession, leaf) -> float:
    """Return an upper bound on a plan leaf's row count. File size is no guide, as repeated rows compress very well."""
    node_name = leaf.nodeName()
    if node_name == "LocalRelation":
        return leaf.data().size()
    if node_name == "Range":
        return int(str(leaf.numElements()))
    if (
        node_name == "LogicalRelation"
        and (relation := leaf.relation()).toString() == "parquet"
    ):
        paths = relation.inputFiles()
        if len(paths) <= _MAX_FOOTER_READS:
            return _count_parquet_rows(spark, tuple(paths), relation.sizeInBytes())
    return inf


@lru_cache(maxsize=1024)
def _count_parquet_rows(
    spark: SparkSession, paths: tuple[str, ...], size_bytes: int
) -> int:
    """Sum the footer row counts. ``size_bytes`` is part of the cache key so that overwritten files are recounted."""
    uri_cls, path_cls, input_file_cls, reader_cls = (
        getattr(spark._jvm, name)
        for name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    row_count = 0
    for path in paths:
        with closing(
            reader_cls(
                input_file_cls.fromPath(path_cls(uri_cls(path)), hadoop_conf), options
            )
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count
