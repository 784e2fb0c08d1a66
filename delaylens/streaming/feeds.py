"""Helpers for reading a landing directory as a stream and starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from delaylens.session import defaults_in_effect, is_local
from delaylens.sources import files
from delaylens.sources.csv_files import READ_OPTIONS
from delaylens.sources.schemas import export_schema
from delaylens.sources.scratch import short_lived_scratch

FEED_FORMATS = {"parquet": {}, "csv": {**READ_OPTIONS, "enforceSchema": False}}

_BATCH_BYTES_PER_CORE = 2**29
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, landing_dir: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream a table's Parquet or CSV exports from a directory, recursively, leaving timestamps as strings.

    A backlog is processed in micro-batches whose size scales with the cluster.
    """
    bytes_per_batch = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = (
        spark.readStream.format(file_format)
        .schema(export_schema(table))
        .options(**FEED_FORMATS[file_format])
    )
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, recursiveFileLookup=True
    ).load(landing_dir)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, this is an aggregation, so duplicates are combined map-side before the shuffle.
    """
    # In a streaming query, current_timestamp is constant per micro-batch and unchanged on replay.
    timestamped = df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped.groupBy(*df.columns).agg(is_new).filter("_is_new").drop("_is_new")
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``. Without one, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all queries have stopped. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], bool],
    output_dir: str,
    every: str | None,
    growing_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` with a label that is stable across replays.

    ``write_batch`` returns False if the batch was already written. With ``growing_state``, state is kept in
    RocksDB instead of on the heap, unless the session configures a state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            if not write_batch(batch_df, f"batch{batch_id}"):
                # Force evaluation, because Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()

    spark = df.sparkSession
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    settings = dict(_ROCKSDB_STATE_SETTINGS) if growing_state else {}
    if is_local(spark):
        # Each partition has its own state store, and in local mode more than one per core adds no parallelism.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the settings only need to apply while it starts.
    with defaults_in_effect(spark, settings):
        return start(writer, files.join_path(output_dir, "checkpoint"), every)
