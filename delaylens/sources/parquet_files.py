"""Compression and encoding options for Parquet tables."""

from pyspark.sql import DataFrame

from delaylens.session import parquet_codec

_HIGH_CARDINALITY_IDS = ("order_id", "customer_id", "customer_unique_id")


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options. High-cardinality IDs and timestamps compress better without dictionary encoding."""
    plain_columns = (
        name
        for name, dtype in df.dtypes
        if name in _HIGH_CARDINALITY_IDS or dtype == "timestamp_ntz"
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in plain_columns
    }
    return {"compression": parquet_codec(df.sparkSession), **encoding_options}
