"""Shared helpers for reading documents, splitting text into words and filtering by per-document decisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators.membership import bloom_anti_join
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import require_columns, stored_path

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(stored_path(data_dir, "documents")),
        "documents",
        ["doc_id", "text"],
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(stored_path(data_dir, "labels")),
        "labels",
        ["doc_id", "quality"],
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(f"[^{WHITE_SPACE}]+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def filter_documents(
    docs: DataFrame, decisions_df: DataFrame, keep_condition: Column
) -> DataFrame:
    """Drop documents that appear in ``decisions_df`` but have no row there satisfying ``keep_condition``.

    All columns are preserved, and rows with a null id are kept. With few exceptions, retained text is not shuffled.
    """
    drop_ids_df = (
        decisions_df.groupBy("doc_id")
        .agg(F.bool_or(keep_condition).alias("stays"))
        .filter("NOT stays")
        .select("doc_id")
    )
    return bloom_anti_join(docs, materialize(drop_ids_df), "doc_id")
