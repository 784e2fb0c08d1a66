"""Parquet storage for token ids, optimized for selective reads.

``<folder>/tokens`` holds one row per document in ascending ``doc_id`` order, with token ids in a list column. Row
groups and pages are kept small, and Parquet's page indexes record the min and max of every column in every page.
Reading a subset of documents therefore skips all other pages, and reading lengths or metadata never scans token ids.
``<folder>/parts`` is a manifest with one row per file and its offset in the global token stream. It is written last.
"""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from delaylens.functions.names import named
from delaylens.llm.batches import list_array, map_batches, chunk_batches
from delaylens.llm.documents import select_texts
from delaylens.llm.pieces import PieceEncoder
from delaylens.sources import files

_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class TokenLayout:
    """Parquet writer settings. ``encoding`` is "dictionary", which suits a fixed vocabulary, or "delta"."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    documents_per_page: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            # Version 2 pages delta-encode integers wherever dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.documents_per_page,
            # By default the first size check is after 100 rows, by which point long documents far exceed the limit.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int | None = None,
    metadata_cols: Sequence[str] = (),
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each full text with the ``tokenizers`` library, append ``eos_token_id``, and write to a new folder.

    No other special tokens are added, and there is no truncation or padding. A null text is treated as empty and
    yields only the EOS token. Duplicate rows are kept, rows with the same id are sorted by text, and null ids sort
    first. ``metadata_cols`` are nested in a ``metadata`` struct to avoid name collisions. Empty input produces a
    readable folder with no rows. Texts are shuffled once, before tokenization increases their size.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    # The broadcast size is proportional to the vocabulary size.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_file)
    )
    texts = select_texts(
        docs,
        *(
            [F.struct(*map(named, metadata_cols)).alias("metadata")]
            if metadata_cols
            else []
        ),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in chunk_batches(batches):
            token_ids = _append_eos_token(
                _get_encoder(tokenizer_broadcast.value).encode(batch["text"]),
                eos_token_id,
            )
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            passthrough_cols = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            token_cols = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
            }
            yield pa.record_batch(passthrough_cols | token_cols)
            tokens_written += offsets[-1]

    token_schema = StructType.fromDDL(
        "offset long, n_tokens long, token_ids array<int>"
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoded = map_batches(
        sorted_texts,
        encode_partition,
        StructType([*texts.drop("text").schema, *token_schema]),
    )
    encoded.withColumn("part", F.spark_partition_id()).write.options(**options).parquet(
        files.join_path(folder, "tokens")
    )
    _list_parts(spark.read.parquet(files.join_path(folder, "tokens"))).write.parquet(
        files.join_path(folder, "parts")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``token_ids`` and any ``metadata``.

    Supports column pruning and predicate pushdown on ``doc_id`` or metadata.
    """
    parts = read_parts(spark, folder)
    return _with_global_offsets(
        spark.read.parquet(files.join_path(folder, "tokens")), parts
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens at global offsets [``start``, ``end``), with the same columns as ``read_token_files``."""
    parts = read_parts(spark, folder)
    overlaps = (
        (F.col("start") < end)
        & (F.col("start") + F.col("n_tokens") > start)
        & F.lit(start < end)
    )
    first_part, last_part = (
        parts.filter(overlaps).agg(F.min("part"), F.max("part")).first()
    )
    tokens = spark.read.parquet(files.join_path(folder, "tokens")).filter(
        F.col("part").between(first_part, last_part)
    )

    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    token_ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return (
        _with_global_offsets(tokens, parts)
        .filter(overlaps)
        .withColumns({"start": slice_start, "n_tokens": length, "token_ids": token_ids})
    )


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's ``part``, ``first_doc_id``, ``last_doc_id``, ``n_documents``, ``n_tokens`` and ``start``."""
    if not files.is_complete(spark, files.join_path(folder, "parts")):
        raise FileNotFoundError(
            f"{folder} holds no token files that were written to their end"
        )
    return spark.read.parquet(files.join_path(folder, "parts"))


def _list_parts(tokens: DataFrame) -> DataFrame:
    parts = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # There is one row per shuffle partition, which bounds this window and the broadcast in _with_global_offsets.
    return parts.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    start = (F.col("start") + F.col("offset")).alias("start")
    passthrough_cols = [
        name for name in ("n_tokens", "token_ids", "metadata") if name in tokens.columns
    ]
    return tokens.join(F.broadcast(parts.select("part", "start")), "part").select(
        "doc_id", start, *passthrough_cols
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> PieceEncoder:
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        batches = batched(pieces, _PIECES_PER_CALL)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        return list_array(
            np.fromiter(map(len, ids), np.int64),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    return PieceEncoder(json.loads(tokenizer_json), encode_pieces)


def _append_eos_token(
    token_ids: pa.ListArray, eos_token_id: int | None
) -> pa.ListArray:
    if eos_token_id is None:
        return token_ids
    offsets = token_ids.offsets.to_numpy()
    return list_array(
        np.diff(offsets) + 1,
        np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id),
    )
