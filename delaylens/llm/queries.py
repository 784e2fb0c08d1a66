"""Jobs that run the operators with production parameters on a directory containing ``documents`` and ``labels``.

When an operator's full output is large, the job returns digests instead, which can be used to compare runs.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_files,
)
from delaylens.llm.batches import map_batches
from delaylens.llm.documents import read_documents, read_labels, select_texts
from delaylens.llm.pieces import tokenizer_path
from delaylens.sources.scratch import scratch_path

NUM_SHARDS = 24
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
# Sample half of all tokens, downweighting large sources, languages and topics in favour of small ones.
BALANCED_MIXTURE = mixing.Mixture(
    {"topic": 0.7, "lang": 0.7, "source": 0.5}, token_share=0.5
)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and the shard it would be assigned with 25."""
    doc_sizes = select_texts(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(binary(text)) AS text_crc32",
        "'key' AS law",
    )
    return sharding.assign_shards(doc_sizes, NUM_SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        stored_tokens, lambda batches: map(_with_checksums, batches), schema
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(read_documents(spark, sf_dir)).drop("token_ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode ``docs`` and return the ``bpe_round_trip`` columns followed by ``token_ids``."""
    return bpe.encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, treating sources as owners and documents as repositories.

    ``spans`` contains the full base rule matches, plus a "live" span for each value the ownership policy flags as live.
    """
    # The row hash distinguishes texts with duplicate or null ids.
    docs = read_documents(spark, sf_dir).withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    document_key = F.struct("doc_id", "row_hash").alias("document")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        order = F.array_position(F.lit([*base_kinds, secret_scan.LIVE]), kind)
        span = F.struct(
            F.col(start_col).alias("start"),
            order.alias("order"),
            kind.alias("kind"),
            "end",
        )
        return F.collect_set(F.when(condition, span))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            F.sort_array(spans),
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )
        return F.concat_ws(",", formatted)

    # The collected sets are bounded, since a document has fewer spans than characters.
    spans_by_doc = (
        secret_scan.find_secrets(docs, carried=["row_hash"])
        .groupBy(document_key)
        .agg(
            collect_spans(
                F.col("kind"), "match_start", F.col("kind").isin(base_kinds)
            ).alias("base"),
            collect_spans(
                F.col("verdict"), "start", F.col("verdict") == secret_scan.LIVE
            ).alias("live"),
            collect_spans(
                F.col("verdict"), "start", F.col("verdict") == secret_scan.EXAMPLE
            ).alias("examples"),
        )
    )
    all_docs = (
        select_texts(docs, F.col("row_hash"))
        .select("doc_id", document_key)
        .join(spans_by_doc, "document", "left")
    )
    return all_docs.select(
        "doc_id",
        *(
            _count(F.expr(f"filter(base, span -> span.kind = '{kind}')")).alias(
                f"n_{kind}"
            )
            for kind in base_kinds
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.concat("base", "live")).alias("spans"),
        _count(F.col("live")).alias("n_live"),
        _count(F.col("examples")).alias("n_examples"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document, keeping short coincidental repeats."""
    deduplicated = line_dedup.remove_repeated_lines(read_documents(spark, sf_dir))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of high quality, using its source as the host and its language as the path."""
    return quality.score_quality(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def balanced_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability under ``BALANCED_MIXTURE`` and whether it is selected."""
    profiles = mixing.profile_documents(read_documents(spark, sf_dir), "source", "lang")
    plan = mixing.plan_mixture(profiles, BALANCED_MIXTURE)
    dimension_columns = [
        F.col("cell")[index].alias(name)
        for index, name in enumerate(BALANCED_MIXTURE.targets)
    ]
    is_selected = (F.col("copies") > 0).alias("selected")
    return plan.select(
        "doc_id",
        *reversed(dimension_columns),
        "n_tokens",
        F.col("rate").alias("probability"),
        is_selected,
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text digest, both ignoring whitespace."""
    docs = read_documents(spark, sf_dir)
    digests = select_texts(docs).select(
        "doc_id",
        F.sha2(exact_dedup.remove_whitespace("text"), 256).alias("text_sha256"),
    )
    groups = exact_dedup.find_exact_duplicates(docs).join(digests, "doc_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "settled_by"
    )


def _with_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
    checksums = [
        zlib.crc32(ids[start:end])
        for start, end in pairwise(batch["token_ids"].offsets.to_pylist())
    ]
    return batch.drop_columns("token_ids").append_column(
        "ids_crc32", pa.array(np.array(checksums, np.int64))
    )


def _count(spans: Column) -> Column:
    return F.zeroifnull(F.array_size(spans)).cast("long")
