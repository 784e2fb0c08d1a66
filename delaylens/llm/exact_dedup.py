"""Exact deduplication using progressively finer blocking keys.

Documents are grouped by length, then by prefix hash, then by full-text hash. Only groups with multiple documents
advance to the next step. Each step shuffles a few numbers per document and never the text itself: a Bloom filter of
candidate ids selects the texts to hash map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.documents import (
    WHITE_SPACE,
    filter_documents,
    text_or_empty,
    select_texts,
)
from delaylens.llm.grouping import null_safe_lookup
from delaylens.operators.frames import union_by_name
from delaylens.operators.membership import (
    bloom_semi_join,
    bloom_anti_join,
    bloom_prefilter,
)
from delaylens.sources.scratch import materialize

_BLOCKING_KEYS = {"length": ["length"], "prefix": ["length", "prefix_hash"]}


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace. Null text yields an empty string."""
    # Nearly all whitespace is spaces, which a literal replace removes much faster than a regex.
    return F.regexp_replace(
        F.replace(text_or_empty(text), F.lit(" ")), f"[{WHITE_SPACE}]", ""
    )


def find_exact_duplicates(
    docs: DataFrame, ignore_white_space: bool = True, prefix_chars: int = 256
) -> DataFrame:
    """Group exact duplicates and choose a canonical document for each group.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``n_rows`` and ``settled_by``.
    The document with the most code points in its original text is kept, with ties broken by the smallest id.
    ``settled_by`` is the step that resolved the document: "length", "prefix" or "content". ``prefix_chars`` affects
    only that column, never the groups.

    Null text is treated as empty. Duplicate rows count as one document with ``n_rows`` rows, and rows with a null id
    are ignored. Groups of any size are reduced to their canonical document before the shuffle, then joined back with
    a skew-aware join.
    """
    content = remove_whitespace("text") if ignore_white_space else F.col("text")
    signature_cols = {
        "n_chars": F.length("text"),
        "length": F.octet_length("content"),
        "prefix_hash": F.xxhash64(F.substring("content", 1, prefix_chars)),
    }
    doc_keys = ["doc_id", *signature_cols]

    def with_signature(df: DataFrame) -> DataFrame:
        return df.withColumn("content", content).withColumns(signature_cols)

    texts_df = select_texts(docs).filter("doc_id IS NOT NULL")
    candidates_df = materialize(
        with_signature(texts_df).groupBy(*doc_keys).agg(F.count("*").alias("n_rows"))
    )
    results = []
    for step, keys in _BLOCKING_KEYS.items():
        collisions_df = candidates_df.groupBy(*keys).count().filter("count > 1")
        counted_df = materialize(null_safe_lookup(candidates_df, collisions_df, keys))
        unique_df = counted_df.filter("count IS NULL").withColumn("step", F.lit(step))
        results.append(
            unique_df.selectExpr(
                "doc_id", "doc_id AS keep_id", "1L AS group_size", "n_rows", "step"
            )
        )
        candidates_df = counted_df.filter("count IS NOT NULL").drop("count")

    prefiltered_df = with_signature(
        bloom_prefilter(texts_df, candidates_df, "doc_id")
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    digests_df = prefiltered_df.groupBy(*doc_keys, "digest").agg(
        F.count("*").alias("n_rows")
    )
    hashed_df = materialize(digests_df.join(candidates_df.select(*doc_keys), doc_keys))
    canonical_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    groups_df = hashed_df.groupBy("digest").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    joined_df = null_safe_lookup(hashed_df, groups_df, ["digest"])
    resolved_df = joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "n_rows", "'content' AS step"
    )
    return union_by_name([*results, resolved_df]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "n_rows",
        "step AS settled_by",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_white_space: bool = True
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_exact_duplicates`` group. Rows with a null id are kept."""
    decisions_df = materialize(
        find_exact_duplicates(docs, ignore_white_space).select(
            "doc_id", "kept", "n_rows"
        )
    )
    canonical_df = filter_documents(docs, decisions_df, F.col("kept"))
    duplicate_ids_df = decisions_df.filter("kept AND n_rows > 1").select("doc_id")
    if duplicate_ids_df.isEmpty():
        return canonical_df
    deduplicated_df = bloom_semi_join(
        canonical_df, duplicate_ids_df, "doc_id"
    ).dropDuplicates(["doc_id", "text"])
    return bloom_anti_join(canonical_df, duplicate_ids_df, "doc_id").unionByName(
        deduplicated_df
    )
