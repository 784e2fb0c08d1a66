"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. See the underlying operators for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from delaylens.llm import exact_dedup, mixing, quality, queries, simhash
from delaylens.llm.documents import read_documents, read_labels
from delaylens.sources.scratch import scratch_path, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop low-quality documents using site priors and a classifier trained on the ``labels`` table."""
    return quality.drop_low_quality(docs, read_labels(spark, input_dir))


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights."""
    rates = mixing.fit_mixture(
        mixing.profile_documents(docs, "source", "lang"), queries.BALANCED_MIXTURE
    )
    return mixing.apply_mixture(
        docs, rates, queries.BALANCED_MIXTURE, topic=mixing.derive_topic("text")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    docs = read_documents(spark, input_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
