"""Score document quality using hierarchical empirical Bayes.

The text provides a likelihood ratio. The prior comes from a hierarchy: the corpus has an overall rate of high-quality
documents, each host varies around that rate, and each path varies around its host. The variance components are
estimated from the corpus by the method of moments, and determine how far a sparse site is shrunk toward its parent
level (Jewell's hierarchical credibility model, 1975). This only requires counts and sums per path and host.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named
from delaylens.llm.batches import map_texts
from delaylens.llm.documents import filter_documents, select_texts
from delaylens.llm.grouping import null_safe_lookup
from delaylens.llm.text_classifier import TextClassifier, extract_text_features
from delaylens.sources.scratch import materialize

# Clip site priors away from 0 and 1 so that a document's own text can always outweigh them.
_MIN_PRIOR = 0.01
_MIN_VARIANCE = 1e-4


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and first path segment, for corpora with URLs. Both are null if the URL is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``text_score`` (text only), ``host_prior``, ``path_prior``, ``score``
    (the probability of high quality given both text and priors) and ``kept`` (``score`` is at least ``threshold``).

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ids; null, invalid and conflicting labels are ignored. The
    classifier is trained on at most ``max_training_rows`` labeled documents. Site statistics cover all documents, using
    the label if present and the text score otherwise. Priors are leave-one-out, so no text is counted twice.

    Texts that are null or have no words score 0 and are excluded from site statistics. Unless both classes are labeled,
    all other documents score 0.5. A null host or path is treated as a regular site, and duplicate rows are counted once.
    """
    host, path = (
        (named(level) if isinstance(level, str) else level).cast("string")
        for level in (host, path)
    )
    texts = select_texts(docs, host.alias("host"), path.alias("path"))
    features = map_texts(
        texts,
        _extract_batch_features,
        "doc_id long, host string, path string, features array<float>",
    )
    features_with_labels = materialize(
        features.distinct().join(_clean_labels(labels), "doc_id", "left")
    )

    nonempty_docs = features_with_labels.filter(F.size("features") > 0)
    classifier = TextClassifier.fit(
        nonempty_docs.filter("label IS NOT NULL"), max_training_rows
    )
    text_score = _sigmoid(F.col("evidence") + classifier.training_log_odds)
    observations = (
        nonempty_docs.withColumn("evidence", classifier.evidence(F.col("features")))
        .withColumn("text_score", text_score)
        .withColumn(
            "goodness",
            (
                F.coalesce("label", "text_score")
                if classifier.is_informed
                else F.col("text_score")
            ),
        )
    )
    scored = with_site_priors(observations).withColumn(
        "score", _sigmoid(F.col("evidence") + _logit(F.col("path_prior")))
    )
    classified = scored.select(
        "doc_id",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        (F.round("score", 12) >= threshold).alias("kept"),
    )
    empty_docs = features_with_labels.filter(F.size("features") == 0)
    rejected = empty_docs.selectExpr(
        "doc_id", "0D AS text_score", "0D AS score", "false AS kept"
    )
    return classified.unionByName(rejected, allowMissingColumns=True)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop documents that ``score_quality`` rejects with the given options. Rows with a null id are kept."""
    return filter_documents(docs, score_quality(docs, labels, **options), F.col("kept"))


def with_site_priors(observations: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, the leave-one-out posterior mean ``goodness`` of a row's host and path."""
    path_stats = materialize(
        observations.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("size"),
            F.sum("goodness").alias("total"),
            F.sum(F.col("goodness") ** 2).alias("squares"),
        )
    )
    model = SiteSpread.of(path_stats)
    size, total = F.col("size"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(size * model.trust(size)).alias("host_size"),
        F.sum(total * model.trust(size)).alias("host_total"),
    )
    # The contribution of a host's other paths is the same for every document in a path, so compute it once per path.
    site_stats = null_safe_lookup(path_stats, host_stats, ["host"]).select(
        "host",
        "path",
        "size",
        "total",
        (F.col("host_size") - size * model.trust(size)).alias("other_size"),
        (F.col("host_total") - total * model.trust(size)).alias("other_total"),
    )

    peer_count = size - 1
    peer_total = total - F.col("goodness")
    weight = model.trust(peer_count)
    host_prior = (
        model.mean + model.between_hosts * (F.col("other_total") + peer_total * weight)
    ) / (1 + model.between_hosts * (F.col("other_size") + peer_count * weight))
    path_prior = host_prior + model.between_paths * weight * (
        peer_total - peer_count * host_prior
    )
    joined = null_safe_lookup(observations, materialize(site_stats), ["host", "path"])
    return joined.select(
        *observations.columns,
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


@dataclass(frozen=True)
class SiteSpread:
    """The corpus mean of ``goodness`` and its variance components: between hosts, between paths and within paths."""

    mean: float = 0.5
    between_hosts: float = 0.0
    between_paths: float = 0.0
    within_paths: float = _MIN_VARIANCE

    @classmethod
    def of(cls, path_stats: DataFrame) -> "SiteSpread":
        """Estimate the variance components by equating nested ANOVA sums of squares with their expectations."""
        host_stats = path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            *(F.sum(name).alias(name) for name in ("size", "total", "squares")),
            F.expr("sum(total * total / size) AS path_squares"),
            F.expr("sum(size * size) AS path_sizes"),
        )
        sums = host_stats.selectExpr(
            "count(*) AS hosts",
            *(
                f"sum({name}) AS {name}"
                for name in (
                    "paths",
                    "size",
                    "total",
                    "squares",
                    "path_squares",
                    "path_sizes",
                )
            ),
            "sum(total * total / size) AS host_squares",
            "sum(size * size) AS host_sizes",
            "sum(path_sizes / size) AS nesting",
        ).first()
        if not sums.hosts:
            return cls()

        def estimate_variance(excess: float, degrees_of_freedom: float) -> float:
            return (
                max(excess / degrees_of_freedom, 0.0)
                if degrees_of_freedom > 1e-6
                else 0.0
            )

        mean = sums.total / sums.size
        # If no path has more than one document, attribute all variance to the document level.
        has_peers = sums.size > sums.paths
        within_paths = (
            estimate_variance(sums.squares - sums.path_squares, sums.size - sums.paths)
            if has_peers
            else mean * (1 - mean)
        )
        within_paths = max(within_paths, _MIN_VARIANCE)
        path_excess = (
            sums.path_squares
            - sums.host_squares
            - (sums.paths - sums.hosts) * within_paths
        )
        between_paths = estimate_variance(path_excess, sums.size - sums.nesting)
        host_excess = (
            sums.host_squares - sums.total * mean - (sums.hosts - 1) * within_paths
        )
        host_excess -= (sums.nesting - sums.path_sizes / sums.size) * between_paths
        return cls(
            mean,
            estimate_variance(host_excess, sums.size - sums.host_sizes / sums.size),
            between_paths,
            within_paths,
        )

    def trust(self, size: Column) -> Column:
        """Return the precision that each of a path's ``size`` documents contributes to its host's mean."""
        return 1 / (size * self.between_paths + self.within_paths)


def _extract_batch_features(batch: pa.RecordBatch) -> dict:
    return {name: batch[name] for name in ("doc_id", "host", "path")} | {
        "features": extract_text_features(batch["text"])
    }


def _clean_labels(labels: DataFrame) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("quality").cast("double").alias("label"),
    )
    return (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(prior: Column) -> Column:
    clipped = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clipped / (1 - clipped))
