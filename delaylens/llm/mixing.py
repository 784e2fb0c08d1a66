"""Sample a corpus to target mixture weights using iterative proportional fitting (Deming and Stephan, 1940).

Documents are grouped into cells, one per combination of dimension values such as source, language and topic. Each
cell has a sampling rate. The rates are rescaled one dimension at a time to match that dimension's target token counts,
until they converge. Only the aggregated cell table is iterated over; documents are then sampled in place.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named
from delaylens.llm.documents import split_words
from delaylens.llm.grouping import null_safe_lookup
from delaylens.operators.sizing import rows_per_task
from delaylens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Either explicit weights by value (unlisted values get zero weight), or an exponent applied to the observed
# proportions, from 1 (unchanged) to 0 (uniform).
Target = Mapping[str | None, float] | float

# Cap the scaling factors, since conflicting targets make some of them diverge.
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: a target per dimension, and the output size as a fraction of the corpus's tokens.

    A document is sampled at most ``max_copies`` times. A value with too few tokens to meet its target contributes all
    it can, and the shortfall is redistributed proportionally within its dimension. If targets conflict, later
    dimensions take precedence. Fitting stops when a sweep reallocates less than ``tolerance`` of the tokens.
    """

    targets: Mapping[str, Target]
    token_share: float = 0.5
    max_copies: int = 1
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def __post_init__(self):
        if (
            not self.targets
            or self.token_share <= 0
            or self.max_copies < 1
            or self.max_sweeps < 1
        ):
            raise ValueError(
                "a mixture needs a dimension, a positive token share, and at least one copy and sweep"
            )
        for name, target in self.targets.items():
            if not all(
                weight >= 0
                for weight in (
                    target.values() if isinstance(target, Mapping) else [target]
                )
            ):
                raise ValueError(f"the target of {name} must not be negative")


def derive_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Derive a proxy topic, for corpora without topic labels, by bucketing the MinHash of words of six bytes or more.

    Documents with more vocabulary in common are more likely to share a topic. Returns null if no word is long enough.
    """
    return _topic_bucket(split_words(text), num_topics)


def profile_documents(docs: DataFrame, *columns: str, num_topics: int = 8) -> DataFrame:
    """Select ``doc_id`` and ``columns``, and add ``topic`` (see ``derive_topic``) and ``n_tokens`` (the word count).

    Include ``topic`` or ``n_tokens`` in ``columns`` to use an existing column instead of deriving it.
    """
    column_builders = {
        "topic": lambda words: _topic_bucket(words, num_topics),
        "n_tokens": lambda words: F.size(words).cast("long"),
    }
    derived_names = [name for name in column_builders if name not in columns]

    def build_profile(words: Column) -> Column:
        return F.struct(
            *(column_builders[name](words).alias(name) for name in derived_names)
        )

    derived_columns = (
        [F.inline_outer(F.transform(F.array(split_words("text")), build_profile))]
        if derived_names
        else []
    )
    return docs.select("doc_id", *map(named, columns), *derived_columns)


def fit_mixture(
    profiles: DataFrame, mixture: Mixture, token_count_col: str = "n_tokens"
) -> DataFrame:
    """Fit a sampling ``rate`` per ``cell``, an array with one string per dimension. Rates above 1 are expected copies.

    Null is treated as a regular dimension value. Null or negative token counts are treated as 0, and a cell gets rate
    0 if any of its values has no tokens. Duplicate rows are counted once, and empty input produces no cells.
    """
    return fit_rates_by_raking(
        _sum_tokens_by_cell(_assign_cells(profiles, mixture, token_count_col)), mixture
    )


def plan_mixture(
    profiles: DataFrame, mixture: Mixture, token_count_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_tokens``, ``cell``, ``rate`` (see ``fit_mixture``) and ``copies``.

    The random draw depends only on the id and the seed, so results are reproducible across retries and clusters.
    """
    docs = materialize(_assign_cells(profiles, mixture, token_count_col))
    return _with_copy_counts(
        docs, fit_rates_by_raking(_sum_tokens_by_cell(docs), mixture), mixture
    )


def apply_mixture(
    docs: DataFrame, rates: DataFrame, mixture: Mixture, **values: Column
) -> DataFrame:
    """Resample ``docs`` at the rates from ``fit_mixture``, using the same copy counts as ``plan_mixture``.

    ``values`` supplies expressions for dimensions that are not columns of ``docs``. Rows whose cell has no rate are
    dropped, and rows with a null id share one random draw. Text is only shuffled if ``rates`` is too large to broadcast.
    """
    rows = docs.select(
        "doc_id",
        _cell_key(mixture, values),
        F.struct(*map(named, docs.columns)).alias("row"),
    )
    return _with_copy_counts(rows, rates, mixture).select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def mixture_report(plan: DataFrame, mixture: Mixture) -> DataFrame:
    """Sum the ``available``, ``planned`` (expected) and ``drawn`` (sampled) tokens per ``dimension`` and ``value``."""
    exploded = plan.select(
        "n_tokens", "rate", "copies", F.posexplode("cell").alias("index", "value")
    )
    return exploded.groupBy(
        F.lit(list(mixture.targets))[F.col("index")].alias("dimension"), "value"
    ).agg(
        F.sum("n_tokens").alias("available"),
        F.sum(F.col("n_tokens") * F.col("rate")).alias("planned"),
        F.sum(F.col("n_tokens") * F.col("copies")).alias("drawn"),
    )


def fit_rates_by_raking(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a ``rate`` per ``cell`` from ``n_tokens``: the product of one factor per value, capped at ``max_copies``."""
    cells = materialize(cells)
    num_cells, total_tokens = cells.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))
    ).first()
    token_budget = total_tokens * mixture.token_share
    # A small cell table fits in a single partition, so a sweep needs no shuffle.
    num_partitions = num_cells // rows_per_task(cells.sparkSession) + 1

    def with_dimension_value(df: DataFrame, index: int) -> DataFrame:
        return df.coalesce(num_partitions).withColumn("value", F.col("cell")[index])

    dimensions = range(len(mixture.targets))
    quotas = _compute_token_quotas(
        cells.coalesce(num_partitions), mixture, token_budget
    )
    for index in dimensions:
        dimension_quotas = quotas.filter(F.col("index") == index).select(
            "value", F.col("quota").alias(f"quota_{index}")
        )
        cells = null_safe_lookup(
            with_dimension_value(cells, index), dimension_quotas, ["value"]
        ).drop("value")
    cells = materialize(cells.withColumn("factor", F.lit(float(mixture.token_share))))

    rate = F.least("factor", F.lit(float(mixture.max_copies)))
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("earlier_rate", rate)
        for index in dimensions:
            keyed = with_dimension_value(cells, index)
            adjustment = F.zeroifnull(
                F.try_divide(F.max(f"quota_{index}"), F.sum(F.col("n_tokens") * rate))
            )
            joined = null_safe_lookup(
                keyed,
                keyed.groupBy("value").agg(adjustment.alias("shortfall")),
                ["value"],
            )
            factor = F.least(F.col("factor") * F.col("shortfall"), F.lit(_MAX_FACTOR))
            cells = joined.withColumn("factor", factor).drop("value", "shortfall")
        cells = materialize(cells)
        token_delta = F.col("n_tokens") * F.abs(rate - F.col("earlier_rate"))
        total_delta = (
            cells.coalesce(num_partitions).agg(F.sum(token_delta)).first()[0] or 0
        )
        if total_delta <= mixture.tolerance * token_budget:
            break
    else:
        log.warning(
            "the mixture still moved %.2g of its tokens in the last of its sweeps",
            total_delta / token_budget,
        )
    return cells.select("cell", rate.alias("rate"))


def _topic_bucket(words: Column, num_topics: int) -> Column:
    hashes = F.transform(
        words, lambda word: F.when(F.octet_length(word) >= 6, F.xxhash64(word))
    )
    return F.pmod(F.array_min(hashes), F.lit(num_topics)).cast("int")


def _cell_key(mixture: Mixture, values: Mapping[str, Column]) -> Column:
    return F.array(
        *(values.get(name, named(name)).cast("string") for name in mixture.targets)
    ).alias("cell")


def _assign_cells(
    profiles: DataFrame, mixture: Mixture, token_count_col: str
) -> DataFrame:
    token_count = F.greatest(named(token_count_col).cast("long"), F.lit(0)).alias(
        "n_tokens"
    )
    return profiles.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _cell_key(mixture, {}),
        token_count,
    ).distinct()


def _sum_tokens_by_cell(docs: DataFrame) -> DataFrame:
    return docs.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))


def _with_copy_counts(df: DataFrame, rates: DataFrame, mixture: Mixture) -> DataFrame:
    id_hash = F.xxhash64(F.lit(f"mixture {mixture.seed}"), F.col("doc_id").cast("long"))
    uniform_draw = F.shiftrightunsigned(id_hash, 11) / float(2**53)
    return null_safe_lookup(df, rates, ["cell"]).withColumn(
        "copies", F.ceil(F.col("rate") - uniform_draw).cast("int")
    )


def _compute_token_quotas(
    cells: DataFrame, mixture: Mixture, token_budget: float
) -> DataFrame:
    """Compute the token ``quota`` for each ``value`` of each dimension (``index``).

    Each dimension's weights are scaled up until its quotas fill the budget, with each value capped at its capacity.
    """
    exploded = cells.select("n_tokens", F.posexplode("cell").alias("index", "value"))
    available = exploded.groupBy("index", "value").agg(
        F.sum("n_tokens").cast("double").alias("available")
    )
    weight = F.array(*map(_target_weight, mixture.targets.values()))[F.col("index")]
    marginals = materialize(
        available.filter("available > 0")
        .withColumn("weight", weight)
        .filter("weight > 0")
    )

    capacity = F.col("available") * mixture.max_copies
    scales = [0.0] * len(mixture.targets)
    while True:
        requested = F.lit(scales)[F.col("index")] * F.col("weight")
        remaining_budget = token_budget - F.sum(
            F.when(requested >= capacity, capacity).otherwise(0)
        )
        required_scales = dict(
            marginals.groupBy("index")
            .agg(
                remaining_budget / F.sum(F.when(requested < capacity, F.col("weight")))
            )
            .collect()
        )
        new_scales = [
            max(scale, required_scales.get(index) or 0.0)
            for index, scale in enumerate(scales)
        ]
        if all(new <= old * (1 + 1e-9) for new, old in zip(new_scales, scales)):
            return marginals.select(
                "index", "value", F.least(requested, capacity).alias("quota")
            )
        scales = new_scales


def _target_weight(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("available", float(target))
    weights = {
        str(value): float(weight)
        for value, weight in target.items()
        if value is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"), F.lit(list(weights.values()))
    )
    mapped_weight = F.try_element_at(weight_map, F.col("value")).cast("double")
    return F.when(F.col("value").isNull(), float(target.get(None, 0))).otherwise(
        mapped_weight
    )
