"""Extract recurring complaints from the comments of bad reviews, without a predefined keyword list.

Comments are split into clauses. A complaint is an n-gram that is frequent in the clauses of bad reviews
and much rarer in other reviews, which filters out praise and generic phrases. Each clause is assigned
to the longest complaint it contains, with no limit on length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import percent, sum_columns
from delaylens.functions.missing import missing_to_null
from delaylens.operators.frames import union_by_name, with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY, with_delay
from delaylens.session import parallel_map
from delaylens.sources.schemas import BAD_SCORE, ORDERS, REVIEWS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

_CLAUSE_DELIMITERS = r".,;:!?\r\n。、！？"
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# N-grams of up to this many words are counted directly. Longer complaints are built by merging overlapping n-grams.
_WINDOW_WORDS = 8
# Minimum ratio of a complaint's frequency in the clauses of bad reviews to its frequency in those of other reviews.
_MIN_CONTRAST = 2


def review_complaint_topics(
    spark: SparkSession, folder: str, min_support: float = 0.005
) -> DataFrame:
    """Return each recurring complaint and its frequency in the bad reviews of late and on-time orders.

    ``late_pct`` and ``on_time_pct`` are percentages of those orders' bad reviews with a comment, and
    ``late_lift`` is their ratio. Reviews of orders with an unknown delay are counted only in ``reviews``.
    A complaint must occur at least twice, and in at least a ``min_support`` fraction of bad-review clauses.
    """
    reviews, orders = read_tables(spark, folder, REVIEWS, ORDERS)
    comments = missing_to_null(
        reviews.selectExpr(
            "review_id",
            "order_id",
            f"review_score <= {BAD_SCORE} AS is_bad",
            "review_comment_message",
        )
    ).dropna()
    clause_counts = (
        _split_clauses(comments)
        .groupBy("clause")
        .agg(F.expr("count_if(is_bad) AS bad"), F.expr("count_if(NOT is_bad) AS other"))
    )
    outcomes = with_delay(orders).select(
        "order_id", (F.col(DELAY) > 0).alias("is_late")
    )
    bad_comments = lookup_join(
        comments.filter("is_bad"), outcomes, "order_id", sampled_from=reviews
    ).distinct()
    clause_counts, bad_comments = parallel_map(
        spark, materialize, [clause_counts, bad_comments]
    )

    bad_clauses = _split_clauses(bad_comments).withColumn(
        "clause", F.xxhash64("clause")
    )
    review_complaints = (
        lookup_join(
            bad_clauses,
            _classify_clauses(clause_counts, min_support),
            "clause",
            "inner",
        )
        .drop("clause")
        .distinct()
    )
    complaints = review_complaints.groupBy("complaint").agg(
        F.count("*").alias("reviews"),
        F.expr("count_if(is_late) AS late_reviews"),
        F.expr("count_if(NOT is_late) AS on_time_reviews"),
    )
    totals = bad_comments.selectExpr(
        "count_if(is_late) AS late", "count_if(NOT is_late) AS on_time"
    )
    pct_cols = (
        percent(f"{outcome}_reviews", outcome).alias(f"{outcome}_pct")
        for outcome in totals.columns
    )
    complaint_rates = with_scalars(complaints, totals).select(
        *complaints.columns, *pct_cols
    )
    return complaint_rates.withColumn(
        "late_lift", F.try_divide("late_pct", "on_time_pct")
    )


def _split_clauses(comments: DataFrame) -> DataFrame:
    """Explode each comment into its distinct clauses, normalized to lowercase words separated by single spaces."""
    normalized = F.regexp_replace(
        F.lower("review_comment_message"), f"[^{_WORD_CHARS}{_CLAUSE_DELIMITERS}]+", " "
    )
    clauses = F.array_remove(
        F.array_distinct(F.split(F.trim(normalized), f" ?[{_CLAUSE_DELIMITERS}] ?")), ""
    )
    return comments.withColumn("clause", F.explode(clauses)).drop(
        "review_comment_message"
    )


def _classify_clauses(clause_counts: DataFrame, min_support: float) -> DataFrame:
    """Return the ``complaint`` for each clause that contains one, keyed by clause hash."""
    clauses = clause_counts.selectExpr(
        "xxhash64(clause) AS clause", "split(clause, ' ') AS words", "bad", "other"
    )
    ngrams_expr = "transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))"
    phrases = (
        clauses.withColumn("longest", F.least(F.size("words"), F.lit(_WINDOW_WORDS)))
        .withColumn("length", F.expr("explode(sequence(least(2, longest), longest))"))
        .selectExpr(
            "clause",
            "bad",
            "other",
            "length",
            f"explode_outer(array_distinct({ngrams_expr})) AS phrase",
        )
    )
    totals = clause_counts.selectExpr(
        "sum(bad) AS all_bad", "greatest(sum(other), 1) AS all_other"
    )
    meets_min_contrast = (
        f"try_divide(bad, all_bad) >= {_MIN_CONTRAST} * other / all_other"
    )

    def find_frequent_phrases(candidates: DataFrame) -> DataFrame:
        return materialize(
            with_scalars(
                candidates.groupBy("phrase").agg(*sum_columns("bad", "other")), totals
            )
            .filter(f"bad >= greatest(2, {min_support} * all_bad)")
            .selectExpr(
                "phrase", "bad AS support", f"{meets_min_contrast} AS is_complaint"
            )
        )

    frequent_phrases = find_frequent_phrases(phrases)
    long_clauses = clauses.filter(F.size("words") > _WINDOW_WORDS).withColumn(
        "length", F.lit(_WINDOW_WORDS)
    )
    ngrams = long_clauses.selectExpr(
        "clause", f"posexplode_outer({ngrams_expr}) AS (skipped, phrase)"
    )
    # A complaint's n-grams are at least as frequent as the complaint, but need not meet the contrast threshold.
    long_phrases = materialize(
        _merge_overlapping_ngrams(
            lookup_join(ngrams, frequent_phrases, "phrase", "semi"),
            long_clauses.drop("length"),
        )
    )

    matches = union_by_name(
        lookup_join(
            candidates.filter("bad > 0"),
            frequent.filter("is_complaint"),
            "phrase",
            "inner",
        )
        for candidates, frequent in (
            (phrases, frequent_phrases),
            (long_phrases, find_frequent_phrases(long_phrases)),
        )
    )
    return matches.groupBy("clause").agg(
        F.max(F.struct("length", "support", "phrase"))["phrase"].alias("complaint")
    )


def _merge_overlapping_ngrams(ngrams: DataFrame, clauses: DataFrame) -> DataFrame:
    """Merge overlapping ``ngrams`` into longer phrases, deduplicated per clause.

    A phrase is pruned only if it is always preceded, or always followed, by the same n-gram. A longer phrase then
    occurs in exactly the same clauses, so no clause would be assigned to the shorter one.
    """
    chain_id = F.col("skipped") - F.row_number().over(
        Window.partitionBy("clause").orderBy("skipped")
    )
    chain_window, phrase_window = (
        Window.partitionBy("clause", key).orderBy("skipped")
        for key in ("chain", "phrase")
    )
    context_cols = {
        "before": F.lag("phrase", default="").over(chain_window),
        "after": F.lead("phrase", default="").over(chain_window),
        "seen_at": F.lag("skipped").over(phrase_window),
    }
    ngram_contexts = materialize(
        ngrams.withColumn("chain", chain_id).withColumns(context_cols)
    )
    boundaries = ngram_contexts.groupBy("phrase").agg(
        F.expr("min(before) = '' OR min(before) != max(before) AS opens"),
        F.expr("min(after) = '' OR min(after) != max(after) AS closes"),
    )
    # The collected lists are bounded by the number of words in one clause.
    chains = (
        lookup_join(
            ngram_contexts,
            materialize(boundaries.filter("opens OR closes")),
            "phrase",
            "inner",
        )
        .groupBy("clause", "chain")
        .agg(
            F.expr("collect_list(IF(opens, struct(skipped, seen_at), NULL)) AS starts"),
            F.expr(
                f"collect_list(IF(closes, skipped + {_WINDOW_WORDS}, NULL)) AS ends"
            ),
        )
    )
    # When text repeats within a clause, skip the phrases already generated from the earlier occurrence.
    current_suffix, previous_suffix = (
        f"slice(words, {start} + 1, size(words))" for start in ("skipped", "seen_at")
    )
    common_prefix_length = f"array_position(zip_with({current_suffix}, {previous_suffix}, (word, seen) -> word <=> seen), false) - 1"
    lengths_expr = "filter(transform(ends, stop -> stop - skipped), n -> n > covered)"
    phrase_expr = "array_join(slice(words, skipped + 1, length), ' ') AS phrase"
    return (
        chains.join(clauses, "clause")
        .selectExpr(*clauses.columns, "ends", "inline(starts)")
        .withColumn(
            "covered", F.expr(f"greatest({_WINDOW_WORDS}, {common_prefix_length})")
        )
        .withColumn("length", F.expr(f"explode({lengths_expr})"))
        .selectExpr("clause", "bad", "other", "length", phrase_expr)
        .distinct()
    )
