"""A suffix array over the line sequences of a corpus, and its longest-common-prefix (LCP) intervals.

Every line of a document starts a suffix. Suffixes are sorted by prefix doubling (Manber and Myers, 1993): their ranks
by the first h lines, paired with the ranks h lines ahead, give their ranks by the first 2h lines. A suffix is
discarded from sorting once its rank is final (Dementiev et al., 2008), so later iterations process only long repeats.
A unique line cannot be part of a repeat, so it terminates a suffix just like the end of a document.

The ranks from all iterations are then used, longest span first, to split the array into nested LCP intervals
(Apostolico et al., 1988). In both passes the number of iterations is logarithmic in the length of the longest repeat,
and each iteration is materialized to the shared scratch folder.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.grouping import (
    null_safe_lookup,
    num_range_buckets,
    with_exclusive_prefix_sum,
)
from delaylens.operators.frames import union_by_name
from delaylens.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "version")
POSITION_KEY = (*DOCUMENT_KEY, "line")

_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """``levels[k]`` ranks suffixes by their first 2^k lines; a ``rank`` is the number of suffixes that sort lower.

    A suffix is ``tied`` at level k if it has at least 2^k lines and shares that prefix with another suffix; ``size``
    is the number of suffixes in the tie. It is ``settled`` at the first level where it is no longer tied.
    ``levels[0]`` retains any additional input columns.
    """

    levels: list[DataFrame]

    @classmethod
    def of(cls, lines: DataFrame) -> "SuffixArray":
        """Build a suffix array from ``lines``, a materialized table of positions with a binary ``line_id`` hash."""
        levels = [_with_next_rank(_rank_by_first_line(lines), 1)]
        num_suffixes = levels[0].count()
        while len(levels) == 1 or not levels[-1].filter("tied").isEmpty():
            levels.append(
                _with_next_rank(
                    _refine_ranks(levels[-1], num_suffixes), 2 ** len(levels)
                )
            )
        return cls(levels)

    def ranks(self) -> DataFrame:
        """Return the position and final ``rank`` of every suffix. Equal suffixes share a rank."""
        return union_by_name(
            level.filter("settled").select(*POSITION_KEY, "rank")
            for level in self.levels[1:]
        )

    def intervals(self) -> DataFrame:
        """Return the members of all LCP intervals, keyed by ``depth`` (common lines) and ``interval`` (first rank).

        An interval lists the earliest suffix, in corpus order, from each of its branches. ``origin`` is the earliest
        of these. Each suffix therefore appears at most once under an origin other than itself, and the depth there
        is the length of its longest common prefix with any earlier suffix.
        """
        members = None
        for power in reversed(range(len(self.levels) - 1)):
            settled = self.levels[power + 1].filter("settled")
            root_members = settled.selectExpr(
                *POSITION_KEY, "rank AS lowest", "0 AS depth", "0L AS interval"
            )
            members = _split_intervals(
                (
                    root_members
                    if members is None
                    else union_by_name([members, root_members])
                ),
                self.levels[power],
                2**power,
            )
        return members.filter("depth > 0").drop("lowest")

    def shared(self, runs: DataFrame, min_documents: int) -> DataFrame:
        """Return repeated ``runs`` in at least ``min_documents`` documents, with a ``documents`` count and ``origin``.

        A run is a position plus ``n_lines``, and every occurrence must be listed. Runs of equal length are in the same
        LCP interval if they match on two ranks: those of their first and last 2^k lines, which together cover the run.
        """
        spans = union_by_name(
            level.filter(f"tied AND size >= {min_documents}").selectExpr(
                *POSITION_KEY, f"{2**power} AS span", "rank"
            )
            for power, level in enumerate(self.levels[:-1])
        )
        ranked_runs = runs.withColumn(
            "span", F.expr("shiftleft(1, length(bin(n_lines)) - 1)")
        )
        for rank_col, start_expr in (
            ("head", "line"),
            ("tail", "line + n_lines - span"),
        ):
            ranks = spans.withColumnsRenamed({"line": "start", "rank": rank_col})
            ranked_runs = ranked_runs.withColumn("start", F.expr(start_expr)).join(
                ranks, [*DOCUMENT_KEY, "start", "span"]
            )
        ranked_runs = materialize(ranked_runs.drop("start", "span"))

        keys = ["n_lines", "head", "tail"]
        doc_counts = ranked_runs.groupBy(*keys).agg(
            F.count_distinct(*DOCUMENT_KEY).alias("documents"),
            F.min(F.struct(*POSITION_KEY)).alias("origin"),
        )
        return null_safe_lookup(
            ranked_runs,
            doc_counts.filter(F.col("documents") >= min_documents),
            keys,
            "inner",
        ).drop("head", "tail")


def _rank_by_first_line(lines: DataFrame) -> DataFrame:
    leading_bits = F.conv(F.hex(F.substring("line_id", 1, 4)), 16, 10).cast("long")
    duplicate_lines = (
        lines.groupBy("line_id")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
        .withColumns(
            {
                "corpus": F.lit(0),
                "lane": F.shiftright(leading_bits * num_range_buckets(lines), 32),
            }
        )
    )
    ranks = with_exclusive_prefix_sum(
        materialize(duplicate_lines),
        "rank",
        F.col("size"),
        "corpus",
        ["lane"],
        ["line_id"],
    )
    ranked = null_safe_lookup(lines, ranks, ["line_id"], "inner")
    return ranked.selectExpr(
        *lines.drop("line_id").columns,
        "rank",
        "size",
        "true AS tied",
        "false AS settled",
    )


def _with_next_rank(suffixes: DataFrame, span: int) -> DataFrame:
    """Add the rank ``span`` lines ahead, and drop previously settled suffixes that no tied suffix references."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    lead_window = doc_window.rangeBetween(span, span)
    lag_window = doc_window.rangeBetween(-span, -span)
    paired = suffixes.withColumns(
        {
            "next_rank": F.coalesce(
                F.max("rank").over(lead_window), F.lit(_END_SENTINEL)
            ),
            "next_tied": F.coalesce(F.max("tied").over(lead_window), F.lit(False)),
            "looked_at": F.max("tied").over(lag_window),
        }
    )
    return materialize(paired.filter("tied OR settled OR looked_at").drop("looked_at"))


def _refine_ranks(level: DataFrame, num_suffixes: int) -> DataFrame:
    """Re-rank each group of tied suffixes by ``next_rank``."""
    tied = level.filter("tied")
    rank_pairs = tied.groupBy("rank", "next_rank").agg(
        F.count("*").alias("members"), F.max("size").alias("size")
    )
    refined = null_safe_lookup(
        tied,
        _with_rank_offsets(rank_pairs, num_suffixes),
        ["rank", "next_rank"],
        "inner",
    ).selectExpr(
        *POSITION_KEY,
        "rank + lower AS rank",
        "members AS size",
        "members > 1 AND next_tied AS tied",
        "members = 1 OR NOT next_tied AS settled",
    )
    already_settled = level.filter("NOT tied").selectExpr(
        *POSITION_KEY, "rank", "size", "tied", "false AS settled"
    )
    return refined.unionByName(already_settled)


def _with_rank_offsets(rank_pairs: DataFrame, num_suffixes: int) -> DataFrame:
    """Add ``lower``, the number of suffixes in the same group that sort before each rank pair.

    Large groups use a hierarchical prefix sum: ``next_rank`` is split into range buckets (``lane``), which are grouped
    into coarser buckets (``band``). This distributes even a single group's subtotals across many tasks.
    """
    num_buckets = num_range_buckets(rank_pairs)
    is_large = F.col("size") > num_buckets
    large_groups = (
        rank_pairs.filter(is_large)
        .withColumn(
            "lane",
            (F.col("next_rank") / max(num_suffixes, 1) * num_buckets).cast("long"),
        )
        .withColumn("band", F.floor(F.col("lane") / isqrt(num_buckets)))
    )
    offset_dfs = (
        with_exclusive_prefix_sum(
            groups, "lower", F.col("members"), "rank", bucket_cols, ["next_rank"]
        )
        for groups, bucket_cols in (
            (rank_pairs.filter(~is_large), []),
            (large_groups, ["band", "lane"]),
        )
    )
    return union_by_name(offset_dfs).select("rank", "next_rank", "members", "lower")


def _split_intervals(members: DataFrame, level: DataFrame, span: int) -> DataFrame:
    """Move interval members that share their next ``span`` lines into a child interval.

    The earliest of them in corpus order also remains in the parent as the representative of that branch.
    """
    position = F.struct(*POSITION_KEY)
    branch_ranks = level.filter("tied").selectExpr(
        *DOCUMENT_KEY, "line AS reached", "rank AS branch"
    )
    advanced = members.withColumn("reached", F.col("line") + F.col("depth"))
    joined = advanced.join(branch_ranks, [*DOCUMENT_KEY, "reached"], "left").drop(
        "reached"
    )
    # Give each unmatched member its own negative branch id, since a shared null key would cause skew.
    singleton_branch = F.xxhash64(*POSITION_KEY).bitwiseOR(F.lit(-(2**63)))
    origin = F.coalesce("origin", position) if "origin" in members.columns else position
    members = materialize(
        joined.withColumns(
            {"branch": F.coalesce("branch", singleton_branch), "origin": origin}
        )
    )

    keys = ["depth", "interval", "branch"]
    shared_branches = (
        members.filter("branch >= 0")
        .groupBy(*keys)
        .agg(
            F.min(position).alias("first"),
            F.min("lowest").alias("first_rank"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
        .drop("members")
    )
    parent_entry = F.when(
        F.col("first").isNull() | (F.col("first") == position),
        F.expr(
            "struct(coalesce(first_rank, lowest) AS lowest, depth, `interval`, origin)"
        ),
    )
    child_entry = F.when(
        F.col("first").isNotNull(),
        F.expr(
            f"struct(lowest, depth + {span} AS depth, first_rank AS `interval`, `first` AS origin)"
        ),
    )
    return (
        null_safe_lookup(members, shared_branches, keys)
        .select(*POSITION_KEY, F.inline(F.array(parent_entry, child_entry)))
        .filter("depth >= 0")
    )
