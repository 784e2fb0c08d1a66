"""Line-level deduplication: remove later occurrences of repeated runs of lines, such as menus, licences and quotes.

Runs are derived from the LCP intervals of a suffix array over line ids. Thresholds apply to whole runs, so a blank
line or single bracket is removed only as part of a larger duplicate, not everywhere it recurs. A run's length or
document frequency distinguishes it from a coincidental match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.names import unique_column_name
from delaylens.llm.documents import bind_once
from delaylens.llm.suffix_array import DOCUMENT_KEY, POSITION_KEY, SuffixArray
from delaylens.operators.frames import union_by_name
from delaylens.sources.scratch import materialize

# A 128-bit hash avoids collisions across a trillion lines; a 64-bit hash would produce thousands.
_LINE_ID_BYTES = 16
_ALPHANUMERIC = r"\p{L}\p{N}"
# Ideographs count as separate words even without spaces between them.
_TWO_WORDS_PATTERN = rf"[{_ALPHANUMERIC}]\p{{M}}*+[^{_ALPHANUMERIC}]++[{_ALPHANUMERIC}]|\p{{IsIdeographic}}[{_ALPHANUMERIC}]"


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find maximal runs of lines that also start earlier in the corpus, in ``doc_id`` and then line order.

    Each row has ``doc_id``, ``version`` (a hash of the text), ``first_line`` (zero-based), ``n_lines``, and the
    ``origin_doc_id`` and ``origin_line`` of the run's first occurrence. Runs may overlap each other and their origin.
    """
    return _find_maximal_runs(SuffixArray.of(_assign_line_ids(docs)))


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_documents: int = 3,
    lone_word_share: float = 0.005,
) -> DataFrame:
    """Remove later occurrences of repeated runs of at least ``min_lines`` lines from ``text``.

    A run is removed if it has at least ``min_chars`` characters. A shorter run is also removed if it contains a letter
    or digit and occurs in at least ``min_documents`` documents, even if it is only part of a run from
    ``find_repeated_runs``. Coincidental matches of a single word grow with corpus size, so a single-word run must
    also occur in at least a ``lone_word_share`` fraction of the documents.

    Lines are split on line feeds and compared exactly; ``min_chars`` excludes the line feeds. The first occurrence
    of a line is never removed. Adds or replaces two columns: ``removed_runs`` (in order) and ``n_removed_lines``.

    Every input row is returned, with empty text if all its lines are removed. Rows with null text or a null id are
    unchanged. Duplicate rows count as one document and get the same result; rows with the same id but different text
    are separate documents.
    """
    runs_col, id_col, version_col, result_col = (
        unique_column_name(docs, name) for name in ("runs", "id", "version", "result")
    )
    lines_df = _assign_line_ids(docs)
    suffix_array = SuffixArray.of(lines_df)
    maximal_df = _find_maximal_runs(suffix_array).filter(F.col("n_lines") >= min_lines)
    frequent_df = _find_frequent_runs(
        suffix_array,
        min_lines,
        min_documents,
        lone_word_share * lines_df.filter("line = 0").count(),
    )
    runs_df = _group_runs_by_document(maximal_df, frequent_df).toDF(
        id_col, version_col, runs_col
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        _text_hash() == F.col(version_col)
    )
    joined_df = docs.join(materialize(runs_df), join_condition, "left")
    deduplicated_df = joined_df.withColumn(
        result_col,
        bind_once(
            _split_lines(),
            lambda lines: _remove_runs(lines, F.col(runs_col), min_chars),
        ),
    )
    output_cols = {
        name: F.col(result_col)[name]
        for name in ("text", "removed_runs", "n_removed_lines")
    }
    return deduplicated_df.withColumns(output_cols).drop(
        runs_col, id_col, version_col, result_col
    )


def _find_maximal_runs(suffix_array: SuffixArray) -> DataFrame:
    intervals_df = suffix_array.intervals()
    duplicates_df = intervals_df.filter(F.col("origin") != F.struct(*POSITION_KEY))
    # The suffixes of a repeated run also repeat and share its end position, so keep only the longest.
    longest_df = duplicates_df.groupBy(
        *DOCUMENT_KEY, (F.col("line") + F.col("depth")).alias("end")
    ).agg(F.min("line").alias("first_line"), F.min_by("origin", "line").alias("origin"))
    return longest_df.selectExpr(
        *DOCUMENT_KEY,
        "first_line",
        "`end` - first_line AS n_lines",
        "origin.doc_id AS origin_doc_id",
        "origin.line AS origin_line",
    )


def _find_frequent_runs(
    suffix_array: SuffixArray,
    min_lines: int,
    min_documents: int,
    min_single_word_documents: float,
) -> DataFrame:
    """Find non-nested runs covering later occurrences of all runs that have words and meet the frequency thresholds."""
    candidates_df = _find_shortest_runs(
        suffix_array.levels[0].filter(F.col("size") >= min_documents), min_lines
    )
    duplicates_df = (
        suffix_array.shared(candidates_df, min_documents)
        .filter(
            (F.col("words") > 1) | (F.col("documents") >= min_single_word_documents)
        )
        .filter(F.col("origin") != F.struct(*POSITION_KEY))
    )
    end = F.col("line") + F.col("n_lines")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line", F.desc("n_lines"))
    max_previous_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = duplicates_df.withColumn(
        "reached", F.zeroifnull(max_previous_end)
    ).filter(end > F.col("reached"))
    return outermost_df.selectExpr(
        *DOCUMENT_KEY,
        "line AS first_line",
        "n_lines",
        "origin.doc_id AS origin_doc_id",
        "origin.line AS origin_line",
    )


def _find_shortest_runs(lines_df: DataFrame, min_lines: int) -> DataFrame:
    """Find the shortest runs starting or ending at each line with at least ``min_lines`` lines and one or two ``words``.

    Every longer run is covered by the shortest runs it contains, whose document frequency is at least as high. Only
    these need to be counted, and there are at most four per line.
    """
    line, word_count = F.col("line"), F.col("words")
    nearest_word_line = F.last(F.when(word_count > 0, line), ignorenulls=True)
    second_word_line = F.last(
        F.when(word_count > 1, line).when(word_count == 1, F.col("previous")),
        ignorenulls=True,
    )
    runs = []
    for direction, sort_order in (("back", line.asc()), ("ahead", line.desc())):
        doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(sort_order)
        lines_df = lines_df.withColumn(
            "previous",
            nearest_word_line.over(
                doc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        for min_words, boundary_line in enumerate(
            (nearest_word_line, second_word_line), 1
        ):
            span_col = f"{direction}_{min_words}"
            lines_df = lines_df.withColumn(
                span_col, F.abs(line - boundary_line.over(doc_window)) + 1
            )
            run_length = F.greatest(span_col, F.lit(min_lines))
            start = line - run_length + 1 if direction == "back" else line
            run = F.struct(
                start.alias("line"),
                run_length.alias("n_lines"),
                F.lit(min_words).alias("words"),
            )
            runs.append(F.when(F.col(span_col).isNotNull(), run))
    exploded_df = lines_df.select(*DOCUMENT_KEY, F.inline(F.array(*runs))).filter(
        "line >= 0"
    )
    return exploded_df.groupBy(*POSITION_KEY, "n_lines").agg(
        F.max("words").alias("words")
    )


def _group_runs_by_document(maximal_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Collect each document's maximal runs in order, pairing each (``whole``) with its frequent sub-runs (``parts``)."""
    run = F.struct("first_line", "n_lines", "origin_doc_id", "origin_line")
    all_runs_df = union_by_name(
        [
            maximal_df.withColumn("is_part", F.lit(False)),
            frequent_df.withColumn("is_part", F.lit(True)),
        ]
    )
    # Among the maximal runs starting at or before this line, the latest one extends furthest.
    enclosing_run = F.max(F.when(~F.col("is_part"), run)).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("first_line")
    )
    # The collected lists are bounded: a document has no more runs of either kind than it has lines.
    return (
        all_runs_df.withColumn("whole", enclosing_run)
        .groupBy(*DOCUMENT_KEY, "whole")
        .agg(F.sort_array(F.collect_list(F.when(F.col("is_part"), run))).alias("parts"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("whole", "parts"))))
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _text_hash() -> Column:
    return F.xxhash64("text")


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Return one row per line with its position, ``line_id`` and ``words`` (the word count, capped at 2)."""

    def encode_line(line: Column) -> Column:
        word_count = F.when(line.rlike(_TWO_WORDS_PATTERN), 2).otherwise(
            line.rlike(f"[{_ALPHANUMERIC}]").cast("int")
        )
        line_id = F.substring(F.unhex(F.sha2(line, 256)), 1, _LINE_ID_BYTES)
        # Pack both into one binary value, which has half the shuffle size of a struct.
        return F.concat(line_id, F.char(word_count).cast("binary"))

    packed_ids = F.transform(_split_lines(), encode_line)
    sequences_df = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_hash().alias("version"),
        packed_ids.alias("ids"),
    )
    # posexplode_outer stops Spark from hashing every line again just to check that the array is non-empty.
    lines_df = sequences_df.distinct().select(
        *DOCUMENT_KEY, F.posexplode_outer("ids").alias("line", "id")
    )
    unpack_exprs = (
        f"substring(id, 1, {_LINE_ID_BYTES}) AS line_id",
        "ascii(string(substring(id, -1))) AS words",
    )
    return materialize(lines_df.selectExpr(*POSITION_KEY, *unpack_exprs))


def _remove_runs(lines: Column, runs: Column, min_chars: int) -> Column:
    def meets_min_chars(run: Column) -> Column:
        return (
            F.length(
                F.array_join(F.slice(lines, run["first_line"] + 1, run["n_lines"]), "")
            )
            >= min_chars
        )

    def get_line_indices(run: Column) -> Column:
        return F.sequence(run["first_line"], run["first_line"] + run["n_lines"] - 1)

    def select_runs_to_remove(run: Column) -> Column:
        return F.when(meets_min_chars(run["whole"]), F.array(run["whole"])).otherwise(
            run["parts"]
        )

    def remove_lines(selected_runs: Column) -> Column:
        removed_indices = F.array_distinct(
            F.flatten(F.transform(selected_runs, get_line_indices))
        )
        remaining_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )
        text = F.when(
            F.size(selected_runs) > 0, F.array_join(remaining_lines, "\n")
        ).otherwise(F.col("text"))
        return F.struct(
            text.alias("text"),
            selected_runs.alias("removed_runs"),
            F.size(removed_indices).alias("n_removed_lines"),
        )

    return bind_once(
        F.flatten(F.transform(F.coalesce(runs, F.array()), select_runs_to_remove)),
        remove_lines,
    )
