"""Detect CSV record boundaries so that files of any size can be read in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is inside
a quoted field. Plain text is splittable, so every dataset is read as lines, and Spark's CSV parser then extracts the
fields of each record. One pass validates the text. If any line ends inside a quoted field, the lines of multiline
records are numbered, reassembled and materialized once. All other lines are left in their original partitions.

The read path depends only on the content. File size and task count never affect the resulting rows.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from delaylens.operators.frames import create_literal_table
from delaylens.operators.membership import bloom_anti_join, bloom_prefilter
from delaylens.operators.sizing import fits_broadcast
from delaylens.session import run_concurrently
from delaylens.sources import files
from delaylens.sources.scratch import materialize

DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
# A quote opens a quoted field only if it is the field's first character.
_FIELD_START = f'(?:"{_INSIDE_QUOTES}"|(?!"))'
_ENDS_INSIDE_QUOTES = rf'^(?:{_FIELD_START}[^,]*+,)*+"{_INSIDE_QUOTES}\z'
_HEADER_FIELD = rf"{_FIELD_START}[^,\r\n]*+"
_HEADER = re.compile(
    rf"\ufeff?+(?:[ \t]*[\r\n])*+((?:{_HEADER_FIELD},)*+{_HEADER_FIELD})(\r?\n|\r(?=[^\n]))"
)
_MAX_HEADER_BYTES = 2**26

_TEXT_WITHOUT_TRAILING_CR = (
    r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
)
_IS_BLANK = r"btrim(text, ' \t\r') = ''"


class BrokenCsvError(ValueError):
    """Raised when a CSV dataset cannot be parsed as a table."""


class Records(NamedTuple):
    """The header fields, plus the ``text`` and ``place`` of each data record. ``place`` sorts in source order."""

    header: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str, first_part_path: str) -> Records:
    """Read CSV records. Raise if a file is not UTF-8, ends inside quotes or does not match the first part's header."""
    header_text, line_sep = _read_header(spark, first_part_path)
    (header_row,) = with_fields(
        create_literal_table(spark, [(header_text,)], "text string"),
        header_text.count(","),
    ).collect()
    header = [name or "" for name in header_row.fields]

    lines = spark.read.text(path, lineSep=line_sep).selectExpr(
        "value AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )
    is_header = F.expr(_TEXT_WITHOUT_TRAILING_CR) == header_text
    records = (
        lines.filter(~is_header)
        if _has_only_single_line_records(lines, is_header)
        else _assemble_records(lines, header)
    )
    rows = records.filter(f"NOT {_IS_BLANK}").selectExpr(
        f"{_TEXT_WITHOUT_TRAILING_CR} AS text", "struct(file, block, line) AS place"
    )
    return Records(header, rows)


def with_fields(records: DataFrame, num_columns: int) -> DataFrame:
    """Add a parsed ``fields`` array, longer than ``num_columns`` if there are extra fields. Empty fields may be null."""
    # from_csv treats U+FFFF as end of input and cannot distinguish an empty last field from a missing one. Escape
    # U+FFFF as DEL 1 and DEL itself as DEL 0, and append a sentinel field, DEL 2, to mark the end of the record.
    escaped = F.expr(
        r"concat(replace(replace(text, '\u007F', '\u007F0'), '\uFFFF', '\u007F1'), ',\u007F2')"
    )
    field_names = [f"f{index}" for index in range(num_columns + 1)]
    parsed = F.from_csv(
        escaped, ", ".join(f"{name} string" for name in field_names), DIALECT
    )
    unescaped = (
        rf"replace(replace(parsed.{name}, '\u007F1', '\uFFFF'), '\u007F0', '\u007F')"
        for name in field_names
    )
    field_count = (
        rf"pmod(array_position(array(parsed.*), '\u007F2') - 1, {num_columns + 2})"
    )
    fields_expr = f"IF(parsed IS NULL, split(text, ','), slice(array({', '.join(unescaped)}), 1, int({field_count}))) AS fields"
    has_quotes = F.col("text").contains('"')
    return records.withColumn("parsed", F.when(has_quotes, parsed)).selectExpr(
        *records.columns, fields_expr
    )


def _read_header(spark: SparkSession, part_path: str) -> tuple[str, str]:
    """Return the file's complete first record and its line separator character."""
    read_size = 2**12
    while read_size <= _MAX_HEADER_BYTES:
        head_bytes = files.read_head(spark, part_path, read_size)
        is_whole_file = len(head_bytes) < read_size
        text = head_bytes.decode(errors="replace")
        if header_match := _HEADER.match(text + "\n" * is_whole_file):
            return header_match[1], header_match[2][-1]
        if is_whole_file and '"' not in text:
            raise BrokenCsvError(f"{part_path} is empty: it has no header line")
        if is_whole_file:
            raise BrokenCsvError(f"{part_path} ends inside a quoted field")
        read_size *= 4
    raise BrokenCsvError(f"the header of {part_path} does not end")


def _has_only_single_line_records(lines: DataFrame, is_header: Column) -> bool:
    """Validate the encoding and return whether every file has one header line followed only by single-line records."""
    file_stats = lines.groupBy("file").agg(
        F.expr("bool_and(is_valid_utf8(text)) AS is_text"),
        F.bool_or(_opens_quoted_field()).alias("has_breaks"),
        F.count_if(is_header).alias("headers"),
        F.min(F.when(is_header, F.col("line"))).alias("header_line"),
        F.expr(f"min(line) FILTER (WHERE block = 0 AND NOT {_IS_BLANK}) AS first_line"),
    )
    flagged_files = file_stats.filter(
        "NOT is_text OR has_breaks OR headers != 1 OR NOT header_line <=> first_line"
    )
    first_flagged = flagged_files.orderBy("is_text").select("file", "is_text").first()
    if first_flagged and not first_flagged.is_text:
        raise BrokenCsvError(f"{first_flagged.file} is not UTF-8 text")
    return first_flagged is None


def _assemble_records(lines: DataFrame, header: list[str]) -> DataFrame:
    """Merge the lines of each multiline record into one row, then validate and drop the headers."""
    lines = _pin_partitions(lines)
    blocks = _pin_partitions(_summarise_blocks(lines))
    block_starts = _resolve_block_starts(blocks)
    unclosed_block, record_lines = run_concurrently(
        lines.sparkSession,
        lambda: block_starts.filter("is_unclosed").orderBy("file").first(),
        lambda: materialize(_pieces(blocks.join(block_starts, ["file", "block"]))),
    )
    if unclosed_block:
        raise BrokenCsvError(f"{unclosed_block.file} ends inside a quoted field")

    # collect_set is bounded by the lines of a single record, which must fit in one row anyway.
    grouped_lines = (
        (
            lines
            if fits_broadcast(record_lines)
            else bloom_prefilter(lines, record_lines, "line")
        )
        .join(record_lines, "line")
        .groupBy("file", "record")
        .agg(
            F.expr("sort_array(collect_set(struct(block, line, text))) AS run"),
            F.expr("max(is_header) AS is_header"),
        )
    )
    position_exprs = "file", "run[0].block AS block", "record AS line"
    assembled = grouped_lines.selectExpr(
        r"array_join(run.text, '\n') AS text", *position_exprs, "is_header"
    )
    observation = Observation()
    header_texts = assembled.selectExpr(
        f"IF(is_header, {_TEXT_WITHOUT_TRAILING_CR}, '') AS text", "struct(*) AS row"
    )
    headers = with_fields(header_texts, len(header))
    is_mismatch = F.col("row.is_header") & (
        F.expr("transform(fields, name -> coalesce(name, ''))") != F.lit(header)
    )
    records = materialize(
        headers.observe(
            observation, F.count_if(is_mismatch).alias("other_headers")
        ).select("row.*")
    )
    if observation.get["other_headers"]:
        raise BrokenCsvError("the parts of the dataset do not all have the same header")
    return bloom_anti_join(lines, record_lines.select("line"), "line").unionByName(
        records.filter("NOT is_header").drop("is_header")
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block (file split) with its ``turns``: the lines that can change the quote state.

    Each entry records whether the line ends inside quotes when it starts outside (``opens``) or inside (``stays``).
    """
    stays_in_quotes = ~F.col("text").contains('"') | F.concat(F.lit('"'), "text").rlike(
        _ENDS_INSIDE_QUOTES
    )
    return (
        lines.withColumns({"opens": _opens_quoted_field(), "stays": stays_in_quotes})
        .groupBy("file", "block")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(opens OR NOT stays, struct(line, opens, stays), NULL))) AS turns"
            ),
            F.expr("min(line) AS first_line"),
            F.expr("max(line) AS last_line"),
            F.expr(f"min(line) FILTER (WHERE NOT {_IS_BLANK}) AS first_text"),
        )
    )


def _resolve_block_starts(blocks: DataFrame) -> DataFrame:
    """For each block, find the start line of any record continuing into it (``carried``) and the file's ``header_line``.

    Each block is evaluated twice, starting outside and inside quotes, with -1 as a placeholder for the open record.
    This reduces each block to three numbers, which are then combined in file order.
    """
    transition = "(open, turn) -> IF(open IS NULL, IF(turn.opens, turn.line, NULL), IF(turn.stays, open, NULL))"
    block_transitions = blocks.selectExpr(
        "file",
        "block",
        "first_text",
        f"aggregate(turns, bigint(NULL), {transition}) AS from_outside",
        f"aggregate(turns, -1L, {transition}) AS from_inside",
    ).selectExpr(
        "*", "from_outside IS NOT NULL AS opens", "from_inside IS NOT NULL AS stays"
    )
    file_window = Window.partitionBy("file").orderBy("block")
    open_record = F.expr("IF(is_inside, from_inside, from_outside)")
    last_open_record = F.last(
        F.when(open_record != -1, open_record), ignorenulls=True
    ).over(_preceding_rows(file_window))
    return _with_quote_state(block_transitions, file_window).select(
        "file",
        "block",
        (open_record.isNotNull() & F.lead("block").over(file_window).isNull()).alias(
            "is_unclosed"
        ),
        F.first("first_text", ignorenulls=True).over(file_window).alias("header_line"),
        F.when(F.col("is_inside"), last_open_record).alias("carried"),
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    """Map each ``line`` of a header or multiline record to the start line of its ``record``."""
    # Reopen a record that continues from an earlier block with a synthetic transition just before the first line.
    initial_transition = "IF(carried IS NULL, array(), array(struct(first_line - 1 AS line, true AS opens, true AS stays)))"
    transitions = blocks.selectExpr(
        "first_line",
        "last_line",
        "carried",
        f"inline(concat({initial_transition}, turns))",
    )
    block_window = Window.partitionBy("first_line").orderBy("line")
    record_start = F.expr(
        "CASE WHEN line < first_line THEN carried WHEN NOT is_inside THEN line END"
    )
    line_ranges = _with_quote_state(transitions, block_window).select(
        F.last(record_start, ignorenulls=True).over(block_window).alias("record"),
        F.expr("line + int(is_inside OR line < first_line) AS since"),
        F.coalesce(F.lead("line").over(block_window), "last_line").alias("through"),
        F.expr("IF(is_inside, stays, opens) AS is_open"),
    )
    line_expr = "explode(sequence(since, through)) AS line"
    quoted_lines = line_ranges.filter("is_open").selectExpr(
        line_expr, "record", "false AS is_header"
    )
    return quoted_lines.union(
        blocks.filter("first_text = header_line").selectExpr(
            "header_line", "header_line", "true"
        )
    )


def _with_quote_state(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``is_inside``: whether a text span starts inside quotes, given ``opens`` and ``stays`` of preceding spans."""
    # Each span preserves, toggles or sets the state, so take the last value set and apply every toggle since then.
    last_set = F.last(
        F.expr("IF(opens = stays, int(opens) - flips, NULL)"), ignorenulls=True
    ).over(_preceding_rows(window))
    with_flip_counts = spans.withColumn(
        "flips", F.count_if(F.expr("opens AND NOT stays")).over(_preceding_rows(window))
    )
    return with_flip_counts.withColumn(
        "is_inside", F.pmod(F.zeroifnull(last_set) + F.col("flips"), F.lit(2)) == 1
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _opens_quoted_field() -> Column:
    return F.col("text").contains('"') & F.col("text").rlike(_ENDS_INSIDE_QUOTES)


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Plan the partitions once so that every query generates the same row IDs. No data is persisted."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
