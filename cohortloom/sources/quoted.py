"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark's CSV reader either splits multiline records or reads a whole file in one task, because it cannot tell whether a
block starts inside quotes. However, each line preserves, toggles or resets the quote state, independently of earlier
lines. Each task can therefore assemble the records after a resetting line locally (``block_records``), with no shuffle.
For the remaining unresolved lines, state transitions are aggregated per block and then accumulated across the file,
which gives each block its initial state and hence the boundaries of its multiline records.

As in most readers, a quote opens a field only as its first character: ``5" needle`` is plain text.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from cohortloom.functions.logic import ColumnOrName, as_column
from cohortloom.operators.joins import join_details
from cohortloom.sources import block_records
from cohortloom.sources.lines import scan_text
from cohortloom.workspace import materialize

# Pickle the module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(block_records)

MAX_RECORD_LINES = 100_000

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_QUOTED_PREFIX_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'

_BLOCK = ["file_path", "block"]
_LINE = ["file_path", "line_no"]


def read_records(
    spark: SparkSession, paths: Sequence[str], max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Return ``file_path`` and each ``record`` without its line terminator, including headers and blank lines.

    A first pass finds the files with multiline records. The other files are read as is, without a shuffle. A quote
    that is never closed, or not within ``max_lines``, is treated as malformed: its lines remain separate records.
    """
    lines = scan_text(spark, paths)
    multiline_files = (
        lines.filter(has_unclosed_quote("line_text"))
        .select("file_path")
        .distinct()
        .collect()
    )
    is_multiline_file = col("file_path").isin(
        [row.file_path for row in multiline_files]
    )
    records = lines.filter(~is_multiline_file).select(
        "file_path", col("line_text").alias("record")
    )
    if multiline_files:
        merged = materialize(
            merge_lines_within_blocks(lines.filter(is_multiline_file), max_lines),
            "records",
        )
        complete_records = merged.filter("position IS NULL")
        unresolved_lines = materialize(merged.filter("position IS NOT NULL"), "lines")
        records = records.union(complete_records.select("file_path", "line_text"))
        records = records.union(
            _joined(_with_line_numbers(unresolved_lines), max_lines)
        )
    return records.withColumn("record", rtrim("record", lit("\r")))


def merge_lines_within_blocks(
    lines: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Merge ``scan_text`` output into complete records (null ``position``) and unresolved lines, without a shuffle.

    Materialize the result before reusing it, since another scan may split the files into different blocks.
    """
    return _with_quote_transitions(lines).mapInArrow(
        partial(block_records.join_lines, max_lines), block_records.SCHEMA
    )


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Return true if the text ends inside a quoted field, assuming it starts outside quotes."""
    return as_column(text).contains('"') & as_column(text).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes. Returns null if a quote is unclosed."""
    record = as_column(record)
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        ~has_unclosed_quote(record), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Returns null if it is empty."""
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_PREFIX_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside them (``opens``) or inside them (``stays``)."""
    line = col("line_text")
    stays_quoted = ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
    return lines.withColumns({"opens": has_unclosed_quote(line), "stays": stays_quoted})


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 0. Positions are consecutive within a block."""
    blocks = lines.groupBy(*_BLOCK).agg(
        F.max("position").alias("last"), count("*").alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = materialize(
        blocks.select(*_BLOCK, (cumulative_lines - 1 - col("last")).alias("shift")),
        "blocks",
    )
    return join_details(lines, offsets, _BLOCK, "inner").withColumn(
        "line_no", col("position") + col("shift")
    )


def _joined(lines: DataFrame, max_lines: int) -> DataFrame:
    spans = _find_multiline_spans(lines).filter(col("last") - col("first") < max_lines)
    span_lines = spans.select(
        "file_path", "first", explode(sequence("first", "last")).alias("line_no")
    )
    lines = lines.select(*_LINE, "line_text")
    span_lines = materialize(span_lines, "record-parts")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_records = (
        lines.join(span_lines, _LINE)
        .groupBy("file_path", "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines.join(span_lines, _LINE, "left_anti")
        .drop("line_no")
        .union(multiline_records.drop("first"))
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline record. ``last`` is null if unclosed at EOF."""
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    in_quotes = col("inside")
    states = _compute_quote_states(lines).withColumn(
        "before", coalesce(lag(in_quotes).over(block_window), "at_start")
    )
    boundaries = states.filter(in_quotes != col("before"))

    # Opening and closing lines alternate. Only cross-block boundaries (at most two per block) share a per-file window.
    matching_block = when(in_quotes == 1, lead("block").over(block_window)).otherwise(
        lag("block").over(block_window)
    )
    last_line_no = lead("line_no").over(
        Window.partitionBy("file_path", "within").orderBy("line_no")
    )
    spans = (
        boundaries.withColumn("within", matching_block)
        .withColumn("last", last_line_no)
        .filter(in_quotes == 1)
    )
    return spans.select("file_path", col("line_no").alias("first"), "last")


def _compute_quote_states(lines: DataFrame) -> DataFrame:
    """For lines with a quote, add the quote state (1 or 0) at line end (``inside``) and block start (``at_start``)."""
    file_window = Window.partitionBy("file_path").orderBy("block")
    opens_quote, stays_quoted = (col(name).cast("int") for name in ("opens", "stays"))
    transitions = (opens_quote > stays_quoted).cast("int").alias("flips"), when(
        opens_quote == stays_quoted, opens_quote
    ).alias("settles")
    quote_lines = _with_quote_transitions(
        lines.filter(col("line_text").contains('"'))
    ).select(*_BLOCK, "line_no", *transitions)
    quote_lines = materialize(
        _accumulate_transitions(
            quote_lines, Window.partitionBy(*_BLOCK).orderBy("line_no")
        ),
        "quoting-lines",
    )

    blocks = quote_lines.groupBy(*_BLOCK).agg(
        *(max_by(name, "line_no").alias(name) for name in ("flips", "settles"))
    )
    initial_state = zeroifnull(lag(_apply_transition(lit(0))).over(file_window)).alias(
        "at_start"
    )
    with_initial_state = join_details(
        quote_lines,
        _accumulate_transitions(blocks, file_window).select(*_BLOCK, initial_state),
        _BLOCK,
    )
    return with_initial_state.withColumn("inside", _apply_transition(col("at_start")))


def _accumulate_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's toggle count (``flips``) and reset state (``settles``) with their cumulative values."""
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = last(col("settles") + col("flips"), ignorenulls=True).over(window)
    return transitions.withColumn("flips", F.sum("flips").over(window)).withColumn(
        "settles", (last_reset + col("flips")) % 2
    )


def _apply_transition(initial_state: Column) -> Column:
    return coalesce("settles", (initial_state + col("flips")) % 2)
