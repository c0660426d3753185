"""Split CSV files into records using multiple tasks per file, even when quoted fields span lines.

Spark's multiline CSV reader uses one task per file, and a single unmatched quote corrupts the records after it.
This module instead reads each file in runs (chunks of consecutive lines). Each run is reduced to its quote state
transition, and a prefix scan over the runs gives each one its first line number and whether it starts mid-record.
Continuation lines are reassigned to the run where their record starts, and then all runs are parsed in parallel.
Only lines that may belong to a multiline record are shuffled for this step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from boomerang.session import SMALLEST_SPLIT_BYTES, materialize, spread, get_parallelism

# CSV record patterns. Possessive quantifiers keep matching linear regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_WHOLE_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"
_OPEN_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

# Splits are divided into runs of at most this many lines, so even a compressed file is parsed in parallel.
RUN_LINES = 1 << 14

# Compress materialized text with zstd, and keep row groups small so multiple tasks can read each output file.
TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(SMALLEST_SPLIT_BYTES),
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path`, starting `line_no` and `record_text` of every record in a file or directory tree.

    A file's first line is always a single-line record. So is a line whose quote is never closed, or whose closing
    quote is not followed by a comma or line ending; parsing resumes on the next line.
    """
    lines = _read_lines(spark, path)
    # The boundary table has one row per split and per `RUN_LINES` lines, so it is safe to broadcast.
    assigned = lines.join(
        broadcast(materialize(_resolve_run_boundaries(lines))), "run"
    ).selectExpr(
        "file_path",
        "if(id <= last_handed_over, owner, run) AS run",
        "id + line_shift AS line_no",
        "opens AND id + line_shift > 1 AS opens",
        "continues",
        "closes",
        "text",
        "opens OR after_opening OR nvl(id <= last_handed_over, false) AS may_join",
    )
    single_line = spread(
        assigned.filter("NOT may_join").selectExpr(
            "file_path", "line_no", "text AS record_text"
        ),
        lines,
    )
    merged = _merge_multiline_records(
        assigned.filter("may_join").repartition(get_parallelism(spark), "run")
    )
    return single_line.union(merged).withColumn(
        "record_text", regexp_replace("record_text", r"\r\z", "")
    )


def is_well_quoted(record: Column) -> Column:
    """Return whether every quoted field in a record is properly terminated."""
    return record.rlike(_WHOLE_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), unquote
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their `run`, a monotonically increasing `id` and quote state transition flags.

    `opens` applies to a line that starts outside quotes; `continues` and `closes` to one that starts inside.
    File splits depend on the available executors, so the lines are materialized before being used twice.
    """
    quote_prefixed = concat(lit('"'), "value")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("text"),
        col("value").rlike(_OPEN_RECORD).alias("opens"),
        quote_prefixed.rlike(_OPEN_RECORD).alias("continues"),
        quote_prefixed.rlike(_WHOLE_RECORD).alias("closes"),
    )
    run_id = expr(f"concat_ws(':', id div {RUN_LINES}, split, file_path)")
    return materialize(
        _with_open_quote_flag(lines).withColumn("run", run_id), TEXT_WRITE_OPTIONS
    )


def _with_open_quote_flag(lines: DataFrame) -> DataFrame:
    """Add `after_opening`: whether a quote from an earlier line in the same partition may still be open."""

    # Defined as a closure so that executors need NumPy but not this package.
    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_open = False
        for batch in batches:
            opens, continues = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "continues")
            )
            sets_state = opens | ~continues
            states = np.append(is_open, opens[sets_state])[
                np.append(0, sets_state.cumsum())
            ]
            is_open = states[-1]
            yield batch.append_column("after_opening", pa.array(states[:-1]))

    return lines.mapInArrow(
        flag_batches,
        lines.withColumn("after_opening", col("opens")).schema.toNullable(),
    )


def _resolve_run_boundaries(lines: DataFrame) -> DataFrame:
    """Compute each run's id-to-line-number offset (`line_shift`) and the lines to reassign to an earlier `owner` run.

    If a run starts inside a malformed record, no lines are reassigned, since they are parsed individually anyway.
    """
    runs = lines.groupBy("file_path", "split", "run").agg(
        expr("count(*) AS n_lines"),
        expr("min(id) AS first_id"),
        expr("max(id) FILTER (WHERE opens AND NOT closes) AS last_opening"),
        expr("max(id) FILTER (WHERE NOT opens AND NOT continues) AS last_ending"),
        expr("collect_list(id) FILTER (WHERE opens AND closes) AS flipping"),
        expr("min(id) FILTER (WHERE NOT continues) AS first_stop"),
        expr("min_by(closes, id) FILTER (WHERE NOT continues) AS stop_closes"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split", "first_id")
    reverse_window = Window.partitionBy("file_path").orderBy(
        desc("split"), desc("first_id")
    )
    run_transitions = (
        runs.withColumn(
            "lines_before", F.sum("n_lines").over(file_window) - col("n_lines")
        )
        # A header always ends outside quotes, regardless of its content.
        .withColumn(
            "last_ending",
            expr("greatest(last_ending, if(lines_before = 0, first_id, NULL))"),
        )
        .withColumn("last_settling", greatest("last_opening", "last_ending", lit(-1)))
        .withColumn(
            "is_flipped",
            expr("size(filter(flipping, id -> id > last_settling)) % 2 = 1"),
        )
        .withColumn(
            "opens", expr("(last_settling > nvl(last_ending, -1)) != is_flipped")
        )
        .withColumn("stays", expr("opens = (last_settling >= 0)"))
    )
    candidate_owner = expr("if(begins_inside AND first_stop IS NULL, NULL, run)")
    should_reassign = col("begins_inside") & last("stop_closes", True).over(
        reverse_window
    )
    return _with_quote_state(run_transitions, file_window).select(
        "run",
        expr("lines_before + 1 - first_id AS line_shift"),
        when(should_reassign, expr("nvl(first_stop, first_id + n_lines)")).alias(
            "last_handed_over"
        ),
        last(candidate_owner, True)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("owner"),
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `begins_inside`: whether each line or run starts inside a quoted field.

    `opens` and `stays` indicate whether a row ends inside quotes when it starts outside or inside, respectively.
    Each row sets, preserves or toggles the state, so the current state is the last value set, inverted once for
    each toggle since.
    """
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        transitions.withColumn(
            "flips", count_if(expr("opens AND NOT stays")).over(running)
        )
        .withColumn(
            "settled",
            last(expr("if(opens = stays, int(opens) + flips, NULL)"), True).over(
                running
            ),
        )
        .withColumn(
            "begins_inside",
            lag(expr("(nvl(settled, 0) + flips) % 2 = 1"), 1, False).over(window),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record within a run. All other lines become single-line records."""
    run_window = Window.partitionBy("run").orderBy("line_no")
    with_state = _with_quote_state(
        lines.withColumn("stays", expr("continues OR opens AND NOT closes")), run_window
    )
    first_line = F.max(
        expr("if(begins_inside AND (continues OR closes), 0, line_no)")
    ).over(run_window)
    is_closed = F.max(expr("begins_inside AND closes")).over(
        Window.partitionBy("run", "first_line")
    )
    record_key = when(is_closed, col("first_line")).otherwise(col("line_no"))
    keyed_lines = with_state.withColumn("first_line", first_line).withColumn(
        "record", record_key
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
    )
    records = keyed_lines.groupBy("run", "file_path", "record").agg(
        record_text.alias("joined")
    )
    return records.selectExpr("file_path", "record AS line_no", "joined AS record_text")
