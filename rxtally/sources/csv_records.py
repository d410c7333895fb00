"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

Spark's built-in reader assigns a multiline file to a single task, because a task starting mid-file cannot tell whether
it is inside quotes. Here, tasks read their splits in parallel and assign each line a phase: the parity (0 or 1) of the
quotes seen so far. Lines in one phase start outside quotes and therefore start a record. A running sum over per-split
summaries determines that phase and each split's first record number. Only lines of multiline records are shuffled.

A quote in an unquoted field, as in `5" pipe`, is a literal character and makes the parity unreliable. Each line
therefore also records its ending quote state for both possible starting states. If the parity disagrees with these
transitions, the file's lines are shuffled by split and the transitions are composed instead, first within each split
and then across splits.
"""

import csv
import io
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    from_csv,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rxtally.errors import InvalidCsvError
from rxtally.operators.ordered import add_partition_running_counts
from rxtally.operators.sizing import (
    SizedFrame,
    broadcast_if_small,
    measure,
    store_columnar,
)
from rxtally.sources import files

# RFC 4180 quoting, with whitespace preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PHASES = (0, 1)
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",][^,]*+)?+'
_WELL_FORMED = rf"\A(?:{_FIELD},)*+(?:{_OPEN_FIELD}|{_FIELD}\r?)\z"
# Tolerates text after a closing quote so that malformed lines can also be classified.
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:(?:{_OPEN_FIELD}"|[^",])[^,]*+)?+,)*+{_OPEN_FIELD}\z'
# A field that all CSV readers parse identically: no line breaks, and only enclosing or doubled quotes.
_PLAIN_FIELD = r'(?>"[^"\r]*(?:""[^"\r]*+)*+"|[^",\r]*)'
# Pattern for a printable header terminated by a bare CR, and the number of bytes to search for it.
_HEADER_BEFORE_CR = re.compile(rb'(?:"[^"]*+"|[^"\x00-\x1f]++)*+\r(?:[^\n]|\Z)')
_HEADER_BYTES = 1 << 16


def count_records(spark: SparkSession, path: str) -> int:
    """Count the records in LF or CRLF files, excluding headers.

    A single scan counts the lines. Another scan to track quote state is only needed if a field spans multiple lines.
    """
    line = col("value")
    lines = (
        spark.read.text(path, lineSep="\n")
        .where(~_is_blank(line))
        .select("_metadata.file_path", line)
    )
    line_counts = lines.groupBy("file_path").agg(
        count("*").alias("lines"), bool_or(_opens_quoted_field(line)).alias("opens")
    )
    record_count, has_multiline_fields = line_counts.agg(
        zeroifnull(F.sum(col("lines") - 1)), bool_or("opens")
    ).first()
    if not has_multiline_fields:
        return record_count
    splits = _resolve_splits(_scan_lines(spark, path, "\n"))
    counts_by_file = splits.groupBy("origin", "misled").agg(
        greatest(F.sum("records") - 1, lit(0)).alias("records")
    )
    record_count, has_parity_mismatch = counts_by_file.agg(
        zeroifnull(F.sum("records")), bool_or("misled")
    ).first()
    return (
        read_records(spark, path).where("record_no > 0").count()
        if has_parity_mismatch
        else record_count
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw `record` with its `origin` and its `record_no` within the file (0 for the header).

    `origin` contains the file's `_path` and any partition values. Line endings must be either any mix of LF and CRLF,
    or all CR. Byte order marks and blank lines between records are dropped. The files are read once and materialized
    in scratch storage, so later passes do not depend on the source files or on how Spark would split them again.
    """
    separator = _detect_line_separator(spark, path)
    lines, splits = _resolve_quote_state(
        store_columnar(_scan_lines(spark, path, separator))
    )
    line = col("line")
    phase = col("toggles_before") % 2
    starts_record = _is_outside_quotes(phase)
    ends_record = _is_outside_quotes((phase + col("toggle")) % 2)
    numbered_lines = (
        lines.join(splits.for_join(), ["origin", "split"])
        .where(~(starts_record & _is_blank(line)))
        .withColumn("record_no", _sum_outside_quotes("filled") + col("shift"))
    )
    # Validate each line so that an unclosed quote fails the job before much of the file is collected into one record.
    is_well_formed = (
        when(starts_record, line)
        .otherwise(_quote_continuation_line(line))
        .rlike(_WELL_FORMED)
    )
    fragment = struct(
        "split",
        "place",
        when(is_well_formed, line)
        .otherwise(_raise_record_error("has a stray quote"))
        .alias("line"),
    )
    multiline_records = (
        numbered_lines.where(~(starts_record & ends_record))
        .groupBy("origin", "record_no")
        .agg(
            array_join(sort_array(collect_list(fragment))["line"], separator).alias(
                "line"
            )
        )
    )
    records = (
        numbered_lines.where(starts_record & ends_record)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    record = when(
        line.startswith("\n"), _raise_record_error("follows CRLF, but others end in CR")
    ).otherwise(stripped_line)
    return records.select("origin", "record_no", record.alias("record"))


def read_fields(
    spark: SparkSession, path: str, reserved: Collection[str] = ()
) -> DataFrame | None:
    """Return `origin`, `record_no` and a `fields` struct for each data record, or None if all files are empty.

    Fields are strings, or null if empty. Their names come from the header, which must match across files. Unnamed
    columns become `_c<index>`, and duplicate or `reserved` names get trailing underscores.
    """
    records = read_records(spark, path)
    if (header := _parse_common_header(records)) is None:
        return None
    positional_columns = [f"field_{index}" for index in range(len(header))]
    schema_ddl = ", ".join(
        f"{name} string" for name in (*positional_columns, "malformed")
    )
    parsed_fields = from_csv(
        "record", schema_ddl, {**DIALECT, "columnNameOfCorruptRecord": "malformed"}
    )
    fields = struct(
        *(
            col(column).alias(name)
            for column, name in zip(
                positional_columns, _build_column_names(header, reserved)
            )
        )
    )
    validated_fields = when(isnull("malformed"), fields).otherwise(
        _raise_record_error(f"does not have {len(header)} fields")
    )
    # Generators prevent Spark from reparsing the record for every column and filter.
    parsed_records = records.where("record_no > 0").select(
        "origin", "record_no", inline(array(parsed_fields))
    )
    return parsed_records.select(
        "origin", "record_no", explode(array(validated_fields)).alias("fields")
    )


def detect_plain_csv_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names `read_fields` would use if one scan shows the files are plain CSV, otherwise None.

    Plain files need no custom record splitting: they share a header with at least two fields, and each remaining line
    is either blank or a complete record with the same number of plain fields.
    """
    if _detect_line_separator(spark, path) != "\n":
        return None
    raw_lines = spark.read.text(path, lineSep="\n")
    line = col("value")
    position = col("place")
    header = next((row.value.removesuffix("\r") for row in raw_lines.take(1)), "")
    if not re.fullmatch(f"{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})+", header):
        return None
    names = _build_column_names(next(csv.reader([header])), ())
    if {name.lower() for name in names} & {
        partition_column.lower() for partition_column in raw_lines.columns[1:]
    }:
        return None
    is_plain = line.rlike(
        rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD}){{{len(names) - 1}}}+\r?\z"
    ) | _is_blank(line)
    has_header = F.min(position).eqNullSafe(
        F.min(when(line.isin(header, header + "\r"), position))
    )
    splits = (
        raw_lines.select("_metadata.file_path", "_metadata.file_block_start", line)
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_path", "file_block_start")
        .agg(
            (bool_and(is_plain) & (has_header | (col("file_block_start") > 0))).alias(
                "plain"
            )
        )
    )
    return names if splits.agg(bool_and("plain")).first()[0] else None


def _raise_record_error(reason: str) -> Column:
    """Build an expression that fails the job, reporting the current record number and file path."""
    return raise_error(
        format_string(f"record %d of %s {reason}", "record_no", "origin._path")
    )


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def _opens_quoted_field(line: Column) -> Column:
    """Check whether a line that starts outside quotes ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_FIELD)


def _quote_continuation_line(line: Column) -> Column:
    """Prepend a quote to a line that starts inside a quoted field so that it can be parsed independently."""
    return concat(lit('"'), line)


def _is_outside_quotes(phase: Column | int) -> Column:
    """Check whether lines in `phase` start outside quotes. Always true for files without multiline fields."""
    return isnull("outside") | (col("outside") == phase)


def _sum_outside_quotes(prefix: str) -> Column:
    return sum(
        when(_is_outside_quotes(phase), col(f"{prefix}_{phase}")).otherwise(0)
        for phase in _PHASES
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first file's header ends in a bare CR, otherwise LF. CRLF lines keep their trailing CR."""
    first_file = min(spark.read.text(path).inputFiles(), default=None)
    leading_bytes = (
        files.read_first_bytes(spark, unquote(first_file), _HEADER_BYTES)
        if first_file
        else b""
    )
    return "\r" if _HEADER_BEFORE_CR.match(leading_bytes) else "\n"


def _scan_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each `line` with its quote parity (`toggle`) and per-partition running counts of toggles and nonblank lines.

    `opens` is 1 if the line would end inside quotes when starting outside them, and `stays` when starting inside them.
    """
    raw_lines = spark.read.text(path, lineSep=separator)
    line = col("value")
    lines = raw_lines.select(
        struct(col("_metadata.file_path").alias("_path"), *raw_lines.columns[1:]).alias(
            "origin"
        ),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "toggle"
        ),
        _opens_quoted_field(line).cast("int").alias("opens"),
        (
            ~line.contains('"')
            | _quote_continuation_line(line).rlike(_ENDS_IN_OPEN_FIELD)
        )
        .cast("int")
        .alias("stays"),
    )
    lines = add_partition_running_counts(lines, {"toggles": col("toggle") == 1})
    lines = lines.withColumn("toggles_before", col("toggles") - col("toggle")).drop(
        "toggles"
    )
    return add_partition_running_counts(
        lines, {f"filled_{phase}": _is_nonblank_in_phase(phase) for phase in _PHASES}
    )


def _is_nonblank_in_phase(phase: int) -> Column:
    return (col("toggles_before") % 2 == phase) & ~_is_blank(col("line"))


def _resolve_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's phase `outside` quotes, number of `records` started and record number offset (`shift`).

    These values are invalid for files flagged `misled`, where a line's parity disagrees with its quote state change.
    """

    def has_parity_mismatch(outside_phase: int) -> Column:
        state_change = when(
            col("toggles_before") % 2 == outside_phase, col("opens")
        ).otherwise(1 - col("stays"))
        return state_change != col("toggle")

    splits = lines.groupBy("origin", "split").agg(
        F.sum("toggle").alias("toggles"),
        F.min("toggles_before").alias("toggles_before"),
        F.max("opens").alias("opens"),
        array(*(bool_or(has_parity_mismatch(phase)) for phase in _PHASES)).alias(
            "misleads"
        ),
        *(
            count_if(_is_nonblank_in_phase(phase)).alias(f"own_{phase}")
            for phase in _PHASES
        ),
        *(F.max(f"filled_{phase}").alias(f"filled_{phase}") for phase in _PHASES),
    )
    file_window = Window.partitionBy("origin")
    running_window = file_window.orderBy("split")
    phase = (
        col("toggles_before") + F.sum("toggles").over(running_window) - col("toggles")
    ) % 2
    splits_with_phase = splits.withColumn(
        "outside", when(F.max("opens").over(file_window) == 1, phase.cast("int"))
    )
    flagged_splits = splits_with_phase.withColumn(
        "misled", count_if(get("misleads", "outside")).over(file_window) > 0
    )
    is_unclosed = (
        ~col("misled")
        & isnotnull("outside")
        & (F.sum("toggles").over(file_window) % 2 == 1)
    )
    unclosed_error = raise_error(
        format_string(
            "%s has a stray quote or ends inside a quoted field", "origin._path"
        )
    )
    splits_with_counts = flagged_splits.withColumn(
        "records",
        when(is_unclosed, unclosed_error).otherwise(_sum_outside_quotes("own")),
    )
    record_offset = (
        F.sum("records").over(running_window) - _sum_outside_quotes("filled") - 1
    )
    return splits_with_counts.select(
        "origin", "split", "outside", "records", "misled", record_offset.alias("shift")
    )


def _resolve_quote_state(lines: DataFrame) -> tuple[DataFrame, SizedFrame]:
    """Return the stored lines and their splits. Only files with a parity mismatch are shuffled to fix their toggles."""
    splits = measure(_resolve_splits(lines))
    mismatched_splits = splits.frame.where("misled").select("origin", "split")
    if mismatched_splits.isEmpty():
        return lines, splits
    mismatched_splits = broadcast_if_small(mismatched_splits)
    consistent_lines, mismatched_lines = (
        lines.join(mismatched_splits, mismatched_splits.columns, join_type)
        for join_type in ("anti", "semi")
    )
    lines = consistent_lines.unionByName(
        store_columnar(_recompute_quote_toggles(mismatched_lines))
    )
    return lines, measure(_resolve_splits(lines))


def _recompute_quote_toggles(lines: DataFrame) -> DataFrame:
    """Set `toggle` to 1 only on lines that change the quote state, and recompute the running counts per split."""
    split_window = Window.partitionBy("origin", "split").orderBy("place")
    file_window = Window.partitionBy("origin").orderBy("split")
    lines_with_state = _with_cumulative_quote_state(lines, split_window)
    end_state_aggs = (
        max_by(f"{name}_so_far", "place").alias(name) for name in ("opens", "stays")
    )
    splits = _with_cumulative_quote_state(
        lines_with_state.groupBy("origin", "split").agg(*end_state_aggs), file_window
    )
    start_states = splits.select(
        "origin", "split", lag("opens_so_far", 1, 0).over(file_window).alias("entry")
    )
    ends_in_quotes = when(col("entry") == 1, col("stays_so_far")).otherwise(
        col("opens_so_far")
    )
    return (
        lines_with_state.join(broadcast_if_small(start_states), ["origin", "split"])
        .withColumn(
            "toggle",
            (
                ends_in_quotes
                != coalesce(lag(ends_in_quotes).over(split_window), "entry")
            ).cast("int"),
        )
        .withColumn(
            "toggles_before", F.sum("toggle").over(split_window) - col("toggle")
        )
        .withColumns(
            {
                f"filled_{phase}": count_if(_is_nonblank_in_phase(phase)).over(
                    split_window
                )
                for phase in _PHASES
            }
        )
        .select(*lines.columns)
    )


def _with_cumulative_quote_state(segments: DataFrame, order: WindowSpec) -> DataFrame:
    """Add `opens_so_far` and `stays_so_far`, the cumulative quote states through each segment (line or split).

    A segment preserves the state, flips it, or resets it to a fixed value. The result depends only on the latest reset
    and the flips after it.
    """
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    last_reset = last(when(opens == stays, opens + flips), ignorenulls=True).over(order)
    start_states = {"opens_so_far": 0, "stays_so_far": 1}
    end_states = {
        name: (coalesce(last_reset, lit(state)) + flips) % 2
        for name, state in start_states.items()
    }
    return segments.withColumn(
        "flips", count_if(opens > stays).over(order)
    ).withColumns(end_states)


def _parse_common_header(records: DataFrame) -> list[str] | None:
    """Return the shared header or raise on a mismatch. Headers are compared after parsing, as quoting may differ."""
    header = None
    for text, path in (
        records.where("record_no = 0")
        .groupBy("record")
        .agg(F.min("origin._path"))
        .toLocalIterator()
    ):
        names, *extra_rows = csv.reader(io.StringIO(text, newline=""))
        if extra_rows:
            raise InvalidCsvError(
                f"{path} differs from the others: either all lines end in CR alone or none"
            )
        if header not in (None, names):
            raise InvalidCsvError(
                f"{path} has the header {names}, but another file has {header}"
            )
        header = names
    return header


def _build_column_names(header: Sequence[str], reserved: Collection[str]) -> list[str]:
    used_names = {name.lower() for name in reserved}
    names = []
    for index, name in enumerate(header):
        name = name or f"_c{index}"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
