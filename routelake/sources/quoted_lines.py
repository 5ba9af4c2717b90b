"""Assemble CSV lines into records, which may contain line breaks inside quoted fields.

Whether a line starts inside quotes depends on all preceding lines, but no task needs to read them.
A line can only preserve the quote state, toggle it, or reset it to a fixed value, and the same is
true of any sequence of lines. Each file split is therefore reduced to a single state transition. A
prefix scan over these few rows gives each split's initial state, and a second scan within the
split gives each line's state. Splits in which every line is a complete record skip the second scan
and are not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routelake.functions.csv_text import has_unclosed_quote, split_records
from routelake.scratch import materialize

_SPLIT_KEYS = ["file_id", "start"]


def assemble_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return non-blank records as ``file_id``, ``record_id`` (increasing per file) and ``record``.

    ``lines`` holds each line's ``file_id``, the ``start`` of its split, a ``row`` number that is
    consecutive within the split, and its ``text``. ``files`` holds each file's line delimiter as
    ``line_end`` and its trailing delimiter, if any, as ``final_end``.
    """
    text = F.col("text")
    line_metadata = {
        "from_outside": has_unclosed_quote(text),
        "from_inside": ~text.contains('"')
        | has_unclosed_quote(F.concat(F.lit('"'), text)),
        "bytes": F.octet_length(text) + 1,
        "has_break": _strip_carriage_return(text).contains("\r") | text.contains("\n"),
    }
    lines = materialize(lines.withColumns(line_metadata), "file_id")
    splits = materialize(_summarize_splits(lines))
    plain_records = lines.join(splits.filter("is_plain"), _SPLIT_KEYS).select(
        "file_id",
        F.expr("offset + row - first_row AS record_id"),
        _strip_carriage_return(text),
    )
    records = plain_records.toDF("file_id", "record_id", "record")
    if not (complex_splits := splits.filter("NOT is_plain")).isEmpty():
        delimiters = files.select("file_id", "line_end", "final_end")
        segments = _build_segments(
            lines.join(complex_splits.join(delimiters, "file_id"), _SPLIT_KEYS)
        )
        assembled = segments.select(
            "file_id", "position", F.posexplode(split_records(text))
        )
        assembled = assembled.selectExpr(
            "file_id", "position + pos AS record_id", "col AS record"
        )
        records = records.unionByName(assembled)
    return records.filter("record != ''")


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's file ``offset`` and its ``begins_inside`` and ``is_plain`` flags."""
    reset = F.when(_resets_quote_state(), F.struct("row", "from_outside"))
    stats = materialize(
        lines.groupBy(_SPLIT_KEYS).agg(
            F.min("row").alias("first_row"),
            F.sum("bytes").alias("bytes"),
            F.bool_or(F.col("from_outside") | F.col("has_break")).alias("is_broken"),
            F.max(reset).alias("settled"),
        )
    )
    toggles = (
        lines.filter(_toggles_quote_state())
        .select(*_SPLIT_KEYS, "row")
        .join(stats, _SPLIT_KEYS)
    )
    toggles = (
        toggles.filter("row > coalesce(settled.row, -1)").groupBy(_SPLIT_KEYS).count()
    )
    is_odd = F.coalesce("count", F.lit(0)) % 2 == 1
    transitions = stats.join(toggles, _SPLIT_KEYS, "left").withColumns(
        {
            "from_outside": F.coalesce("settled.from_outside", F.lit(False)) != is_odd,
            "from_inside": F.coalesce("settled.from_outside", F.lit(True)) != is_odd,
        }
    )
    states = _with_quote_state(
        transitions, Window.partitionBy("file_id").orderBy("start"), F.lit(False)
    )
    return states.selectExpr(
        *_SPLIT_KEYS,
        "first_row",
        "bytes_before AS offset",
        "inside_before AS begins_inside",
        "NOT (inside_before OR is_broken) AS is_plain",
    )


def _build_segments(lines: DataFrame) -> DataFrame:
    """Merge lines into ``text`` segments that each start outside quotes, keyed by ``position``."""
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("row")
    lines = _with_quote_state(lines, split_window, F.col("begins_inside"))
    lines = lines.withColumn("position", F.col("offset") + F.col("bytes_before"))
    segments = materialize(
        _merge_continuations(lines, split_window, _SPLIT_KEYS), "file_id"
    )

    # Only the first and last segments of a split can cross a split boundary.
    is_partial = F.col("inside_before") | F.col("inside_after")
    file_window = Window.partitionBy("file_id").orderBy("position")
    merged = _merge_continuations(segments.filter(is_partial), file_window, ["file_id"])
    # An unclosed quoted field also includes the file's trailing line delimiter.
    merged = merged.withColumn(
        "text", F.expr("if(inside_after, text || final_end, text)")
    )
    complete = segments.filter(~is_partial).drop("start")
    return complete.unionByName(materialize(merged, "file_id"))


def _merge_continuations(
    fragments: DataFrame, window: WindowSpec, keys: list[str]
) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment, if any."""
    segment_start = F.max(F.when(~F.col("inside_before"), F.col("position"))).over(
        window
    )
    texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    grouped = fragments.withColumn("first", segment_start).groupBy(
        *keys, "first", "line_end", "final_end"
    )
    return grouped.agg(
        F.min("position").alias("position"),
        F.min_by("inside_before", "position").alias("inside_before"),
        F.max_by("inside_after", "position").alias("inside_after"),
        F.call_function("array_join", texts, F.col("line_end")).alias("text"),
    ).drop("first")


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``inside_before``, ``inside_after`` and ``bytes_before`` to ordered state transitions.

    The quote state is derived from the latest reset and the parity of the toggles since then.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_odd = F.count_if(_toggles_quote_state()).over(running_window) % 2 == 1
    last_reset = F.last(
        F.when(_resets_quote_state(), F.col("from_outside") != F.col("is_odd")), True
    )
    inside_after = F.coalesce(last_reset.over(running_window), initial_state) != F.col(
        "is_odd"
    )
    inside_before = F.coalesce(F.lag("inside_after").over(window), initial_state)
    return (
        transitions.withColumn("is_odd", is_odd)
        .withColumn(
            "bytes_before", F.sum("bytes").over(running_window) - F.col("bytes")
        )
        .withColumn("inside_after", inside_after)
        .withColumn("inside_before", inside_before)
    )


def _resets_quote_state() -> Column:
    return F.col("from_outside") == F.col("from_inside")


def _toggles_quote_state() -> Column:
    return F.col("from_outside") & ~F.col("from_inside")


def _strip_carriage_return(text: Column) -> Column:
    return F.rtrim(text, F.lit("\r"))
