"""Read numbered CSV records from files of any size, splitting each file across tasks.

Quoted fields may contain line breaks, so a task reading a block from the middle of a file cannot
tell whether it starts inside quotes. Each block is therefore evaluated for both initial states. Chaining
the results, one summary row per block, resolves each block's actual initial state and record offset.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.sources.csv_text import can_close_quotes, ends_inside_quotes
from ledgerloom.sources.storage import stage

# Parser states: outside or inside quotes. Also used to index arrays that hold one result per state.
_STATES = _OUTSIDE, _INSIDE = 0, 1


def assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble scanned lines (``path``, ``block``, ``line``) into records (``path``, ``record_no``, ``record_text``).

    Lines are split at LF only. The header is record 0, and empty lines are not records.
    """
    lines = stage(_assign_record_numbers(raw_lines), partition_by="is_part")
    record_key = ["path", "record_no"]
    sorted_lines = sort_array(collect_list(struct("block", "position", "line")))["line"]
    multiline_records = (
        lines.where("is_part")
        .groupBy(record_key)
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    records = (
        lines.where(~col("is_part"))
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return records.select(
        *record_key, regexp_replace("line", r"\r\z", "").alias("record_text")
    )


def _assign_record_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add ``record_no`` to each line, and ``is_part`` to flag lines of a multiline record."""
    block_key = ["path", "block"]
    block_window = Window.partitionBy(block_key).orderBy("position")
    file_window = Window.partitionBy("path").orderBy("block")
    line = col("line")
    is_empty = col("is_empty")
    position = col("position")
    closing_pos = when(can_close_quotes(line), position).otherwise(-1)
    lines = raw_lines.select(
        *block_key, monotonically_increasing_id().alias("position"), "line"
    ).withColumns(
        {
            "is_empty": line.isin("", "\r"),
            "step": array(
                [
                    ends_inside_quotes(line, state == _INSIDE).cast("int")
                    for state in _STATES
                ]
            ),
            "last_closer": F.max(closing_pos).over(Window.partitionBy(block_key)),
        }
    )
    line_states = _propagate_quote_state(lines, block_window)

    # An unclosed quote is a literal, so no field is open after the file's last line that could close one.
    def count_record_starts(is_past_last_close: Column) -> Column:
        return array(
            [
                count_if(
                    ((col("before")[state] == _OUTSIDE) | is_past_last_close)
                    & ~is_empty
                )
                for state in _STATES
            ]
        )

    last_closing_pos = col("last_closer")
    is_final = col("is_final")
    entry_state = col("before")[_OUTSIDE]
    blocks = line_states.groupBy(block_key).agg(
        array(
            [max_by(col("step")[col("before")[state]], "position") for state in _STATES]
        ).alias("step"),
        count_record_starts(lit(False)).alias("starts"),
        count_record_starts(position > last_closing_pos).alias("final_starts"),
        when(F.max(last_closing_pos) >= 0, col("block"))
        .otherwise(-1)
        .alias("closing_block"),
    )
    record_count = when(is_final, col("final_starts")).otherwise(col("starts"))[
        entry_state
    ]
    record_offset = or_zero(F.sum(record_count).over(_preceding_window(file_window)))
    resolved_blocks = (
        _propagate_quote_state(blocks, file_window)
        .withColumn(
            "is_final",
            col("block") >= F.max("closing_block").over(Window.partitionBy("path")),
        )
        .select(
            *block_key,
            "is_final",
            entry_state.alias("entry"),
            record_offset.alias("earlier_records")
        )
    )

    state = col("before")[col("entry")]
    starts_inside = (state == _INSIDE) & ~(is_final & (position > last_closing_pos))
    ends_inside = (col("step")[state] == _INSIDE) & ~(
        is_final & (position >= last_closing_pos)
    )
    record_no = col("earlier_records") + count_if(~starts_inside).over(block_window) - 1
    return (
        line_states.join(resolved_blocks, block_key)
        .where(starts_inside | ~is_empty)
        .select(
            *block_key,
            position,
            line,
            record_no.alias("record_no"),
            (starts_inside | ends_inside).alias("is_part")
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before``: the quote state on entering each row, for each initial state of the window.

    A row's ``step`` maps its input state to its output state. Each transition preserves, flips or resets
    the state, so the current state is the value at the last reset with all subsequent flips applied.
    """
    transition, flips = col("step"), col("flips")
    reset_state = when(
        transition[_OUTSIDE] == transition[_INSIDE], transition[_OUTSIDE] + flips
    )

    def resolve_state(initial_state: int) -> Column:
        return ((coalesce("last_forced", lit(initial_state)) + flips) % 2).cast("int")

    return (
        df.withColumn(
            "flips",
            count_if(transition[_OUTSIDE] > transition[_INSIDE]).over(
                _preceding_window(window)
            ),
        )
        .withColumn(
            "last_forced",
            last(reset_state, ignorenulls=True).over(_preceding_window(window)),
        )
        .withColumn("before", array([resolve_state(state) for state in _STATES]))
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
