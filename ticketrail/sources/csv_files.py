"""Read CSV files of any size in parallel, using the grammar in ``functions.csv_text``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from ticketrail.functions.csv_text import ends_inside_quoted_field, has_unescaped_quote
from ticketrail.sources.text_files import SPLIT_KEY


def with_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``record_number`` (0 for the header) to the output of ``read_lines`` and drop empty records.

    Each line sets, preserves or toggles the quote state, i.e. whether the next line starts inside quotes.
    These state transitions are composed within each split, then across splits using one summary row each.
    An unclosed quote is treated as literal text, so no record continues past the file's last unescaped quote.
    """
    line = col("line")
    position = struct("offset", "row")
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("row")
    file_window = Window.partitionBy("path").orderBy("offset")
    from_outside = ends_inside_quoted_field(line)
    from_inside = ends_inside_quoted_field(concat(lit('"'), line))
    lines_df = lines_df.withColumns(
        {"from_outside": from_outside, "from_inside": from_inside}
    )
    if_outside = _starts_inside_quotes(split_window, False)
    if_inside = _starts_inside_quotes(split_window, True)
    lines_df = lines_df.withColumns({"if_outside": if_outside, "if_inside": if_inside})

    def get_final_quote_state(start_state_col: str) -> Column:
        return max_by(
            when(col(start_state_col), col("from_inside")).otherwise(
                col("from_outside")
            ),
            "row",
        )

    splits_df = lines_df.groupBy(SPLIT_KEY).agg(
        get_final_quote_state("if_outside").alias("from_outside"),
        get_final_quote_state("if_inside").alias("from_inside"),
        F.max(when(has_unescaped_quote(line), position)).alias("last_quote"),
    )
    last_quote = (
        F.max("last_quote").over(Window.partitionBy("path")).alias("last_quote")
    )
    lines_df = lines_df.join(
        splits_df.select(
            *SPLIT_KEY,
            _starts_inside_quotes(file_window, False).alias("entered_inside"),
            last_quote
        ),
        SPLIT_KEY,
    )
    is_inside_quotes = when(col("entered_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    lines_df = lines_df.withColumn(
        "starts", ~is_inside_quotes | (position > col("last_quote"))
    )
    lines_df = lines_df.where(~col("starts") | ~line.isin("", "\r"))

    counts_df = lines_df.groupBy(SPLIT_KEY).agg(count_if("starts").alias("records"))
    record_offsets_df = counts_df.select(
        *SPLIT_KEY,
        (F.sum("records").over(file_window) - col("records")).alias("before")
    )
    record_number = col("before") + count_if("starts").over(split_window) - 1
    return lines_df.join(record_offsets_df, SPLIT_KEY).select(
        *SPLIT_KEY, "row", "line", record_number.alias("record_number")
    )


def concat_lines() -> Column:
    """Return an aggregate expression that joins a group's lines with newlines, in file order."""
    return array_join(
        sort_array(collect_list(struct("offset", "row", "line")))["line"], "\n"
    )


def _starts_inside_quotes(window: WindowSpec, initial_state: bool) -> Column:
    """Return whether a line or split starts inside quotes: the last state set, inverted by each toggle since."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_toggled = count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1
    base_state = last(
        when(from_outside == from_inside, from_outside != is_toggled), ignorenulls=True
    ).over(preceding_window)
    return coalesce(base_state, lit(initial_state)) != is_toggled
