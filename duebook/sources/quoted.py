"""Split quoted text files into records in parallel, without letting a malformed record corrupt the others.

A multiline record starts on a line with an odd number of quotes and ends on the next such line. A running count of
these lines per file therefore identifies all candidate spans. A span is accepted as a record only if it is well
formed and has the expected field count; every other line is treated as a single-line record. Unlike in a parser that
toggles its state at every quote, an unmatched quote cannot invert the quote state for the rest of the file.

Files are splittable at any line ending. Only lines in candidate spans are shuffled, and only lines in accepted spans
are concatenated.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

from duebook.functions.text import clean
from duebook.operators.joins import lookup, bloom_prefilter, exclude_keys
from duebook.operators.ranking import with_running_totals
from duebook.sources.scratch import materialize, materialize_with_metrics

_LINE_KEY = ["file_path", "line_no"]
_SPAN_KEY = ["file_path", "span"]
_LINES_PER_CHUNK = 4096


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, keeping their quotes.

    Return null if a quoted field is unterminated or has characters after its closing quote. A quote opens a value
    only at the start of a field; within an unquoted field it is a literal character.
    """
    escaped_sep = re.escape(separator)
    unquoted_char = (
        f"[^{escaped_sep}\r\n]"
        if len(separator) == 1
        else f"(?:(?!{escaped_sep})[^\r\n])"
    )
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"){unquoted_char}*+)'
    fields = regexp_extract_all(
        concat(record, lit(separator)), lit(rf"\G({field}){escaped_sep}"), 1
    )
    return when(record.rlike(rf"\A{field}(?:{escaped_sep}{field})*+\z"), fields)


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _strip_line_ending(text: Column) -> Column:
    return rtrim(text, lit("\r\n"))


def _read_numbered_lines(
    spark: SparkSession, path: str, file_pattern: str | None
) -> tuple[DataFrame, bool]:
    """Return the numbered lines with their CRLF, LF or CR endings, and whether any line has an odd quote count."""
    text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=file_pattern)
    line = explode(split(concat("value", lit("\n")), "(?<=\r)(?!\n)")).alias("line")
    indexed_df = text_df.select(
        "_metadata.file_path", col("_metadata.file_block_start").alias("block"), line
    ).withColumns(
        {
            "position": monotonically_increasing_id(),
            "odd": regexp_count("line", lit('"')) % 2 == 1,
        }
    )
    # Input splits can differ between scans, so materialize to keep the positions stable.
    lines_df, metrics = materialize_with_metrics(indexed_df, odd=bool_or("odd"))

    first_nonblank = F.min(when(clean("line").isNotNull(), col("position"))).alias(
        "first_text"
    )
    block_aggs = expr("count(*) AS lines"), expr("max(position) AS last")
    blocks_df = lines_df.groupBy("file_path", "block").agg(*block_aggs, first_nonblank)
    file_window = Window.partitionBy("file_path")
    with_offset_df = blocks_df.withColumn(
        "before", F.sum("lines").over(file_window.orderBy("block")) - col("last")
    )
    header_no = (
        F.min(col("first_text") + col("before")).over(file_window).alias("header_no")
    )
    offsets_df = materialize(
        with_offset_df.select("file_path", "block", "before", header_no)
    )
    numbered_df = lookup(
        lines_df, offsets_df, ["file_path", "block"], "inner"
    ).selectExpr(
        "file_path",
        "position + before AS line_no",
        "position + before = header_no AS is_header",
        "line",
        "odd",
    )
    return numbered_df, bool(metrics["odd"])


def _count_fields(
    separator: str, starts_in_quotes: Column, ends_in_quotes: Column
) -> Column:
    """Count the fields in ``line`` given its start and end quote states, or return null if it does not parse."""
    quote, line = lit('"'), col("line")
    closed_line = when(ends_in_quotes, concat(line, quote)).otherwise(
        _strip_line_ending(line)
    )
    return array_size(
        split_fields(
            concat_ws("", when(starts_in_quotes, quote), closed_line), separator
        )
    )


def _find_candidate_spans(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return the lines of all candidate multiline records, tagged with their ``span`` number.

    A span runs from an odd-quote line that can open a value to the next odd-quote line, provided that line can close it.
    """
    in_quotes = lit(True)
    outside_quotes = lit(False)
    odd_lines_df = lines_df.filter("odd").select(
        *_LINE_KEY,
        _count_fields(separator, outside_quotes, in_quotes).isNotNull().alias("opens"),
        _count_fields(separator, in_quotes, outside_quotes).isNotNull().alias("closes"),
    )
    ranked_df = with_running_totals(
        odd_lines_df, ["file_path"], ["line_no"], {"span": lit(1)}
    )
    starts_df = ranked_df.filter("opens").selectExpr(*_SPAN_KEY, "line_no AS first")
    spans_df = starts_df.join(
        ranked_df.filter("closes").selectExpr(
            "file_path", "span - 1 AS span", "line_no AS last"
        ),
        _SPAN_KEY,
    )
    chunks_df = spans_df.selectExpr(
        "*", f"explode(sequence(first, last, {_LINES_PER_CHUNK})) AS start"
    )
    line_no = expr(
        f"explode(sequence(start, least(start + {_LINES_PER_CHUNK - 1}, last)))"
    )
    line_keys_df = materialize(chunks_df.withColumn("line_no", line_no).drop("start"))
    return materialize(
        bloom_prefilter(lines_df, line_keys_df, _LINE_KEY).join(line_keys_df, _LINE_KEY)
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep every other span in each run of consecutive spans, since adjacent spans share a line.

    Choose the odd- or even-numbered spans, whichever yields more records, breaking ties by fewest lines consumed.
    In a well-formed file, the record count alone selects the correct set.
    """
    ranked_df = with_running_totals(
        spans_df, ["file_path"], ["span"], {"so_far": lit(1)}
    )
    chained_df = ranked_df.selectExpr(
        "*", "span - so_far AS chain", "IF(span % 2 = 1, 1, -1) AS way"
    )
    best_parity = expr(
        "IF(sum(way) = 0, IF(sum(way * lines) <= 0, 1, -1), sum(way)) AS better"
    )
    chains_df = chained_df.groupBy("file_path", "chain").agg(best_parity)
    return (
        lookup(chained_df, chains_df, ["file_path", "chain"], "inner")
        .filter("way = better")
        .select(*_SPAN_KEY)
    )


def _find_multiline_record_lines(
    lines_df: DataFrame, separator: str, field_count: int
) -> DataFrame:
    """Return the lines that belong to multiline records, with each record's starting line number in ``first``."""
    candidates_df = _find_candidate_spans(lines_df, separator)
    line_fields = _count_fields(
        separator, expr("line_no > first"), expr("line_no < last")
    )
    total_fields = expr(
        "IF(count(fields) = count(*), sum(fields - 1) + 1, NULL) AS fields"
    )
    counts_df = (
        candidates_df.withColumn("fields", line_fields)
        .groupBy(*_SPAN_KEY)
        .agg(expr("count(*) AS lines"), total_fields)
    )
    valid_spans_df = materialize(counts_df.filter(col("fields") == field_count))
    return materialize(
        lookup(
            candidates_df,
            _drop_overlapping_spans(valid_spans_df),
            _SPAN_KEY,
            "left_semi",
        )
    )


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    field_count: int,
    file_pattern: str | None = None,
) -> DataFrame:
    """Return ``file_path``, starting ``line_no``, ``is_header`` and raw ``record`` text for all records, valid or not.

    Blank lines are skipped, and the first record of each file is its header. Well-formed input is always read as
    written: if two stray quotes open and close the same field, everything between them becomes a single value.
    """
    lines_df, has_odd_quotes = _read_numbered_lines(spark, path, file_pattern)
    records_df = lines_df.drop("odd")
    if has_odd_quotes:
        fragments_df = _find_multiline_record_lines(lines_df, separator, field_count)
        record_text = expr(
            "array_join(sort_array(collect_list(struct(line_no, line))).line, '')"
        )
        multiline_df = fragments_df.groupBy("file_path", "first").agg(
            bool_or("is_header"), record_text
        )
        records_df = exclude_keys(records_df, fragments_df, _LINE_KEY).union(
            multiline_df
        )
    nonblank_df = records_df.filter(clean("line").isNotNull())
    return nonblank_df.select(
        *_LINE_KEY, "is_header", _strip_line_ending(col("line")).alias("record")
    )
