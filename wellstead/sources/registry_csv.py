"""Parallel reader that parses well registry CSV files as text and numbers records in source order.

Quoted fields may contain line breaks, so a task that starts mid-file cannot tell whether it is
inside quotes. Each split is therefore parsed speculatively for both initial quote states. The final
state of the previous split selects the correct parse, so the driver only needs to collect one
summary per split.
"""

import csv
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    when,
)

from wellstead.functions.text import normalize_missing
from wellstead.runtime import checkpoint
from wellstead.schema import REGISTRY_COLUMNS, REGISTRY_HEADERS
from wellstead.sources.inputs import require_columns

# Quoting only begins at the start of a field, and embedded quotes are escaped by doubling.
# Any other quote is a literal character.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'

_SPLIT_METADATA_FIELDS = {
    "file": pa.string(),
    "split": pa.int64(),
    "way": pa.int32(),
    "shift": pa.int64(),
    "records_before_file": pa.int64(),
    "positions": pa.list_(pa.int32()),
}


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine registry columns and ``source_order`` for every record under ``path``.

    Each file is parsed using its own header, and large files are split across tasks. Extra columns
    and blank lines are ignored. Values are preserved verbatim, except that missing values become
    null. ``source_order`` starts at 1 and continues across files in filename order.

    Raises ``ValueError``, naming the file, if a column is missing or a quote is never closed.
    """
    lines_df = checkpoint(_read_lines_with_quote_states(spark, path))
    split_metadata = list(_resolve_split_metadata(_collect_split_summaries(lines_df)))
    if not split_metadata:
        raise ValueError(f"{path} holds no registry file with a header.")
    metadata_df = spark.createDataFrame(
        pa.Table.from_pylist(split_metadata, pa.schema(_SPLIT_METADATA_FIELDS))
    )
    records_df = _merge_multiline_records(lines_df.join(metadata_df, ["file", "split"]))
    terminated_line = concat(regexp_replace("line", r"\r\z", ""), lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"))
    return records_df.withColumn("cells", fields).select(
        "source_order",
        *(
            normalize_missing(
                _unquote_field(get("cells", col("positions")[index]))
            ).alias(name)
            for index, name in enumerate(REGISTRY_COLUMNS)
        ),
    )


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with two candidate parse states, stored in ``ways``.

    The first assumes the split starts outside quotes and the second assumes it starts inside. Each
    holds whether the line starts and ends inside quotes, and its record number within the split.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        line.rlike(r"\S").alias("is_filled"),
        line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}\z").alias("opens"),
        line.rlike(
            rf'\A{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})?\z'
        ).alias("stays_open"),
        line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)').alias("closes_badly"),
    )
    split_window = Window.partitionBy("file", "split").orderBy("place")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Each line preserves, toggles or unconditionally sets the quote state. The state after a line
    # is therefore the last one set, with all subsequent toggles applied.
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    lines_df = lines_df.withColumn(
        "flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
    )
    last_set = last(when(opens == stays_open, opens != flipped), ignorenulls=True)
    lines_df = lines_df.withColumn("last_set", last_set.over(running_window))

    state_columns, candidates = {}, []
    for index, initial_state in enumerate((False, True)):
        ends_inside = coalesce("last_set", lit(initial_state)) != flipped
        state_columns[f"inside_{index}"] = lag(ends_inside, 1, initial_state).over(
            split_window
        )
        starts_inside = col(f"inside_{index}")
        candidates.append(
            struct(
                starts_inside.alias("starts_inside"),
                ends_inside.alias("ends_inside"),
                count_if(~starts_inside & col("is_filled"))
                .over(running_window)
                .alias("number"),
                bool_or(starts_inside & col("closes_badly"))
                .over(running_window)
                .alias("is_broken"),
            )
        )
    state_columns["is_last"] = lead("place").over(split_window).isNull()
    output_columns = ("file", "split", "place", "line", "is_filled", "is_last")
    return lines_df.withColumns(state_columns).select(
        *output_columns, array(*candidates).alias("ways")
    )


def _collect_split_summaries(lines_df: DataFrame) -> list[Row]:
    """Collect each split's final parse states and header line, if any, in file and offset order."""
    is_first = col("is_filled") & expr(
        "ways[0].number = 1 AND NOT ways[0].starts_inside"
    )
    header = when(is_first & col("line").contains(REGISTRY_HEADERS[0]), col("line"))
    summaries_df = (
        lines_df.filter(is_first | col("is_last"))
        .groupBy("file", "split")
        .agg(F.max(header).alias("header"), max_by("ways", "place").alias("ways"))
    )
    return sorted(
        summaries_df.collect(), key=lambda split: (unquote(split.file), split.split)
    )


def _resolve_split_metadata(summaries: list[Row]) -> Iterator[dict]:
    """Yield each split's initial quote state, record number offset and column positions."""
    record_count = 0
    for file, splits in groupby(summaries, lambda split: split.file):
        in_quotes = False
        positions = None
        records_before_file = record_count
        for split in splits:
            end_state = split.ways[in_quotes]
            if not positions and end_state.number:
                positions = _get_column_positions(split.header, unquote(file))
                record_count = record_count - 1
            if positions:
                values = (
                    file,
                    split.split,
                    int(in_quotes),
                    record_count,
                    records_before_file,
                    positions,
                )
                yield dict(zip(_SPLIT_METADATA_FIELDS, values))
            in_quotes = end_state.ends_inside
            record_count = record_count + end_state.number
            if end_state.is_broken:
                break
        if in_quotes or end_state.is_broken:
            raise ValueError(f"{unquote(file)} has a quote that is never closed.")


def _get_column_positions(header: str | None, file: str) -> list[int]:
    names = [
        name.strip() for name in next(csv.reader([(header or "").lstrip("\ufeff")]))
    ]
    require_columns(names, REGISTRY_HEADERS if header else REGISTRY_HEADERS[:1], file)
    return [names.index(name) for name in REGISTRY_HEADERS]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble each record into a single ``line`` value. Only multiline records are shuffled."""
    state = col("ways")[col("way")]
    lines_df = lines_df.withColumn("source_order", state.number + col("shift"))
    lines_df = lines_df.filter("source_order > records_before_file")
    is_multiline = state.starts_inside | state.ends_inside
    single_line_df = lines_df.filter(~is_multiline & col("is_filled")).select(
        "source_order", "positions", "line"
    )
    fragments = sort_array(collect_list(struct("split", "place", "line")))
    multiline_groups = lines_df.filter(is_multiline).groupBy(
        "source_order", "positions"
    )
    return single_line_df.union(multiline_groups.agg(array_join(fragments.line, "\n")))


def _unquote_field(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}"\z'),
        unescaped,
    ).otherwise(field)
