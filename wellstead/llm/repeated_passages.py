"""Exact substring deduplication: find and remove repeated passages using suffix arrays.

A suffix array of the whole corpus is too large for one task, so windows are partitioned into shards
that co-locate equal windows (see ``window_keys``), and each shard gets its own suffix array.
Windows whose key occurs once cannot repeat and are skipped. A key is assigned to the shard of the
lowest-hashed text block that contains it, so a shared passage is shuffled as one excerpt rather
than as overlapping windows.

Hot keys are salted across several shards. Each of those forwards one copy of each distinct window
to another pass, which has finer-grained keys and far fewer occurrences.

Word windows and byte windows use the same pipeline (see ``windows``).
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wellstead.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_text_batches,
)
from wellstead.llm.corpus import (
    MaterializedTable,
    pack_row_struct,
    row_key,
    select_texts,
)
from wellstead.llm.suffix_array import compute_prefix_classes, build_suffix_arrays
from wellstead.llm.window_keys import BLOCK_BYTES, WindowRuns
from wellstead.llm.windows import ByteWindows, Windows, WordWindows
from wellstead.operators.joins import lookup_join
from wellstead.runtime import CheckpointFn, checkpoint_with_metrics, scratch_tables

MIN_PASSAGE_BYTES = 400
MIN_PASSAGE_WORDS = 51

# A task sorts about this many bytes at a time, using 100 times as much working memory.
_SORT_BATCH_BYTES = 1 << 19
_MAX_BUFFERED_BYTES = 16 << 20
_STRIDE_DIVISOR = 12


def cut_repeated_passages(
    docs: DataFrame,
    length: int = MIN_PASSAGE_BYTES,
    shard_copies: int = 256,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8
    offsets (``start``, exclusive ``stop``) and the ``kept`` bytes. All occurrences are removed,
    including the first, within or across documents, and they may overlap. Null text is treated as
    empty, duplicate rows count as repeats of each other, and null ids are treated like any other.
    ``shard_copies`` sets the occurrences of a passage per shard; it does not affect the result.

    With ``report_words``, ``word_spans`` also locates every repeated sequence of that many whole
    words, regardless of byte length. This changes neither ``spans`` nor ``kept``.
    """
    texts = select_texts(docs)
    annotated = texts.select("*", row_key())
    report_columns = []
    if report_words is not None:
        word_spans = _compute_spans(texts, [WordWindows(report_words)], shard_copies)
        annotated = word_spans.onto(annotated, "left").withColumnRenamed(
            "spans", "word_spans"
        )
        report_columns = [coalesce("word_spans", array()).alias("word_spans")]
    annotated = find_repeated_spans(texts, length, shard_copies).onto(annotated, "left")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return annotated.select(
        "doc_id",
        octet_length(text_bytes).cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_remove_spans(text_bytes, lambda piece: piece), text_bytes).alias(
            "kept"
        ),
        *report_columns,
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = MIN_PASSAGE_BYTES,
    shard_copies: int = 256,
    words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans found by ``cut_repeated_passages`` removed from ``text``.

    With ``words``, every repeated sequence of that many whole words is also removed, regardless of
    its byte length or the whitespace between its words.

    A character partly covered by a span is removed entirely. A document left with only whitespace
    is dropped; one with nothing to remove is returned unchanged, even if null or empty.
    """
    spans = find_repeated_spans(select_texts(docs), length, shard_copies, words)
    annotated = spans.onto(pack_row_struct(docs, row_key()), "left")
    cleaned_text = _remove_spans(
        col("row.text").cast("binary"), _drop_partial_characters
    ).cast("string")
    cleaned = annotated.select("row", cleaned_text.alias("rest"))
    remaining = cleaned.filter(isnull("rest") | col("rest").rlike(r"\S"))
    row = col("row").withField("text", coalesce("rest", "row.text"))
    return remaining.select(row.alias("row")).select("row.*")


def find_repeated_spans(
    texts: DataFrame, length: int, shard_copies: int, words: int | None = None
) -> MaterializedTable:
    """Return the ``spans`` to remove for each ``row_key`` that has any."""
    window_specs = (
        [ByteWindows(length)]
        if words is None
        else [ByteWindows(length), WordWindows(words)]
    )
    return _compute_spans(texts, window_specs, shard_copies)


def _compute_spans(
    texts: DataFrame, window_specs: list[Windows], shard_copies: int
) -> MaterializedTable:
    if min(windows.length for windows in window_specs) < 1 or shard_copies < 4:
        raise ValueError(
            "length and words must be at least 1 and shard_copies at least 4."
        )
    with scratch_tables(texts.sparkSession) as checkpoint:
        passes = (
            _run_search_passes(texts, windows, shard_copies, checkpoint)
            for windows in window_specs
        )
        spans = _merge_spans(reduce(DataFrame.union, chain.from_iterable(passes)))
        return MaterializedTable.store(spans, 32 * F.size("spans"))


def _run_search_passes(
    texts: DataFrame, windows: Windows, shard_copies: int, checkpoint: CheckpointFn
) -> Iterator[DataFrame]:
    """Yield the spans of repeated windows found in each pass."""
    excerpts = texts.filter(octet_length("text") >= windows.length).select(
        row_key(), lit(0).cast("bigint").alias("offset"), col("text").cast("binary")
    )
    stride = max(1, windows.length // 3)
    pending = True
    while pending:
        routes = _route_to_shards(excerpts, windows, stride, shard_copies, checkpoint)
        matches = (
            routes.onto(excerpts, "inner", ["row_key", "offset"])
            .mapInArrow(partial(_extract_excerpts, windows), _EXCERPT_DDL)
            .repartition("shard")
            .sortWithinPartitions("is_salted", "shard")
            .mapInArrow(partial(_search_shards, windows), _MATCH_DDL)
        )
        matches, pending = checkpoint_with_metrics(
            matches, count("text"), save=checkpoint
        )
        yield matches.filter(isnull("text"))
        excerpts = matches.filter(isnotnull("text")).drop("stop")
        stride = max(1, stride // _STRIDE_DIVISOR)


_RUN_DDL = "row_key binary, offset bigint, start bigint, stop bigint, key bigint, weight bigint"
_EXCERPT_DDL = (
    "shard bigint, is_salted boolean, row_key binary, offset bigint, text binary"
)
# A row with null text is a repeated span; any other row is an excerpt for the next pass.
_MATCH_DDL = "row_key binary, offset bigint, stop bigint, text binary"


def _route_to_shards(
    excerpts: DataFrame,
    windows: Windows,
    stride: int,
    shard_copies: int,
    checkpoint: CheckpointFn,
) -> MaterializedTable:
    """Assign each excerpt's ranges of potentially repeated windows to shards."""
    runs = checkpoint(
        excerpts.mapInArrow(partial(_compute_window_keys, windows, stride), _RUN_DDL)
    )
    block_hash = xxhash64("row_key", floor(col("start") / BLOCK_BYTES))
    # Round up to a power of two so that the keys of one passage can map to the same shards.
    n_salts = F.pow(2, ceil(log2(greatest(count("*") / shard_copies, lit(1)))))
    key_stats = runs.groupBy("key").agg(
        F.sum("weight").alias("occurrences"),
        F.min(block_hash).alias("owner"),
        n_salts.cast("bigint").alias("salts"),
    )
    candidates = lookup_join(
        runs, key_stats.filter("occurrences > 1").drop("occurrences"), "key", "inner"
    )
    starts = collect_set("start")
    stops = collect_set("stop")
    ranges = candidates.groupBy(
        "row_key",
        "offset",
        xxhash64("owner", "salts", pmod(block_hash, "salts")).alias("shard"),
        (col("salts") > 1).alias("is_salted"),
    ).agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )
    routes = ranges.groupBy("row_key", "offset").agg(
        collect_list(struct("shard", "is_salted", "starts", "stops")).alias("routes")
    )
    return MaterializedTable.store(
        routes, 96 * F.size(flatten("routes.starts")), checkpoint
    )


def _compute_window_keys(
    windows: Windows, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        runs_by_row = list(
            windows.runs(batch["text"], batch["offset"].to_pylist(), stride)
        )
        if not runs_by_row:
            continue
        row_indices, runs = zip(*runs_by_row)
        row_indices = np.repeat(row_indices, [len(row_runs.key) for row_runs in runs])
        origin = {name: batch[name].take(row_indices) for name in ("row_key", "offset")}
        yield pa.record_batch(
            origin | dict(zip(WindowRuns._fields, map(np.concatenate, zip(*runs))))
        )


def _extract_excerpts(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        excerpts = [
            {
                "shard": route["shard"],
                "is_salted": route["is_salted"],
                "row_key": row["row_key"],
                "offset": start,
                "text": windows.excerpt(
                    row["text"], start - row["offset"], stop - row["offset"]
                ),
            }
            for row in batch.to_pylist()
            for route in row["routes"]
            for start, stop in zip(route["starts"], route["stops"])
        ]
        yield pa.RecordBatch.from_pylist(excerpts)


class _Shard(NamedTuple):
    """A shard's distinct excerpts, each with occurrence counts by source row key and offset."""

    origins: dict[bytes, Counter]
    is_salted: bool

    def size(self) -> int:
        return sum(map(len, self.origins))


def _search_shards(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search shards for repeated windows.

    Shards are batched by size because sorting a batch takes as many steps as its largest shard.
    """
    for buffered in _batch_shards(_group_into_shards(batches), _MAX_BUFFERED_BYTES):
        for shard_batch in _batch_shards(
            sorted(buffered, key=_Shard.size, reverse=True), _SORT_BATCH_BYTES
        ):
            yield _find_repeated_windows(shard_batch, windows)


def _group_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_text_batches(batches)
    )
    for (_, is_salted), excerpts in groupby(
        rows, lambda row: (row["shard"], row["is_salted"])
    ):
        origins = defaultdict(Counter)
        for row in excerpts:
            origins[row["text"]][row["row_key"], row["offset"]] += 1
        yield _Shard(origins, is_salted)


def _batch_shards(
    shards: Iterable[_Shard], target_bytes: int
) -> Iterator[list[_Shard]]:
    batch, size = [], 0
    for shard in shards:
        batch.append(shard)
        size += shard.size()
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _find_repeated_windows(shards: list[_Shard], windows: Windows) -> pa.RecordBatch:
    """Find the repeated windows in a batch of shards using their suffix arrays."""
    texts, origins = zip(
        *(entry for shard in shards for entry in shard.origins.items())
    )
    encoded, width, unit_starts, unit_stops = windows.spell(texts)
    n_excerpts = np.array([len(shard.origins) for shard in shards])
    suffixes = build_suffix_arrays(
        [b"".join(encoded[a:b]) for a, b in pairwise(lengths_to_offsets(n_excerpts))]
    )
    sizes = np.array([len(text) // width for text in encoded])
    shard_ids = np.arange(len(shards)).repeat(n_excerpts)

    # Only consider suffixes that start on a unit boundary and have a full window in their excerpt.
    n_windows = sizes - windows.length + 1
    excerpt_ids = np.arange(len(texts)).repeat(n_windows)
    positions = width * concat_ranges(lengths_to_offsets(sizes)[:-1], n_windows) + (
        shard_ids + 1
    ).repeat(n_windows)
    classes = compute_prefix_classes(suffixes, width * windows.length)[positions]
    n_copies = np.array([counter.total() for counter in origins]).repeat(n_windows)
    is_repeated = np.bincount(classes, n_copies)[classes] > 1
    first_positions = np.full(classes.max() + 1, len(suffixes.data))
    np.minimum.at(first_positions, classes, positions)
    is_salted = np.array([shard.is_salted for shard in shards])[shard_ids].repeat(
        n_windows
    )

    def merge_windows(mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return the excerpt index and byte range of each run of consecutive selected windows."""
        pos = positions[mask]
        run_starts = np.flatnonzero(
            run_start_mask(pos - width * np.arange(len(pos)), excerpt_ids[mask])
        )
        excerpt = excerpt_ids[mask][run_starts]
        first = (pos[run_starts] - shard_ids[excerpt] - 1) // width
        last = first + np.diff(run_starts, append=len(pos)) + windows.length - 2
        return zip(
            excerpt.tolist(), unit_starts[first].tolist(), unit_stops[last].tolist()
        )

    rows = [
        (key, offset + start, offset + stop, None)
        for excerpt, start, stop in merge_windows(is_repeated)
        for key, offset in origins[excerpt]
    ]
    for excerpt, start, stop in merge_windows(
        is_salted & (first_positions[classes] == positions)
    ):
        key, offset = min(origins[excerpt])
        rows.append((key, offset + start, offset + stop, texts[excerpt][start:stop]))
    fields = {
        "row_key": pa.binary(),
        "offset": pa.int64(),
        "stop": pa.int64(),
        "text": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans."""
    endpoints = matches.groupBy("row_key").agg(
        sort_array(collect_list("offset")).alias("starts"),
        sort_array(collect_list("stop")).alias("stops"),
    )

    def is_boundary(has_gap: Column) -> Column:
        return coalesce(has_gap, lit(True))

    start = F.filter("starts", lambda pos, i: is_boundary(pos > get("stops", i - 1)))
    stop = F.filter("stops", lambda pos, i: is_boundary(pos < get("starts", i + 1)))
    merged = endpoints.select("row_key", start.alias("start"), stop.alias("stop"))
    return merged.select("row_key", arrays_zip("start", "stop").alias("spans"))


def _drop_partial_characters(piece: bytes) -> bytes:
    return piece.decode(errors="ignore").encode()


def _remove_spans(data: Column, clean: Callable[[bytes], bytes]) -> Column:
    """Remove ``spans`` from ``data`` and ``clean`` each remaining piece; null if there are no spans."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(pos for span in spans for pos in (span["start"], span["stop"])),
            len(text),
        ]
        return b"".join(
            clean(text[start:stop]) for start, stop in zip(bounds[::2], bounds[1::2])
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            (
                row_spans and strip_spans(text.as_py(), row_spans)
                for text, row_spans in pairs
            ),
            pa.binary(),
        )

    # Mark the UDF nondeterministic so that a filter on the result does not make Spark run it twice.
    return strip_spans_udf.asNondeterministic()(when(isnotnull("spans"), data), "spans")
