"""Exact substring deduplication: remove substrings that also occur in an earlier document.

A corpus-wide suffix array would not fit on one machine, and is unnecessary because suffixes that
start with the same window have the same anchor. Texts are split into passages by anchor, and
passages whose anchor occurs only once are not shuffled. Each remaining anchor's passages get their
own suffix array, in which equal windows are adjacent. Hashes only determine partitioning; windows
are compared byte for byte.

More anchors repeat as a corpus grows, and passages overlap, so materialized passages can be several
times the size of the text. Only their positions are stored. Their bytes are extracted and shuffled
in multiple passes (waves), each using disk space equal to a fixed fraction of the text size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    balanced_slices,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    runs,
)
from tallyhouse.llm.census import BLOCK_BYTES, FrequencyLookup, map_with_frequencies
from tallyhouse.llm.corpus import (
    nest_row,
    digest,
    distinct_texts,
    unnest_row,
    text_or_empty,
)
from tallyhouse.llm.passages import (
    MIN_WINDOW_BYTES,
    Passages,
    extract_anchored_passages,
    rekey_by_content,
    explode_windows,
    dictionary_encode_passages,
)
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.llm.suffix_array import build_suffix_arrays
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Workspace, materialize

# Anchors with more distinct passages than this are compared window by window.
FREQUENT_ANCHOR_THRESHOLD = 512
# An anchor with more passages than this is a hot key, too large for one task. Its passages are
# deduplicated first, then the remaining windows are partitioned by their full content.
HOT_ANCHOR_THRESHOLD = 50_000

_PASSAGES_PER_BUCKET = 100_000
_SORT_BATCH_SIZE = 1 << 19
_SENTINEL_ID = np.iinfo(np.int64).max

# Each wave shuffles this fraction of the text bytes or this many blocks, whichever is larger.
_WAVE_FRACTION = 0.5
_MIN_BLOCKS_PER_WAVE = 16
# Approximate shuffle overhead per passage, excluding its content.
_ROW_BYTES = 24
# The low bits of a hash are not stored. Keys that differ only in those bits share a suffix array.
_DROPPED_BITS = 24

_MARKS_SCHEMA = (
    "keys array<long>, places array<int>, windows array<int>, load long,"
    " copies array<struct<start: int, end: int>>"
)
_MATCHES_SCHEMA = (
    "chunk long, start long, end long, text binary, first_id long, starts array<int>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = FREQUENT_ANCHOR_THRESHOLD,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Adds `removed_spans`, the maximal duplicate spans as `start` and `end` byte offsets in the UTF-8
    text, and `kept_bytes`, the remaining text. A span boundary can fall inside a multibyte
    character. Windows are matched against the original input and never cross documents.

    Duplicates within a document or among rows with the same id are retained, as are texts shorter
    than the window. A null text is treated as empty, and a null id sorts last.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"the window must have at least {MIN_WINDOW_BYTES} bytes")
    prepare_session(docs.sparkSession)
    with Workspace(compression="zstd") as workspace:
        chunks_df = workspace.keep(
            _split_into_chunks(distinct_texts(docs), window, block_bytes // 4)
        )
        total_bytes = chunks_df.agg(zeroifnull(F.sum("n_bytes"))).head()[0]
        wave_bytes = max(
            int(total_bytes * _WAVE_FRACTION), block_bytes * _MIN_BLOCKS_PER_WAVE
        )
        find_spans = partial(
            _find_duplicate_spans,
            window=window,
            crowded=crowded_anchor,
            wave_bytes=wave_bytes,
        )
        num_waves = total_bytes // wave_bytes + 1
        marked = _mark_shared_passages(
            chunks_df, window, hot_anchor, workspace, block_bytes, num_waves
        )
        chunk_offsets_df = workspace.advance(chunks_df, chunks_df.drop("text"))
        matches_df = workspace.advance(marked, *find_spans(marked))
        spans_df = matches_df.where("text IS NULL").select("chunk", "start", "end")
        hot_df = matches_df.where("text IS NOT NULL").drop("start", "end")
        if not hot_df.isEmpty():
            spans_df = spans_df.union(
                _find_hot_spans(hot_df, window, find_spans, workspace)
            )
        merged_spans_df = materialize(_merge_spans_by_text(spans_df, chunk_offsets_df))

    rows_df = nest_row(
        docs,
        doc_id=coalesce(col("doc_id").cast("long"), lit(_SENTINEL_ID)),
        digest=digest(text_or_empty()),
        n_bytes=octet_length(text_or_empty()).cast("long"),
    )
    is_duplicate_doc = (col("doc_id") > col("first_id")) & (col("n_bytes") >= window)
    full_span = array(_span(lit(0).cast("long"), col("n_bytes")))
    removed_spans = when(is_duplicate_doc, full_span).otherwise(col("spans"))
    text = coalesce(col("row.text").cast("binary"), lit(b""))
    kept_bytes = arrow_udf(_remove_spans, "binary")(
        text, removed_spans["start"], removed_spans["end"]
    )
    matches_df = lookup_join(rows_df, merged_spans_df, ["digest"], "inner")
    return unnest_row(
        matches_df, {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _split_into_chunks(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window is in exactly one chunk."""
    offsets = sequence(lit(0), greatest(col("n_bytes") - window, lit(0)), lit(stride))
    content = substring("text", col("offset") + 1, lit(stride + window - 1))
    return texts.withColumn("offset", explode(offsets)).select(
        monotonically_increasing_id().alias("serial"),
        coalesce("first_id", lit(_SENTINEL_ID)).alias("first_id"),
        "digest",
        "offset",
        length(content).alias("n_bytes"),
        content.alias("text"),
    )


def _mark_shared_passages(
    chunks_df: DataFrame,
    window: int,
    hot_anchor: int,
    workspace: Workspace,
    block_bytes: int,
    num_waves: int,
) -> DataFrame:
    """Annotate chunks with the passages whose anchor repeats. Hot keys are negative."""

    def extract_anchor_keys(block: pa.Table) -> np.ndarray:
        return extract_anchored_passages(*flatten_bytes(block["text"]), window).key

    def mark_block(block: pa.Table, lookup_frequency: FrequencyLookup) -> pa.Table:
        data, offsets = flatten_bytes(block["text"])
        passages = extract_anchored_passages(data, offsets, window)
        counts = lookup_frequency(passages.key)
        passages = passages.where(counts > 1)
        is_hot = counts[counts > 1] > hot_anchor
        keys = _truncate_keys(passages)
        keys[is_hot] = ~_truncate_keys(
            rekey_by_content(data, passages.where(is_hot), window)
        )
        return _add_passage_marks(
            block.drop_columns("block"), passages._replace(key=keys), window
        )

    texts = chunks_df.select("serial", "first_id", "n_bytes", "text")
    schema = f"{texts.schema.toDDL()}, {_MARKS_SCHEMA}"
    return map_with_frequencies(
        texts,
        extract_anchor_keys,
        mark_block,
        schema,
        workspace,
        block_bytes,
        num_waves,
    )


def _find_hot_spans(
    hot_df: DataFrame,
    window: int,
    find_spans: Callable[[DataFrame], list[DataFrame]],
    workspace: Workspace,
) -> DataFrame:
    """Find duplicate spans in the first occurrences of hot passages, window by window."""

    def mark_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _extract_all_windows(*flatten_bytes(batch["text"]), window)
            windows = windows._replace(key=_truncate_keys(windows))
            yield from _add_passage_marks(pa.table(batch), windows, window).to_batches()

    texts = hot_df.withColumn("serial", monotonically_increasing_id())
    marked = workspace.keep(
        texts.mapInArrow(mark_windows, f"{texts.schema.toDDL()}, {_MARKS_SCHEMA}")
    )
    matches_df = workspace.keep(*find_spans(marked))
    occurrences_df = workspace.advance(
        marked, marked.select("serial", "chunk", "starts")
    )
    return (
        matches_df.select(col("chunk").alias("serial"), "start", "end")
        .join(occurrences_df.hint("merge"), "serial")
        .withColumn("use", explode("starts"))
        .selectExpr("chunk", "use + start AS start", "use + end AS end")
    )


def _extract_all_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Passages:
    full_texts = Passages(
        offsets[:-1], np.diff(offsets) - window + 1, np.zeros(len(offsets) - 1)
    )
    return explode_windows(data, full_texts, window)


def _truncate_keys(passages: Passages) -> np.ndarray:
    return (passages.key >> _DROPPED_BITS).view(np.int64)


def _add_passage_marks(texts: pa.Table, passages: Passages, window: int) -> pa.Table:
    """Add each passage's first occurrences, their shuffle size (`load`) and the later `copies`.

    This map-side deduplication means that even a passage found in a third of all documents is
    shuffled only once per block.
    """
    data, offsets = flatten_bytes(texts["text"])
    encoded = dictionary_encode_passages(data, passages, window)
    codes = encoded.indices.to_numpy()
    row_idx = np.searchsorted(offsets, passages.start, side="right") - 1
    doc_ids = texts["first_id"].to_numpy()[row_idx]
    is_duplicate = (
        doc_ids > _min_doc_id_by_code(codes, doc_ids, len(encoded.dictionary))[codes]
    )
    passages = passages._replace(
        start=(passages.start - offsets[row_idx]).astype(np.int32)
    )
    originals = passages.where(~is_duplicate)
    duplicates = passages.where(is_duplicate)

    # Merge consecutive duplicate passages into a single span.
    run_starts, _ = runs(
        row_idx[is_duplicate],
        duplicates.start - lengths_to_offsets(duplicates.windows)[:-1],
    )
    start = duplicates.start[run_starts]
    end = start + np.add.reduceat(duplicates.windows, run_starts) + window - 1
    duplicate_spans = pa.StructArray.from_arrays(
        [start, end.astype(np.int32)], ["start", "end"]
    )

    row_bounds = np.arange(len(offsets))
    list_offsets = np.searchsorted(row_idx[~is_duplicate], row_bounds)
    mark_columns = {
        "keys": to_list_array(originals.key, list_offsets),
        "places": to_list_array(originals.start, list_offsets),
        "windows": to_list_array(originals.windows.astype(np.int32), list_offsets),
        "load": np.diff(
            lengths_to_offsets(originals.windows + window - 1 + _ROW_BYTES)[
                list_offsets
            ]
        ),
        "copies": to_list_array(
            duplicate_spans,
            np.searchsorted(row_idx[is_duplicate][run_starts], row_bounds),
        ),
    }
    return pa.table(dict(zip(texts.column_names, texts.columns)) | mark_columns)


def _explode_marked_passages(
    marked: pa.RecordBatch, window: int, wave: int, num_waves: int
) -> pa.RecordBatch:
    """Return one row per text and distinct marked passage in a wave, with all its `starts`."""
    data, offsets = flatten_bytes(marked["text"])
    keys, list_offsets = flatten_lists(marked["keys"])
    (wave_idx,) = (keys % num_waves == wave).nonzero()
    row_idx = offsets_to_row_indices(list_offsets)[wave_idx]
    keys = keys[wave_idx]
    start, window_counts = (
        flatten_lists(marked[name])[0][wave_idx] for name in ("places", "windows")
    )
    encoded = dictionary_encode_passages(
        data, Passages(offsets[row_idx] + start, window_counts, keys), window
    )
    codes = encoded.indices.to_numpy()

    order = codes.argsort(kind="stable")
    first_idx, occurrence_counts = runs(codes[order], row_idx[order])
    first_idx = order[first_idx]
    return pa.record_batch(
        {
            "key": keys[first_idx],
            "passage": encoded.dictionary.take(codes[first_idx]).cast(pa.binary()),
            "first_id": marked["first_id"].take(row_idx[first_idx]),
            "chunk": marked["serial"].take(row_idx[first_idx]),
            "starts": to_list_array(
                start[order], lengths_to_offsets(occurrence_counts)
            ),
        }
    )


def _min_doc_id_by_code(
    codes: np.ndarray, doc_ids: np.ndarray, num_codes: int
) -> np.ndarray:
    min_ids = np.full(num_codes, _SENTINEL_ID)
    np.minimum.at(min_ids, codes, doc_ids)
    return min_ids


def _find_duplicate_spans(
    marked: DataFrame, window: int, crowded: int, wave_bytes: int
) -> list[DataFrame]:
    """Return one DataFrame per wave of spans covering windows that occur in earlier documents.

    Spans may overlap. Rows with a non-null `text` are not spans: they are the first occurrences
    of hot passages, which still need to be compared.
    """
    shuffle_bytes, num_passages = marked.agg(
        F.sum("load"), F.sum(size("windows"))
    ).head()
    num_waves = (shuffle_bytes or 0) // wave_bytes + 1
    num_buckets = (
        (num_passages or 0) // num_waves // _PASSAGES_PER_BUCKET + 1
    ) * num_waves

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _find_bucket_matches(bucket, window, crowded)

    def match_wave(wave: int) -> DataFrame:
        occurrences_df = marked.drop("load", "copies").mapInArrow(
            lambda batches: (
                _explode_marked_passages(batch, window, wave, num_waves)
                for batch in batches
            ),
            "key long, passage binary, first_id long, chunk long, starts array<int>",
        )
        grouped = occurrences_df.withColumn(
            "bucket", pmod("key", lit(num_buckets))
        ).groupBy("bucket")
        return grouped.applyInArrow(match_bucket, _MATCHES_SCHEMA)

    first_wave_df, *later_wave_dfs = map(match_wave, range(num_waves))
    local_duplicates_df = marked.select(col("serial").alias("chunk"), inline("copies"))
    return [
        first_wave_df.unionByName(local_duplicates_df, allowMissingColumns=True),
        *later_wave_dfs,
    ]


def _find_bucket_matches(bucket: pa.Table, window: int, crowded: int) -> pa.Table:
    encoded = bucket["passage"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = bucket["first_id"].to_numpy()
    distinct_passages = encoded.dictionary
    keys = np.empty(len(distinct_passages), np.int64)
    keys[codes] = bucket["key"].to_numpy()
    passage_min_ids = _min_doc_id_by_code(codes, doc_ids, len(distinct_passages))

    window_counts = pc.binary_length(distinct_passages).to_numpy() - (window - 1)
    window_offsets = lengths_to_offsets(window_counts)
    window_min_ids = passage_min_ids.repeat(window_counts)
    for batch in _batch_by_anchor(
        keys, window_counts + window - 1, crowded + 1, len(keys)
    ):
        min_ids = _min_doc_ids_by_window(
            distinct_passages.take(batch), passage_min_ids[batch], window
        )
        window_min_ids[concat_ranges(window_offsets[batch], window_counts[batch])] = (
            min_ids
        )
    # Keys with a single passage need no sorting.
    for batch in _batch_by_anchor(keys, window_counts + window - 1, 2, crowded):
        min_ids = _min_doc_ids_by_suffix_array(
            distinct_passages.take(batch), keys[batch], passage_min_ids[batch], window
        )
        window_min_ids[concat_ranges(window_offsets[batch], window_counts[batch])] = (
            min_ids
        )

    row_offsets = lengths_to_offsets(window_counts[codes])
    row_idx = offsets_to_row_indices(row_offsets)
    is_duplicate = (
        window_min_ids[concat_ranges(window_offsets[codes], window_counts[codes])]
        < doc_ids[row_idx]
    )
    run_starts, run_lengths = runs(row_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    row_idx = row_idx[run_starts]

    starts, list_offsets = flatten_lists(bucket["starts"])
    occurrences = np.diff(list_offsets)[row_idx]
    start = starts[concat_ranges(list_offsets[row_idx], occurrences)] + (
        run_starts - row_offsets[row_idx]
    ).repeat(occurrences)
    end = start + run_lengths.repeat(occurrences) + window - 1
    spans = pa.table(
        {
            "chunk": bucket["chunk"].take(row_idx.repeat(occurrences)),
            "start": start,
            "end": end,
        }
    )

    hot_rows = bucket.filter((keys[codes] < 0) & (doc_ids == passage_min_ids[codes]))
    hot_rows = hot_rows.select(
        ["chunk", "passage", "first_id", "starts"]
    ).rename_columns({"passage": "text"})
    return pa.concat_tables([spans, hot_rows], promote_options="default")


def _batch_by_anchor(
    keys: np.ndarray, lengths: np.ndarray, min_passages: int, max_passages: int
) -> Iterator[np.ndarray]:
    """Yield batches of passage indices for anchors with `min_passages` to `max_passages` passages.

    An anchor is never split across batches. Anchors of similar size are batched together because
    they take a similar number of steps.
    """
    order = keys.argsort()
    starts, counts = runs(keys[order])
    sizes = np.add.reduceat(lengths[order], starts)
    by_size = sizes.argsort()
    by_size = by_size[
        (counts[by_size] >= min_passages) & (counts[by_size] <= max_passages)
    ]
    for batch_slice in balanced_slices(sizes[by_size], _SORT_BATCH_SIZE):
        yield order[
            concat_ranges(starts[by_size[batch_slice]], counts[by_size[batch_slice]])
        ]


def _min_doc_ids_by_suffix_array(
    passages: pa.Array, keys: np.ndarray, passage_min_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's minimum document id, using suffix arrays to group equal windows."""
    data, offsets = flatten_bytes(passages)
    window_counts = np.diff(offsets) - (window - 1)
    window_idx = np.full(len(data), -1)
    window_idx[concat_ranges(offsets[:-1], window_counts)] = np.arange(
        window_counts.sum()
    )

    suffixes = build_suffix_arrays(data, offsets[np.append(runs(keys)[0], len(keys))])
    suffixes = suffixes[window_idx[suffixes] >= 0]
    prefixes = sliding_window_view(data, window)[suffixes].view(f"S{window}").ravel()
    run_starts, run_lengths = runs(prefixes)

    min_ids = passage_min_ids.repeat(window_counts)
    min_ids[window_idx[suffixes]] = np.minimum.reduceat(
        min_ids[window_idx[suffixes]], run_starts
    ).repeat(run_lengths)
    return min_ids


def _min_doc_ids_by_window(
    passages: pa.Array, passage_min_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's minimum document id, using dictionary encoding to group equal windows.

    Used for frequent anchors, whose suffix arrays would take too many steps to build.
    """
    data, offsets = flatten_bytes(passages)
    encoded = dictionary_encode_passages(
        data, _extract_all_windows(data, offsets, window), window
    )
    codes = encoded.indices.to_numpy()
    doc_ids = passage_min_ids.repeat(np.diff(offsets) - window + 1)
    return _min_doc_id_by_code(codes, doc_ids, len(encoded.dictionary))[codes]


def _merge_spans_by_text(spans_df: DataFrame, chunk_offsets_df: DataFrame) -> DataFrame:
    """Return each distinct text's `digest`, `first_id` and sorted, merged `spans`."""
    text_spans_df = chunk_offsets_df.join(
        spans_df, col("serial") == col("chunk"), "left"
    ).select(
        "digest",
        "first_id",
        (col("offset") + col("start")).alias("start"),
        (col("offset") + col("end")).alias("end"),
    )
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = text_spans_df.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged_df = runs_df.groupBy("digest", "first_id", "run").agg(
        when(count("start") > 0, _span(F.min("start"), F.max("end"))).alias("span")
    )
    sorted_spans = sort_array(collect_list("span"))
    return merged_df.groupBy("digest", "first_id").agg(sorted_spans.alias("spans"))


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(
        text: bytes, span_starts: list[int], span_ends: list[int]
    ) -> bytes:
        return b"".join(
            text[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
        )

    columns = (column.to_pylist() for column in (texts, starts, ends))
    return pa.array(list(map(remove_from_text, *columns)), pa.binary())
