"""Exact substring deduplication using partitioned suffix arrays that each fit in a single task.

A corpus-wide suffix array would be many times the size of the corpus. Instead, each window of
`min_bytes` is bucketed by its anchor, which co-locates identical windows (see `suffix_array`):

1. Count anchors by hash. Most are unique, so the text around them is never shuffled.
2. Extract the segments around the remaining anchors and deduplicate them map-side, so a passage shared
   by a third of the corpus shuffles only one row per task.
3. Split buckets with too many distinct segments using longer anchors, and finally whole windows.
4. Scan each bucket's LCP-interval tree for maximal repeats and join them back to all occurrences.

Matches are based on exact byte comparison and never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    when,
    xxhash64,
)

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    iter_text_batches,
    text_bytes,
)
from quarterbook.llm.suffix_array import (
    Segments,
    split_into_segments,
    build_enhanced_suffix_array,
    find_maximal_repeats,
)
from quarterbook.llm.tokens import mix64
from quarterbook.operators.joins import (
    Lookup,
    join_null_safe,
    join_lookup,
    build_sized_lookup,
    union_all,
)
from quarterbook.sources.workspace import ScratchFolder, materialise

_SEGMENT_KEY = ("anchor", "digest")
_REPEAT_KEY = ("anchor", "piece")
_POSITION_EXPR = "struct(doc_id, text_hash, start)"
_SEGMENTS_SCHEMA = "doc_id long, text_hash long, start long, anchor long, text binary"
_SUFFIX_BATCH_SIZE = 50_000
_SEGMENT_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    `min_bytes` is the minimum repeat length. The other settings affect partitioning, not what is removed.
    Shorter anchors produce fewer segments but more chance matches. `bucket_segments` caps the number of
    distinct segments per suffix array, which bounds task memory.
    """

    min_bytes: int = 100
    anchor_share: float = 0.32
    bucket_segments: int = 5_000

    def anchor_lengths(self) -> list[int]:
        return [
            max(1, round(self.min_bytes * fraction))
            for fraction in (self.anchor_share, 0.8, 1)
        ]


def remove_repeated_substrings(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs earlier, ordered by doc_id and then position.

    Returns one row per input row with doc_id, n_bytes, `removed` (the merged (start, end) byte ranges)
    and `kept` (the remaining bytes). A range may split a multi-byte character. Substrings are matched
    against the original input and may overlap their earlier occurrences.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same
    result. Null ids sort first, and different texts sharing an id are ordered by hash. Other columns are
    ignored, and empty input returns no rows.
    """
    with _find_repeat_occurrences(docs, search, for_removal=True) as occurrences:
        duplicates_by_doc = occurrences.filter("NOT is_first").groupBy(*DOCUMENT_KEY)
        spans = duplicates_by_doc.agg(
            collect_list(expr("shiftleft(start, 32) + start + length")).alias("spans")
        )
        merge_spans_udf = arrow_udf(
            _merge_spans, "array<struct<start: long, end: long>>"
        )
        merged_spans = materialise(
            spans.select(*DOCUMENT_KEY, merge_spans_udf("spans").alias("removed"))
        )
    texts = join_null_safe(
        docs.select(*document_key_columns(), text_bytes().alias("text")),
        merged_spans,
        DOCUMENT_KEY,
        "left",
    )
    text_with_repeats = when(col("removed").isNotNull(), col("text"))
    return texts.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        coalesce(
            arrow_udf(_remove_spans, "binary")(text_with_repeats, "removed"), "text"
        ).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per repeat occurrence with group_id, length, occurrences, doc_id, start and is_first.

    The suffix arrays report a long repeat as overlapping fragments. Consecutive fragments that occur in
    exactly the same locations are merged here. A repeat containing a more frequent one is therefore
    reported as the inner repeat plus the parts on either side. Nulls and duplicate rows are handled as
    in `remove_repeated_substrings`.
    """
    with _find_repeat_occurrences(docs, search, for_removal=False) as occurrences:
        fragments = materialise(occurrences)
    origins = (
        fragments.filter("is_first")
        .groupBy(*_REPEAT_KEY)
        .agg(*aliased_columns(origin="min(start)"))
    )
    with_origin = join_lookup(fragments.distinct(), Lookup(origins, False), _REPEAT_KEY)
    layouts = with_origin.groupBy(*_REPEAT_KEY, "origin", "length").agg(
        *aliased_columns(
            layout="bit_xor(xxhash64(doc_id, text_hash, start - origin))",
            occurrences="count(*)",
        )
    )
    # Fragments with the same layout share their first document, so its length bounds the window partition size.
    layout_window = Window.partitionBy("layout", "occurrences").orderBy(
        "origin", "length"
    )
    max_previous_end = F.max(expr("origin + length")).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_head_flag = layouts.withColumn(
        "is_head", coalesce(max_previous_end < col("origin"), lit(True))
    )
    with_group_start = with_head_flag.withColumn(
        "head", F.max(when(col("is_head"), col("origin"))).over(layout_window)
    )
    group_end = F.max(expr("origin + length")).over(
        Window.partitionBy("layout", "occurrences", "head")
    )
    groups = with_group_start.withColumn("length", group_end - col("head")).filter(
        "is_head"
    )
    groups = groups.select(
        *_REPEAT_KEY,
        "length",
        "occurrences",
        xxhash64("layout", "head").alias("group_id"),
    )
    joined = join_lookup(
        fragments.drop("length").distinct(), Lookup(groups, False), _REPEAT_KEY
    )
    return joined.select(
        "group_id", "length", "occurrences", "doc_id", "start", "is_first"
    )


@contextmanager
def _find_repeat_occurrences(
    docs: DataFrame, search: RepeatSearchConfig, for_removal: bool
) -> Iterator[DataFrame]:
    """Yield the occurrences of each bucket's maximal repeats, backed by scratch tables deleted on exit."""
    spark = docs.sparkSession
    with _eager_shuffle_cleanup(spark), ScratchFolder(spark) as scratch:
        with ScratchFolder(spark) as text_scratch:
            segments = text_scratch.keep(
                _find_candidate_segments(docs, search, text_scratch)
            )
            positions, distinct_segments = _split_skewed_buckets(
                segments, search, text_scratch
            )
            positions, segment_repeats = scratch.keep(positions), scratch.keep(
                _find_segment_repeats(distinct_segments, search.min_bytes)
            )
        if for_removal:
            # A partial repeat first seen in this segment is redundant: the segment's copies are removed in full.
            segment_repeats = segment_repeats.filter("is_whole OR NOT leads")
        segment_counts = segment_repeats.filter("is_whole").select(
            *_SEGMENT_KEY, col("copies").alias("count")
        )
        joined = join_lookup(
            positions,
            Lookup(segment_repeats.drop("copies", "is_whole"), False),
            _SEGMENT_KEY,
            counts=segment_counts,
        )
        occurrence_columns = aliased_columns(
            is_first=f"leads AND {_POSITION_EXPR} = earliest", start="start + offset"
        )
        yield joined.select(*_REPEAT_KEY, "length", *DOCUMENT_KEY, *occurrence_columns)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each table is written instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _find_candidate_segments(
    docs: DataFrame, search: RepeatSearchConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return all segments except those whose anchor is known to be unique."""
    texts = docs.select(*document_key_columns(), text_bytes().alias("text")).filter(
        length("text") >= search.min_bytes
    )
    size_args = search.min_bytes, search.anchor_lengths()[0]
    anchors = texts.drop("text_hash").mapInArrow(
        partial(_extract_anchors, *size_args), "doc_id long, start int, anchor long"
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        *aliased_columns(doc_id="min(doc_id)", start="min(start)", count="count(*)")
    )
    skip_positions = (
        anchor_counts.filter("count = 1 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(skip="collect_list(start)"))
    )
    # Positions are ambiguous when several rows share a doc_id, so skip nothing for those rows.
    duplicate_ids = docs.select("doc_id").groupBy("doc_id").count().filter("count > 1")
    texts_with_skips = texts.join(
        scratch.keep(skip_positions.join(duplicate_ids, "doc_id", "left_anti")),
        "doc_id",
        "left",
    )
    return texts_with_skips.withColumn("start", lit(0)).mapInArrow(
        partial(_extract_segments, *size_args), _SEGMENTS_SCHEMA
    )


def _split_skewed_buckets(
    segments: DataFrame, search: RepeatSearchConfig, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets with longer anchors and return (segment positions, distinct segments with text)."""
    position_dfs, distinct_dfs = [], []
    for next_anchor_bytes in [*search.anchor_lengths()[1:], None]:
        aggregations = aliased_columns(
            copies="count(*)", earliest=f"min({_POSITION_EXPR})"
        )
        deduplicated = scratch.keep(
            segments.groupBy("anchor", "text").agg(*aggregations)
        )
        skewed_anchors = scratch.keep(
            deduplicated.groupBy("anchor")
            .count()
            .filter(f"count > {search.bucket_segments}")
        )
        if next_anchor_bytes is None or skewed_anchors.isEmpty():
            position_dfs.append(segments)
            distinct_dfs.append(deduplicated)
            break
        skewed_anchors = build_sized_lookup(skewed_anchors)
        flagged_segments = join_lookup(segments, skewed_anchors, ["anchor"], "left")
        position_dfs.append(flagged_segments.filter("count IS NULL").drop("count"))
        distinct_dfs.append(
            join_lookup(deduplicated, skewed_anchors, ["anchor"], "left")
            .filter("count IS NULL")
            .drop("count")
        )
        resegment = partial(_extract_segments, search.min_bytes, next_anchor_bytes)
        skewed_segments = flagged_segments.filter("count IS NOT NULL").withColumn(
            "skip", lit(None).cast("array<int>")
        )
        segments = scratch.keep(skewed_segments.mapInArrow(resegment, _SEGMENTS_SCHEMA))
    digest = xxhash64("text")
    return union_all(position_dfs).withColumn("digest", digest).drop("text"), union_all(
        distinct_dfs
    ).withColumn("digest", digest)


def _find_segment_repeats(distinct_segments: DataFrame, window: int) -> DataFrame:
    """Return one row per maximal repeat (`piece`) and containing segment. `leads` flags the earliest segment."""
    buckets = distinct_segments.repartition("anchor").sortWithinPartitions(
        "anchor", "earliest"
    )
    placeholder_columns = aliased_columns(
        piece="0L", length="0", offset="0", leads="true", is_whole="true"
    )
    return buckets.mapInArrow(
        partial(_find_bucket_repeats, window),
        distinct_segments.drop("text").select("*", *placeholder_columns).schema,
    )


def _iter_segment_batches(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield (rows, text bytes, segments) for each sub-batch of texts."""
    row_offset = 0
    for texts in iter_text_batches(batch["text"]):
        yield batch.slice(row_offset, len(texts)), texts, split_into_segments(
            texts, window, anchor_bytes
        )
        row_offset += len(texts)


def _extract_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, segments in _iter_segment_batches(batch, window, anchor_bytes):
            columns = (
                rows["doc_id"].take(segments.texts),
                segments.starts.astype(np.int32),
                segments.anchors,
            )
            yield pa.record_batch(list(columns), ["doc_id", "start", "anchor"])


def _extract_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, excluding the positions in `skip`. `start` is each text's offset in its document."""
    for batch in batches:
        for rows, texts, segments in _iter_segment_batches(batch, window, anchor_bytes):
            skip_keys = (rows["skip"].value_parent_indices().to_numpy() << 32) + rows[
                "skip"
            ].flatten().to_numpy()
            selected_indices = np.flatnonzero(
                ~np.isin(
                    (segments.texts << 32) + segments.starts,
                    skip_keys,
                    assume_unique=True,
                )
            )
            for chunk_start in range(0, len(selected_indices), _SEGMENT_BATCH_SIZE):
                chunk = Segments(
                    *(
                        column[
                            selected_indices[
                                chunk_start : chunk_start + _SEGMENT_BATCH_SIZE
                            ]
                        ]
                        for column in segments
                    )
                )
                spans = zip(
                    chunk.texts.tolist(),
                    chunk.starts.tolist(),
                    (chunk.starts + chunk.lengths).tolist(),
                )
                yield pa.record_batch(
                    {
                        **{name: rows[name].take(chunk.texts) for name in DOCUMENT_KEY},
                        "start": rows["start"].to_numpy()[chunk.texts] + chunk.starts,
                        "anchor": chunk.anchors,
                        "text": pa.array(
                            [
                                texts[text_index][start:end]
                                for text_index, start, end in spans
                            ],
                            pa.binary(),
                        ),
                    }
                )


def _rebatch_by_bucket(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor to roughly `_SUFFIX_BATCH_SIZE` suffixes per batch without splitting buckets."""
    rows_per_batch = max(1, 3 * _SUFFIX_BATCH_SIZE // window)
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        bucket_starts = np.flatnonzero(np.diff(rows["anchor"].to_numpy()) != 0) + 1
        boundaries = [
            0,
            *bucket_starts[
                np.diff(bucket_starts // rows_per_batch, prepend=0) > 0
            ].tolist(),
        ]
        yield from (
            rows.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
        pending_rows = rows.slice(boundaries[-1])
    if pending_rows:
        yield pending_rows


def _find_bucket_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_bucket(window, batches):
        texts, anchors = rows["text"].to_pylist(), rows["anchor"].to_numpy()
        bucket_ids = np.cumsum(np.diff(anchors, prepend=anchors[0]) != 0)
        occurrences = find_maximal_repeats(
            build_enhanced_suffix_array(
                texts, bucket_ids, rows["copies"].to_numpy() > 1, window
            ),
            window,
        )
        is_first = np.diff(occurrences.repeats, prepend=-1) != 0
        repeat_keys = (
            rows["digest"].to_numpy()[occurrences.segments]
            + (occurrences.offsets << 32)
            + occurrences.lengths
        )
        segment_rows = rows.drop_columns("text").take(occurrences.segments)
        yield pa.record_batch(
            {
                **dict(zip(segment_rows.column_names, segment_rows.columns)),
                "piece": mix64(repeat_keys.view(np.uint64)).view(np.int64)[is_first][
                    occurrences.repeats
                ],
                "length": occurrences.lengths.astype(np.int32),
                "offset": occurrences.offsets.astype(np.int32),
                "leads": is_first,
                "is_whole": occurrences.lengths
                == np.array([len(text) for text in texts])[occurrences.segments],
            }
        )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each list. Input spans are longs packed as `(start << 32) + end`."""
    merged = []
    for packed_spans in spans:
        sorted_spans = np.sort(packed_spans.values.to_numpy())
        starts = sorted_spans >> 32
        ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
        has_gap = starts[1:] > ends[:-1]
        merged.append(
            list(
                zip(
                    starts[np.append(True, has_gap)].tolist(),
                    ends[np.append(has_gap, True)].tolist(),
                )
            )
        )
    return pa.array(
        merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts, removed.to_pylist())
    return pa.array(
        [
            None if spans is None else remove_from_text(text.as_py(), spans)
            for text, spans in pairs
        ],
        pa.binary(),
    )
