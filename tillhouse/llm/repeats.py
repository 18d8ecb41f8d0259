"""Remove duplicate passages from a corpus using sharded Aho-Corasick automata.

The duplicate passages of a large corpus do not fit in one automaton, and scanning every document against every shard
would take quadratic time. Each sliding window of words is therefore sent only to the one shard that can match it:

1. A window's anchor is its minimizer: the smallest hash among its short n-grams. Equal windows have equal anchors, and
   adjacent windows usually share one, so counting anchors shuffles only about one row per seven words.
2. A window whose anchor is unique in the corpus is also unique. Every other anchor is assigned a partition key
   (`route`), and the text segments around it are shuffled by that key.
3. Each shard identifies the passages that recur in its segments, compiles them into an automaton, and scans the
   segments to locate every occurrence. The automaton compares words, so a hash collision never removes text.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    run_start_mask,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tillhouse.llm.corpus import left_join_as_struct, document_key, named
from tillhouse.llm.words import Words
from tillhouse.llm.workers import (
    compute_columns,
    map_batches,
    map_texts,
    slice_batches,
    rebatch_by_key,
)
from tillhouse.operators.skew import find_heavy_hitters, get_shuffle_partitions
from tillhouse.scratch import keeps_only_result, materialize

_KEY = ["id", "variant"]
_PLACE = "id long, variant int, first int"
_RESULT = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"

# These limits only affect routing. Together they bound the amount of text sent to a single route.
_STRETCH_WINDOWS = 1024
_FEW_OCCURRENCES = 64
_MANY_OCCURRENCES = 4096
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_OCCURRENCES = 10
_REMEMBERED_BYTES = 16 * 1024 * 1024


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts earlier in the corpus.

    "Earlier" means a smaller `doc_id` or an earlier position in the same document. Duplicates are detected on the
    original input, words are compared verbatim, and whitespace before a removed span is preserved. Adds `n_words`,
    `n_removed` and `removed_spans` (half-open ranges of word positions in the original text).

    Null texts and texts shorter than a window are unchanged. Null ids sort last. Rows with the same id and text count
    as one document and get the same result; different texts with the same id are ordered by hash. Empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    joined, ranges_col = left_join_as_struct(
        docs,
        _classify_windows(docs.select(*named(document_key()), "text"), window),
        document_key(),
    )
    inputs = {
        "text": F.col("text"),
        "suspects": F.col(ranges_col).suspects,
        "originals": F.col(ranges_col).originals,
    }
    results = compute_columns(
        docs.sparkSession,
        partial(_remove_duplicate_spans, window=window),
        _RESULT,
        **inputs,
    )
    return joined.withColumns(results).drop(ranges_col)


@keeps_only_result
def _classify_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate window ranges (`suspects`) and the first occurrences in them (`originals`)."""
    candidates = materialize(_find_candidate_ranges(texts, window))
    segment_schema = f"route long, {_PLACE}, text binary"
    routed = map_batches(
        texts.join(candidates, _KEY),
        partial(_route_candidates, window=window),
        segment_schema,
    )
    shards = routed.repartition("route").sortWithinPartitions("route")
    first_occurrences = map_batches(
        shards, partial(_scan_shards, window=window), f"{_PLACE}, count int"
    )
    originals = first_occurrences.groupBy(_KEY).agg(
        F.collect_list(F.struct("first", "count")).alias("originals")
    )
    return candidates.join(originals, _KEY, "left")


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Find the window ranges whose anchor recurs, and assign each a route determined only by its anchor.

    A rare anchor is routed by one of its locations, which keeps a duplicated passage together. A frequent anchor is
    used as the route itself. A very frequent anchor gets a null route, so each of its windows is routed by window hash.
    """
    is_hot = _is_hot(_compute_anchors(texts.sample(_SAMPLED_SHARE, seed=0), window))
    by_anchor = Window.partitionBy(
        F.when(is_hot, F.xxhash64("anchor", *_KEY)).otherwise(F.col("anchor"))
    )
    min_location_hash = F.min(
        F.xxhash64(*_KEY, F.floor(F.col("first") / _STRETCH_WINDOWS))
    ).over(by_anchor)
    anchor_counts = _compute_anchors(texts, window).withColumns(
        {"occurrences": F.count("*").over(by_anchor), "home": min_location_hash}
    )
    route = (
        F.when(is_hot | (F.col("occurrences") > _MANY_OCCURRENCES), None)
        .when(F.col("occurrences") > _FEW_OCCURRENCES, F.col("anchor"))
        .otherwise(F.col("home"))
    )
    recurring = anchor_counts.where(is_hot | F.expr("occurrences > 1 OR echoes"))
    candidate = F.struct("first", "count", route.alias("route"))
    return recurring.groupBy(_KEY).agg(F.collect_set(candidate).alias("suspects"))


def _is_hot(sampled_anchors: DataFrame) -> Column:
    """Flag hot keys: anchors too frequent to count in one task. This affects performance only, not the result."""
    counts, _ = find_heavy_hitters(
        sampled_anchors.select("anchor"),
        min_share=0.25 / get_shuffle_partitions(sampled_anchors),
    )
    return F.col("anchor").isin(
        [
            anchor
            for anchor, count in counts.items()
            if count >= _MIN_SAMPLED_OCCURRENCES
        ]
    )


def _compute_anchors(texts: DataFrame, window: int) -> DataFrame:
    return map_texts(
        texts,
        partial(_find_anchors, window=window),
        f"anchor long, {_PLACE}, count int, echoes boolean",
    )


def _find_anchors(docs: pa.RecordBatch, window: int) -> dict[str, object]:
    words = Words(docs["text"])
    ngram_size = max(1, window * 2 // 5)
    ngram_hashes = words.grams(ngram_size)
    anchors = ngram_hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(anchors[:-shift], ngram_hashes[shift:], out=anchors[:-shift])
    starts, ends = _split_into_runs(words, words.remaining >= window, anchors)
    # An anchor that persists once the window passes its n-gram occurs twice, so the segment may repeat internally.
    cumulative_hits = lengths_to_offsets(ngram_hashes == anchors)
    run_stats = {
        "count": ends - starts,
        "echoes": cumulative_hits[ends - 1] > cumulative_hits[starts],
    }
    return {
        "anchor": anchors[starts].view(np.int64),
        **_get_locations(docs, words, starts),
        **run_stats,
    }


def _route_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict[str, object]]:
    """Extract the candidate segments and emit each with its route.

    Segments this task has already emitted from an earlier location are skipped, as they contain no first occurrence.
    """
    earliest_seen: dict[bytes, tuple[int, int, int]] = {}
    cached_bytes = 0
    for docs in slice_batches(batches):
        if cached_bytes > _REMEMBERED_BYTES:
            earliest_seen, cached_bytes = {}, 0
        words = Words(docs["text"])
        candidates = docs["suspects"].flatten()
        windows = _expand_window_ranges(docs["suspects"], words)
        assigned_routes = candidates.field("route").take(
            np.repeat(np.arange(len(candidates)), candidates.field("count"))
        )
        routes = words.grams(window).view(np.int64)
        routes[windows] = pc.coalesce(assigned_routes, routes[windows]).to_numpy()
        starts, ends = _split_into_runs(words, _build_mask(windows, words), routes)
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends + window - 2].tolist()
        )
        texts = [words.data[start:end] for start, end in byte_ranges]
        locations = zip(
            *(
                column.tolist()
                for column in _get_locations(docs, words, starts).values()
            )
        )
        emit_indices = []
        for i, (text, location) in enumerate(zip(texts, locations)):
            if text not in earliest_seen or location < earliest_seen[text]:
                earliest_seen[text] = location
                cached_bytes += len(text)
                emit_indices.append(i)
        starts = starts[emit_indices]
        yield {
            "route": routes[starts],
            **_get_locations(docs, words, starts),
            "text": [texts[i] for i in emit_indices],
        }


def _scan_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict[str, object]]:
    """Find the window ranges that have no earlier occurrence, processing a few routes at a time."""
    for shard in rebatch_by_key(slice_batches(batches), "route"):
        segments = shard.sort_by([(name, "ascending") for name in (*_KEY, "first")])
        words = Words(segments["text"])
        is_first_occurrence = (words.remaining >= window) & ~_build_mask(
            _find_repeated_windows(words, window), words
        )
        starts, ends = runs(is_first_occurrence, words.positions == 0)
        locations = _get_locations(segments, words, starts)
        doc_positions = (
            locations["first"] + segments["first"].to_numpy()[words.owners[starts]]
        )
        yield {**locations, "first": doc_positions, "count": ends - starts}


def _find_repeated_windows(words: Words, window: int) -> np.ndarray:
    """Return the start indices of the windows in the second and later occurrences of each recurring passage."""
    starts, ends = _find_recurring_passages(words, window)
    if not len(starts):
        return starts
    symbols = _encode_words(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(starts.tolist(), (ends + window - 1).tolist())
    ):
        automaton.add_word(symbols[2 * start : 2 * end], passage_id)
    automaton.make_automaton()
    match_ends, passage_ids = np.array(list(automaton.iter(symbols))).T
    window_counts = (ends - starts)[passage_ids]
    match_starts = match_ends // 2 + 1 - (window_counts + window - 1)
    within_segment = np.flatnonzero(
        words.remaining[match_starts] >= window_counts + window - 1
    )
    duplicates = np.delete(
        within_segment, np.unique(passage_ids[within_segment], return_index=True)[1]
    )
    return concat_ranges(match_starts[duplicates], window_counts[duplicates])


def _find_recurring_passages(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each maximal run of recurring windows that always occur together."""
    windows = np.flatnonzero(words.remaining >= window)
    hashes = words.grams(window)[windows]
    _, first_indices, hash_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    prev_ids = np.where(words.positions[windows] > 0, np.roll(hash_ids, 1), -1)
    first_prev_ids = prev_ids[first_indices]
    starts_passage = (first_prev_ids < 0) | (counts[first_prev_ids] != counts)
    starts_passage[hash_ids[prev_ids != first_prev_ids[hash_ids]]] = True
    return runs(
        _build_mask(windows[first_indices[counts > 1]], words),
        _build_mask(windows[first_indices[starts_passage]], words),
    )


def _encode_words(words: Words) -> str:
    """Encode each word as two characters from disjoint alphabets, keeping matches word-aligned and fan-out low."""
    word_ids = words.dictionary().indices.to_numpy()
    return (
        np.stack([0x10000 + word_ids // 128, 0x100 + word_ids % 128], 1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _remove_duplicate_spans(docs: pa.RecordBatch, window: int) -> dict[str, object]:
    words = Words(docs["text"])
    is_duplicate = _build_mask(_expand_window_ranges(docs["suspects"], words), words)
    is_duplicate[_expand_window_ranges(docs["originals"], words)] = False
    starts, ends = runs(is_duplicate, words.positions == 0)
    is_removed = _build_mask(concat_ranges(starts, ends - starts + window - 1), words)
    starts, ends = runs(is_removed, words.positions == 0)
    doc_indices = words.owners[starts]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[doc_indices + 1]
    )
    retained_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, None])
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    text_offsets = (
        words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    ).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(docs), pa.py_buffer(text_offsets), pa.py_buffer(retained_bytes)
    )
    spans = [
        words.positions[starts].astype(np.int32),
        (words.positions[starts] + ends - starts).astype(np.int32),
    ]
    return {
        "text": pc.if_else(docs["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": make_list_array(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    }


def _split_into_runs(
    words: Words, mask: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the windows selected by `mask` into bounded-length runs that share a label."""
    return runs(
        mask, run_start_mask(labels) | (words.positions % _STRETCH_WINDOWS == 0)
    )


def _get_locations(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    doc_indices = words.owners[starts]
    return {
        **{name: docs[name].to_numpy()[doc_indices] for name in _KEY},
        "first": words.positions[starts],
    }


def _expand_window_ranges(range_lists: pa.ListArray, words: Words) -> np.ndarray:
    """Expand each text's list of window ranges into the index of each window's first word."""
    ranges = range_lists.flatten()
    text_starts = np.repeat(words.bounds[:-1], range_lists.value_lengths().fill_null(0))
    return concat_ranges(
        text_starts + ranges.field("first").to_numpy(), ranges.field("count").to_numpy()
    )


def _build_mask(indices: np.ndarray, words: Words) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[indices] = True
    return mask
