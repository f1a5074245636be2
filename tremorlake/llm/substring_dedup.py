"""Remove long passages that already appear in an earlier document, using sharded phrase automata.

The set of duplicate phrases grows with the corpus, so it cannot fit in one automaton, and streaming everything
through every shard would be quadratic. Instead, each text segment (stretch) is routed to the shard that can match it:

1. A window's anchor is the minimum hash of its word n-grams (a minimizer), so identical windows have the same anchor,
   and adjacent windows usually share one. Anchors that occur in only one document are discarded.
2. Each remaining anchor is assigned to the shard of one document that contains it. All documents are streamed and
   split into stretches by shard; a fully duplicated text is shuffled as a few long stretches.
3. Each shard verifies its duplicate phrases, compiles them and locates every occurrence.

An anchor that occurs in very many documents is salted across several shards. The first occurrences in each of those
shards are searched again, with whole windows as anchors, until no shard is salted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import (
    list_lengths,
    lengths_to_run_ids,
    find_runs,
    mix64,
    struct_array,
)
from tremorlake.llm.batches import (
    SLICE_BYTES,
    flat_map,
    map_batches,
    batched_udf,
    iter_sorted_groups,
)
from tremorlake.llm.corpus import (
    TEXT_KEY,
    hint_hash_join,
    select_keyed_texts,
    join_decisions,
    merge_struct_fields,
)
from tremorlake.llm.phrases import mark_duplicate_windows
from tremorlake.llm.spans import CUT_RESULT_SCHEMA, cut_spans, to_global_spans
from tremorlake.llm.words import Words
from tremorlake.operators.skew import salted_join
from tremorlake.sources.scratch import materialized

WINDOW_WORDS = 50

# A shard holds the duplicates of one region of a document, from at most roughly DOCUMENTS_PER_SHARD documents.
REGION_WORDS = 2048
DOCUMENTS_PER_SHARD = 128

_POSITION_SCHEMA = "doc_id long, text_hash long, start long"


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the `find_duplicate_spans` matches from `text`, adding n_words (before removal), n_removed and removed."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        words = Words.of(texts)
        return struct_array(**cut_spans(texts, words, *to_global_spans(words, spans)))

    return merge_struct_fields(
        join_decisions(docs, find_duplicate_spans(docs, window)),
        batched_udf(remove_spans, CUT_RESULT_SCHEMA, "doc.text", "spans"),
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    docs_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Return (doc_id, text_hash, spans) for documents that share `window` consecutive words with a lower-id document.

    Words are split on ASCII whitespace and compared exactly. Spans are zero-based, end-exclusive word offsets
    and may overlap. Repeats within the same id are ignored, so duplicate rows do not erase each other.
    Rows with a null id or text are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be positive")
    if docs_per_shard < 4:
        raise ValueError("Shards of fewer than four holders may never settle")
    stretches = select_keyed_texts(docs).withColumn("start", F.lit(0).cast("long"))
    spans = None
    anchor_words = max(1, window // 3)
    while spans is None or not stretches.isEmpty():
        routed = _route_to_shards(stretches, window, anchor_words, docs_per_shard)
        by_shard = routed.repartition("shard").sortWithinPartitions("shard")
        results = materialized(
            map_batches(
                by_shard,
                partial(_search_shards, window=window),
                f"{_POSITION_SCHEMA}, end long, text string",
            )
        )
        duplicates = results.filter("text IS NULL").drop("text")
        spans = duplicates if spans is None else spans.unionByName(duplicates)
        stretches = results.filter("text IS NOT NULL").drop("end")
        anchor_words = window
    return materialized(
        spans.groupBy(TEXT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )


def _route_to_shards(
    stretches: DataFrame, window: int, anchor_words: int, docs_per_shard: int
) -> DataFrame:
    """Return the parts of each stretch whose anchors occur in multiple documents, with their shard and salted flag."""
    stretches = stretches.withColumn("stretch", F.xxhash64(*TEXT_KEY, "start"))
    extract_anchors = partial(_list_anchors, window=window, anchor_words=anchor_words)
    anchors = materialized(
        flat_map(
            stretches,
            extract_anchors,
            "stretch long, doc_id long, anchor long, region int, load int",
        )
    )

    # Counting rows is cheaper, but only a distinct count guarantees that each later pass has fewer documents.
    doc_count = F.count_distinct("doc_id") if anchor_words == window else F.count("*")
    salts_by_load = F.sum("load") / (2 * docs_per_shard * (window - anchor_words + 1))
    target_salts = F.greatest(
        F.lit(1), doc_count / docs_per_shard, F.least(salts_by_load, doc_count / 4)
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
        F.min(F.xxhash64("doc_id", "region")).alias("home"),
        # Round up to a power of two so adjacent anchors usually get the same salt count and their windows stay together.
        F.pow(2, F.ceil(F.log2(target_salts))).cast("long").alias("salts"),
    )
    shared_anchors = salted_join(
        anchors.select("anchor", "stretch", "doc_id"),
        anchor_stats.filter("recurs"),
        "anchor",
        "stretch",
    )
    shard = F.xxhash64("home", "salts", F.pmod(F.xxhash64("doc_id", "salts"), "salts"))
    route = F.struct(
        "anchor", shard.alias("shard"), (F.col("salts") > 1).alias("salted")
    )
    routes = materialized(
        shared_anchors.groupBy("stretch").agg(F.collect_set(route).alias("routes"))
    )
    split_stretches = partial(_split_by_shard, window=window, anchor_words=anchor_words)
    candidates = stretches.join(hint_hash_join(routes), "stretch")
    return flat_map(
        candidates,
        split_stretches,
        f"{_POSITION_SCHEMA}, shard long, salted boolean, text string",
    )


def _find_anchor_runs(
    words: Words, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, start word and window count of each run of windows sharing an anchor."""
    min_hashes = words.run_hashes(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    covered = 1
    while (step := min(covered, window - anchor_words + 1 - covered)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts, windows_per_text = words.windows(window)
    text_ids = lengths_to_run_ids(windows_per_text)
    anchors = min_hashes[window_starts]
    run_starts, run_lengths = find_runs(text_ids, anchors)
    return (
        text_ids[run_starts],
        anchors[run_starts].view(np.int64),
        window_starts[run_starts],
        run_lengths,
    )


def _list_anchors(
    stretches: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Return each stretch's distinct anchors, with the region of their first occurrence and their window count."""
    words = Words.of(stretches["text"])
    text_ids, anchors, window_starts, window_counts = _find_anchor_runs(
        words, window, anchor_words
    )
    order = np.lexsort((anchors, text_ids))
    group_starts = find_runs(text_ids[order], anchors[order])[0]
    loads = np.add.reduceat(window_counts[order], group_starts)
    first_runs = order[group_starts]
    regions = (
        _locate_words(stretches, words, window_starts[first_runs])["start"]
        // REGION_WORDS
    )
    key_columns = {
        name: stretches[name].take(text_ids[first_runs])
        for name in ("stretch", "doc_id")
    }
    return pa.record_batch(
        key_columns
        | {
            "anchor": anchors[first_runs],
            "region": np.int32(regions),
            "load": np.int32(loads),
        }
    )


def _split_by_shard(
    stretches: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    def build_keys(text_ids: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        return mix64(text_ids.view(np.uint64)).view(np.int64) ^ anchors

    words = Words.of(stretches["text"])
    routes = stretches["routes"].flatten()
    text_ids, anchors, window_starts, run_lengths = _find_anchor_runs(
        words, window, anchor_words
    )
    route_keys = build_keys(
        lengths_to_run_ids(list_lengths(stretches["routes"])),
        routes.field("anchor").to_numpy(),
    )
    route_idx = (
        pc.index_in(build_keys(text_ids, anchors), value_set=pa.array(route_keys))
        .fill_null(-1)
        .to_numpy()
    )
    shards = np.where(route_idx < 0, 0, routes.field("shard").to_numpy()[route_idx])
    group_starts = find_runs(text_ids, route_idx < 0, shards)[0]
    window_counts = np.add.reduceat(run_lengths, group_starts)
    has_route = route_idx[group_starts] >= 0
    group_starts = group_starts[has_route]
    window_counts = window_counts[has_route]
    columns = {
        "shard": shards[group_starts],
        "salted": routes.field("salted").take(route_idx[group_starts]),
        "text": words.excerpts(window_starts[group_starts], window_counts + window - 1),
    }
    return pa.record_batch(
        _locate_words(stretches, words, window_starts[group_starts]) | columns
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null text, and the unresolved spans of salted shards with their text."""
    for stretches in _coalesce_shards(batches):
        words = Words.of(stretches["text"])
        duplicate_mask = mark_duplicate_windows(
            words, stretches["doc_id"].to_numpy(), window
        )
        window_starts, windows_per_text = words.windows(window)
        text_ids = lengths_to_run_ids(windows_per_text)
        run_starts, window_counts = find_runs(text_ids, duplicate_mask[window_starts])
        window_starts, lengths, is_duplicate = (
            window_starts[run_starts],
            window_counts + window - 1,
            duplicate_mask[window_starts[run_starts]],
        )
        is_unresolved = (
            ~is_duplicate
            & stretches["salted"].to_numpy(zero_copy_only=False)[text_ids[run_starts]]
        )
        unresolved_texts = words.excerpts(
            window_starts[is_unresolved], lengths[is_unresolved]
        )
        for mask, texts in (
            (is_duplicate, pa.nulls(is_duplicate.sum(), pa.string())),
            (is_unresolved, unresolved_texts),
        ):
            positions = _locate_words(stretches, words, window_starts[mask])
            yield pa.record_batch(
                positions | {"end": positions["start"] + lengths[mask], "text": texts}
            )


def _coalesce_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole shards, sorted by doc_id. Combining small shards can only find more duplicates."""
    buffer, buffered_bytes = [], 0
    for shard in iter_sorted_groups(batches, "shard"):
        for batch in shard:
            buffer.append(batch)
            buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= SLICE_BYTES:
            yield pa.concat_batches(buffer).sort_by("doc_id")
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer).sort_by("doc_id")


def _locate_words(
    stretches: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict:
    """Map each batch-level word index to its document key and its word offset within that document."""
    text_ids = words.text_of(word_indices)
    start = (
        stretches["start"].to_numpy()[text_ids] + word_indices - words.bounds[text_ids]
    )
    return {name: stretches[name].take(text_ids) for name in TEXT_KEY} | {
        "start": start
    }
