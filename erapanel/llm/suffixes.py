"""Exact substring deduplication with a sharded suffix array and longest previous factors.

Among the suffixes of earlier documents, the one sharing the longest prefix with a given suffix is
its previous or next smaller neighbour in suffix order (Crochemore and Ilie, 2008). That prefix
length is the suffix's longest previous factor. Where it reaches `length`, the bytes are removed.

Only the first `length` bytes of each suffix are compared, since a longer repeat is a union of such
windows. Suffixes are partitioned by their anchor (minimizer), the smallest hash of any short n-gram
in the window, so equal windows always land in the same shard. Consecutive suffixes usually share an
anchor and are shuffled as one text fragment. Suffixes with a unique anchor cannot match and are
never sorted.

Every search pass, and the final span removal, joins the texts on `doc_id`. The texts are therefore
shuffled once into a table bucketed by `doc_id`, and the other side of each join is partitioned to
match.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from erapanel.llm import arrays
from erapanel.llm.chunks import (
    Chunk,
    sliding_uint64_view,
    keep_leading_bytes,
    map_chunks,
    total_text_bytes,
)
from erapanel.llm.corpus import documents
from erapanel.llm.shards import (
    BUFFER_VALUES,
    PARCELS,
    ShardLayout,
    find_duplicate_key_records,
)
from erapanel.llm.spans import remove_spans, merge_spans
from erapanel.llm.staging import join_summary, freeing_shuffles, stores_result
from erapanel.runtime.workspace import BucketedTable, scratch_scope

# Approximate text size per document bucket.
BUCKET_BYTES = 2**24
SUFFIXES_PER_SHARD = 2**18
# Fragments overlap and exceed the input size, so only 1/NUM_PASSES of the shards is on disk at once.
NUM_PASSES = 2
# An anchor with more fragments than this is a hot key: its suffixes are partitioned by full window.
HOT_ANCHOR_THRESHOLD = 2048

# Fragment record layout: these fields, followed by the text in 8-byte words.
_SHARD, _DOC, _START, _COUNT, _SETTLED, _TEXT = range(6)
_HOT_SHARD = -1


def remove_duplicate_substrings(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all computed
    against the original input, so the first occurrence of a string is kept, as are repeats within
    that same document. Returns the columns of `remove_spans`; `kept` is binary because a span
    boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts. Ids are handled as in `documents`, and an
    empty corpus returns no rows.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    docs = documents(docs)
    n_bytes = total_text_bytes(docs)
    n_buckets = _bucket_count(docs.sparkSession, n_bytes)
    with freeing_shuffles(docs.sparkSession):
        docs = BucketedTable(docs, "doc_id", n_buckets).for_scope()
    spans_df = _find_repeated_spans(docs, n_bytes, n_buckets, length)
    return remove_spans(docs, spans_df.repartition(n_buckets, "doc_id"))


def longest_previous_factors(
    windows: np.ndarray, ranks: np.ndarray, floor: int = 1
) -> np.ndarray:
    """Return the length of each byte row's longest common prefix with any row of smaller rank.

    Lengths below `floor` are not searched for and are reported as 0.
    """
    n_windows, width = windows.shape
    # Presort by the first 8 bytes as integers, so the much slower string sort has little to do.
    strings = windows.view(f"S{width}").ravel()
    order = np.argsort(strings.astype("S8").view(">u8").astype(np.uint64))
    order = order[np.argsort(strings[order], kind="stable")]
    sorted_windows = windows.take(order, axis=0)
    ranks = ranks[order]
    is_mismatch = np.ones((n_windows, width + 1), bool)
    np.not_equal(sorted_windows[1:], sorted_windows[:-1], out=is_mismatch[1:, :width])
    lcp = is_mismatch.argmax(axis=1)
    _, previous_lcp = arrays.previous_smaller(ranks, lcp, floor)
    _, next_lcp = arrays.next_smaller(ranks, lcp, floor)
    factors = np.empty(n_windows, np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a bucket count for the text size: at least one per core, capped at Spark's limit."""
    target_count = max(
        math.ceil(n_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _anchor_bytes(length: int) -> int:
    return 8 * max(length // 16, 1)


def _max_run_length(length: int) -> int:
    """Return the number of anchor positions in a window, which bounds the suffixes per fragment."""
    return length - _anchor_bytes(length) + 1


def _anchor_runs(chunk: Chunk, length: int) -> np.ndarray:
    """Return the anchor, `doc_id`, start and count of each run of suffixes with the same anchor."""
    ngram_size = _anchor_bytes(length)
    max_run_length = _max_run_length(length)
    word_hashes = arrays.mix64(sliding_uint64_view(chunk.data))
    ngram_hashes = arrays.combine_hashes(
        word_hashes[offset : offset - ngram_size] for offset in range(0, ngram_size, 8)
    )
    anchors = arrays.sliding_min(ngram_hashes, max_run_length)

    stops = np.maximum(chunk.offsets[1:] - length + 1, chunk.offsets[:-1])
    is_boundary = np.zeros(len(chunk.data) + 1, bool)
    is_boundary[: len(anchors)] = arrays.mark_run_starts(anchors)
    is_boundary[chunk.offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    n_parts = -(-np.diff(boundaries) // max_run_length)
    starts = np.repeat(
        boundaries[:-1], n_parts
    ) + max_run_length * arrays.concat_ranges(0, n_parts)
    counts = np.diff(starts, append=len(chunk.data))
    rows = np.searchsorted(chunk.offsets, starts, "right") - 1
    has_full_window = starts < stops[rows]
    starts = starts[has_full_window]
    counts = counts[has_full_window]
    rows = rows[has_full_window]
    keys = anchors[starts].view(np.int64)
    return np.stack([keys, chunk.doc_ids[rows], starts - chunk.offsets[rows], counts])


@stores_result
def _find_shared_runs(docs: DataFrame, n_bytes: int, length: int) -> DataFrame:
    extract = functools.partial(_anchor_runs, length=length)
    expected_runs = 2 * n_bytes / _max_run_length(length)
    return find_duplicate_key_records(
        docs, extract, ["anchor", "doc_id", "start", "count"], expected_runs
    )


def _group_runs_by_document(
    runs_df: DataFrame, shards: ShardLayout, n_buckets: int
) -> DataFrame:
    """Collect each document's `runs`, tagged with their anchor's shard or `_HOT_SHARD` if it is hot."""
    hot_anchors_df = (
        runs_df.groupBy("anchor")
        .agg((count("*") > HOT_ANCHOR_THRESHOLD).alias("is_hot"))
        .filter("is_hot")
    )
    anchor_shard = pmod(xxhash64("anchor"), lit(shards.count))
    return (
        join_summary(runs_df, hot_anchors_df, "anchor", "left")
        .withColumn("shard", when(col("is_hot"), _HOT_SHARD).otherwise(anchor_shard))
        .repartition(n_buckets, "doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("shard", "start", "count")).alias("runs"))
    )


@stores_result
def _find_repeated_spans(
    docs: DataFrame, n_bytes: int, n_buckets: int, length: int
) -> DataFrame:
    with scratch_scope():
        shared_runs_df = _find_shared_runs(docs, n_bytes, length)
        n_suffixes = shared_runs_df.agg(F.sum("count")).first()[0] or 0
        shards = ShardLayout.of(docs.sparkSession, n_suffixes / SUFFIXES_PER_SHARD)
        runs_table = BucketedTable(
            _group_runs_by_document(shared_runs_df, shards, n_buckets),
            "doc_id",
            n_buckets,
        )
    runs_df = runs_table.for_scope()

    def search_pass(pass_index: int) -> DataFrame:
        pass_runs = F.filter(
            "runs", lambda run: pmod(run["shard"], lit(NUM_PASSES)) == pass_index
        )
        texts = docs.join(
            runs_df.withColumn("runs", pass_runs).filter("size(runs) > 0"), "doc_id"
        )
        return _search_runs(texts, shards, length)

    return merge_spans(
        functools.reduce(DataFrame.union, map(search_pass, range(NUM_PASSES))),
        ["doc_id"],
    )


@stores_result
def _search_runs(texts: DataFrame, shards: ShardLayout, length: int) -> DataFrame:
    """Shuffle the `runs` of each text to their shards and return the duplicate spans."""

    def partition_fragments(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        fragment_batches = (_extract_fragments(chunk, length) for chunk in chunks)
        for fragments in arrays.rebatch_arrays(fragment_batches, BUFFER_VALUES):
            is_hot = fragments[_SHARD] == _HOT_SHARD
            hot_fragments, batch_size = (
                fragments[:, is_hot],
                SUFFIXES_PER_SHARD // _max_run_length(length) + 1,
            )
            redistributed = (
                _redistribute_hot_fragments(
                    hot_fragments[:, start : start + batch_size], shards, length
                )
                for start in range(0, hot_fragments.shape[1], batch_size)
            )
            fragments = np.hstack([fragments[:, ~is_hot], *redistributed])
            yield shards.parcels(np.ascontiguousarray(fragments), fragments[_SHARD])

    # Sort the input so that a retried task resolves the same hot fragments locally.
    blocks_df = map_chunks(
        texts.sortWithinPartitions("doc_id"), partition_fragments, PARCELS
    )
    search = functools.partial(_search_shard, length=length)
    return merge_spans(
        shards.apply(blocks_df, search, ["doc_id", "start", "end"]), ["doc_id"]
    )


def _extract_fragments(chunk: Chunk, length: int) -> np.ndarray:
    """Build one fragment per run, holding the text covered by the run's windows."""
    runs = chunk.rows["runs"]
    shard_ids, starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
    rows = arrays.segment_ids(runs.value_lengths().to_numpy())
    word_offsets = np.arange(0, _max_run_length(length) + length - 1, 8)[:, None]
    positions = np.minimum(chunk.offsets[rows] + starts + word_offsets, len(chunk.data))
    text = keep_leading_bytes(
        sliding_uint64_view(chunk.data)[positions], counts + length - 1 - word_offsets
    )
    resolved_flags = np.zeros_like(counts)
    return np.vstack(
        [
            shard_ids,
            chunk.doc_ids[rows],
            starts,
            counts,
            resolved_flags,
            text.view(np.int64),
        ]
    )


class _Suffixes:
    """The suffixes of a batch of fragments, flagged where they duplicate an earlier document's."""

    def __init__(self, fragments: np.ndarray, length: int):
        # Randomizing the order of equal windows keeps the smaller-neighbour searches short.
        self.fragments = fragments[:, np.argsort(arrays.mix64(fragments[_DOC]))]
        counts = self.fragments[_COUNT]
        self.fragment = arrays.segment_ids(counts)
        self.step = arrays.concat_ranges(0, counts)
        text = self.fragments[_TEXT:].T.copy().view(np.uint8)
        self.windows = sliding_window_view(text, length, axis=1)[
            self.fragment, self.step
        ]
        doc_ids = self.fragments[_DOC, self.fragment]
        self.repeats = longest_previous_factors(self.windows, doc_ids, length) == length

    def starting_at(self, indices: np.ndarray) -> np.ndarray:
        """Return new fragments with the document and start of the given suffixes, otherwise zero."""
        fragments = np.zeros((len(self.fragments), len(indices)), np.int64)
        fragments[_DOC] = self.fragments[_DOC, self.fragment[indices]]
        fragments[_START] = (
            self.fragments[_START, self.fragment[indices]] + self.step[indices]
        )
        return fragments

    def settled(self) -> np.ndarray:
        """Return runs of duplicate suffixes as resolved fragments, which need no text or search."""
        run_starts = np.flatnonzero(arrays.mark_run_starts(self.fragment, self.repeats))
        counts = np.diff(run_starts, append=len(self.repeats))
        runs = self.starting_at(run_starts[self.repeats[run_starts]])
        runs[_COUNT], runs[_SETTLED] = counts[self.repeats[run_starts]], True
        return runs


def _redistribute_hot_fragments(
    hot_fragments: np.ndarray, shards: ShardLayout, length: int
) -> np.ndarray:
    """Resolve duplicates among a task's hot fragments and shard the other suffixes individually."""
    suffixes = _Suffixes(hot_fragments, length)
    unresolved_indices = np.flatnonzero(~suffixes.repeats)
    resolved = suffixes.settled()
    unresolved = suffixes.starting_at(unresolved_indices)
    text = np.zeros(
        (len(unresolved_indices), 8 * (len(hot_fragments) - _TEXT)), np.uint8
    )
    text[:, :length] = suffixes.windows[unresolved_indices]
    unresolved[_COUNT], unresolved[_TEXT:] = 1, text.view(np.int64).T
    unresolved[_SHARD] = shards.choose(
        arrays.combine_hashes(arrays.mix64(unresolved[_TEXT:]))
    )
    resolved[_SHARD] = shards.choose(resolved[_DOC])
    return np.hstack([resolved, unresolved])


def _search_shard(fragments: np.ndarray, length: int) -> np.ndarray:
    """Return the `doc_id`, start and end of the spans covered by a shard's duplicate suffixes."""
    is_resolved = fragments[_SETTLED] > 0
    duplicate_runs = _Suffixes(fragments[:, ~is_resolved], length).settled()
    runs = np.hstack([fragments[:, is_resolved], duplicate_runs])
    return np.stack(
        [runs[_DOC], runs[_START], runs[_START] + runs[_COUNT] + length - 1]
    )
