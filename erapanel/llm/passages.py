"""Remove passages that are near-duplicates of a passage in an earlier document.

Tokens are word shingles. `compact_windows` groups all long subsequences of a text by MinHash, and
an interval join across the hash functions of an LSH band yields groups that agree on all of them.
Each group is paired with the first group in the corpus that has the same signature, so the number
of candidate pairs is linear rather than quadratic in the number of copies. Overlapping pairs from
the same two documents are merged, then verified by fetching and comparing their texts.

Two groups can be identical to each other yet differ from the first group. The texts of all
differing pairs are therefore also compared with each other word for word, so no exact duplicate is
missed. Two groups can also be near-duplicates of each other, so a group that may still contain a
duplicate is compared with the other earlier groups in its signature bucket, if the bucket is small.

In large buckets, such as pages generated from one template, the signature is no longer selective.
There, prefix filtering prunes pairs that cannot match: a text is compared only with documents that
contain one of the rare shingles required for any further match, and only until that match is found.
Candidate pairs are generated and verified in batches (waves).
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from erapanel.llm import arrays
from erapanel.llm.alignment import (
    token_chain_bounds,
    min_distinct_tokens,
    mark_required_tokens,
    mark_candidate_tokens,
    mark_repeated_tokens_batch,
)
from erapanel.llm.chunks import (
    CHUNK_BYTES,
    Chunk,
    Tokens,
    map_chunks,
    slice_by_size,
    total_text_bytes,
)
from erapanel.llm.compact_windows import compact_windows, intersect
from erapanel.llm.corpus import documents
from erapanel.llm.shards import find_duplicate_key_records
from erapanel.llm.span_pairs import (
    TARGET_COLUMNS,
    SOURCE_COLUMNS,
    apply_to_pairs,
    locate_spans,
    merged_pairs,
    with_span_text,
)
from erapanel.llm.spans import remove_spans, merge_spans
from erapanel.llm.staging import join_summary, broadcast_if_small, stores_result
from erapanel.runtime.workspace import materialize

_BYTES_PER_WORD = 5
_GROUPS = ("signature", "doc_id", "start", "size")
_MEMBERS = ("signature", "doc_id", "start", "end")
_SOURCES = ("signature", "source_id", "source_start", "source_end")
_MATCHES = ("doc_id", "source_id", "start", "end")
_SHINGLES = (*_MEMBERS, "excerpt", "place", "variety")
# Groups with more earlier documents than this in their bucket use rare-shingle search instead.
_SIGNATURE_REACH = 30
# Initial limit on source documents per rare shingle. Each pass multiplies it by `_REACH_GROWTH`.
_SHINGLE_REACH = 8
_REACH_GROWTH = 30
# The windows that combine into a long enough passage lie within this many window lengths.
_WINDOWS_AROUND = 3
_SOURCES_PER_LIST = 64
# Each batch holds about one candidate pair per this many corpus bytes, which bounds its disk usage.
_BYTES_PER_WAVE_PAIR = 6
_MIN_WAVE_PAIRS = 2**23


@dataclass(frozen=True)
class PassageSettings:
    """Similarity criteria and LSH parameters for passage deduplication.

    Two runs of `min_words` words match if their sets of `width`-word shingles have a Jaccard
    similarity of at least `threshold`. Runs with similarity s share a signature with probability
    `1 - (1 - s ** band_size) ** bands`: by default 0.94 at 0.75, 0.999 at 0.9 and 1 if identical.
    Longer passages contain many such runs, so they are more likely to be detected.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.75
    bands: int = 5
    band_size: int = 3

    def __post_init__(self):
        if min(self.width, self.min_tokens, self.bands, self.band_size) < 1:
            raise ValueError(
                "A passage needs at least one shingle, and a signature one hash."
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.width + 1


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages of at least `min_words` words that match a document with a smaller id.

    Words are compared after ASCII lowercasing. A passage extends from the first to the last shingle
    it shares with the earlier passage. Returns the columns of `remove_spans`, with `kept` cast to
    string. Each span carries the smallest `source_id` it was verified against.

    Duplicates within a single document are retained, and nothing is removed from null, empty or
    short texts. Ids are handled as in `documents`, and an empty corpus returns no rows.
    """
    docs = documents(docs)
    deduplicated = remove_spans(docs, _find_repeated_spans(docs, settings))
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def _compute_signatures(chunk: Chunk, settings: PassageSettings) -> np.ndarray:
    """Return the signature, `doc_id`, byte offset and byte length of each subsequence group."""
    tokens = chunk.words().shingles(settings.width)
    records = []
    windows = compact_windows(
        tokens, settings.bands * settings.band_size, settings.min_tokens
    )
    for groups in map(intersect, itertools.batched(windows, settings.band_size)):
        starts = tokens.starts[groups.left]
        ends = tokens.ends[groups.right - 1]
        rows = np.searchsorted(chunk.offsets, starts, "right") - 1
        keys = groups.signature.view(np.int64)
        records.append(
            [keys, chunk.doc_ids[rows], starts - chunk.offsets[rows], ends - starts]
        )
    return np.hstack(records)


@stores_result
def _find_shared_groups(
    docs: DataFrame, n_bytes: int, settings: PassageSettings
) -> DataFrame:
    groups_per_word = (
        2 * settings.bands * settings.band_size / (settings.min_tokens + 1)
    )
    expected_records = groups_per_word * n_bytes / _BYTES_PER_WORD
    extract_records = functools.partial(_compute_signatures, settings=settings)
    return find_duplicate_key_records(docs, extract_records, _GROUPS, expected_records)


@stores_result
def _pair_with_first_group(
    docs: DataFrame, n_bytes: int, settings: PassageSettings
) -> DataFrame:
    """Pair each later group with the first group of its signature as source, adding `n_groups`."""
    groups = _find_shared_groups(docs, n_bytes, settings).withColumn(
        "end", expr("start + size")
    )
    first_group = F.min(struct("doc_id", "start", "end")).alias("first")
    first_groups = groups.groupBy("signature").agg(
        first_group, count("*").alias("n_groups")
    )
    first_groups = first_groups.select("signature", "first.*", "n_groups").toDF(
        *_SOURCES, "n_groups"
    )
    is_later = "(source_id, source_start, source_end) != (doc_id, start, end)"
    return join_summary(groups.drop("size"), first_groups, "signature").filter(is_later)


def _merge_candidate_pairs(paired: DataFrame) -> DataFrame:
    """Merge overlapping candidate pairs from the same two documents."""
    return merge_spans(
        paired,
        ["doc_id", "source_id"],
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    ).withColumn("crowd", col("source_id"))


@stores_result
def _compare_pairs(
    pairs: DataFrame, docs: DataFrame, settings: PassageSettings, realign: bool = False
) -> DataFrame:
    """Return each pair with a `differs` flag and the `passages` that duplicate its source."""
    span_fields = ", ".join(
        f"{name} bigint" for name in (*TARGET_COLUMNS, *SOURCE_COLUMNS)
    )
    schema = f"{span_fields}, differs boolean, passages array<struct<start bigint, end bigint>>"
    compare = functools.partial(_compare, settings=settings, realign=realign)
    return apply_to_pairs(materialize(pairs), docs, compare, schema)


def _explode_matches(compared_pairs: DataFrame) -> DataFrame:
    return compared_pairs.select("doc_id", "source_id", inline("passages"))


def _merge_matches(matches: DataFrame) -> DataFrame:
    return merge_spans(matches, ["doc_id"], F.min("source_id").alias("source_id"))


@stores_result
def _find_repeated_spans(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    n_bytes = total_text_bytes(docs)
    paired = _pair_with_first_group(docs, n_bytes, settings)
    found = _find_initial_spans(paired, docs, settings)
    multi_pair_buckets = paired.filter("n_groups > 2")
    groups = multi_pair_buckets.select(*_MEMBERS).union(
        multi_pair_buckets.select(*_SOURCES).distinct()
    )
    wave_pairs = max(n_bytes // _BYTES_PER_WAVE_PAIR, _MIN_WAVE_PAIRS)
    return _add_unresolved_group_spans(
        materialize(groups), found, docs, wave_pairs, settings
    )


@stores_result
def _find_initial_spans(
    paired: DataFrame, docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find near-duplicates of each signature's first group, plus all exact duplicates."""
    pairs = _compare_pairs(_merge_candidate_pairs(paired), docs, settings)
    recheck_pairs = pairs.filter("source_id = doc_id OR differs")
    source_spans = recheck_pairs.select("source_id", "source_start", "source_end")
    recheck_spans = recheck_pairs.select("doc_id", "start", "end").union(source_spans)
    exact_matches = _find_exact_match_spans(recheck_spans.distinct(), docs, settings)
    return _merge_matches(_explode_matches(pairs).unionByName(exact_matches))


def _add_unresolved_group_spans(
    groups: DataFrame,
    found: DataFrame,
    docs: DataFrame,
    wave_pairs: int,
    settings: PassageSettings,
) -> DataFrame:
    """Extend `found` with spans that duplicate any earlier group with the same signature.

    A group is resolved once `found` covers its candidate ranges, from `low` to `high`. Unresolved
    groups are compared again starting from the first document, so that groups shared by two
    documents are still merged and verified together. Documents with too many earlier candidates
    fall back to rare-shingle search.
    """
    texts = _extract_excerpts(groups, docs)
    shingles = _find_shared_shingles(texts, settings)
    seen = _filter_seen_shingles(shingles)
    candidate_spans = broadcast_if_small(
        _drop_covered_rows(_find_candidate_spans(texts, seen, settings), found)
    )
    overlapping_groups = groups.join(candidate_spans, "doc_id").filter(
        "start < high AND low < end"
    )
    clipped_bounds = {"low": greatest("low", "start"), "high": least("high", "end")}
    unresolved = _drop_covered_rows(
        overlapping_groups.withColumns(clipped_bounds), found
    )
    if unresolved.isEmpty():
        return found
    groups = _semi_join(groups, unresolved, "signature")
    docs = _semi_join(docs, groups, "doc_id")

    sources = _list_earliest_sources(groups, _SIGNATURE_REACH)
    large_bucket_groups = _filter_by_unchecked_sources(
        unresolved, sources, _SIGNATURE_REACH, "left_semi"
    )
    large_bucket_doc_ids = materialize(large_bucket_groups.select("doc_id").distinct())
    small_bucket_groups = unresolved.join(large_bucket_doc_ids, "doc_id", "left_anti")
    found = _add_spans_from_sources(
        sources, small_bucket_groups, found, docs, wave_pairs, settings
    )
    if large_bucket_doc_ids.isEmpty():
        return found
    texts, seen = (
        _semi_join(df, large_bucket_doc_ids, "doc_id") for df in (texts, seen)
    )
    postings = shingles.join(
        broadcast_if_small(docs.select("doc_id")), "doc_id", "left_semi"
    )
    return _add_remaining_spans(
        texts, seen, postings, found, docs, wave_pairs, settings
    )


def _add_remaining_spans(
    texts: DataFrame,
    seen: DataFrame,
    postings: DataFrame,
    found: DataFrame,
    docs: DataFrame,
    wave_pairs: int,
    settings: PassageSettings,
) -> DataFrame:
    """Extend `found` with all matches in earlier documents that have a `seen` shingle in `postings`."""
    reach = _SHINGLE_REACH
    while not (
        required := _find_required_shingles(texts, seen, found, settings)
    ).isEmpty():
        required_postings = join_summary(
            postings, required.select("signature").distinct(), "signature", "left_semi"
        )
        sources = _list_earliest_sources(
            required_postings.select(*_MEMBERS).distinct(), reach
        )
        found = _add_spans_from_sources(
            sources, required, found, docs, wave_pairs, settings, realign=True
        )
        # Once all documents containing a shingle are checked, no remaining source can share it.
        exhausted = _filter_by_unchecked_sources(required, sources, reach, "left_anti")
        seen = seen.join(exhausted, list(_MEMBERS), "left_anti")
        seen = _semi_join(
            seen,
            _filter_by_unchecked_sources(required, sources, reach, "left_semi"),
            "doc_id",
        )
        reach *= _REACH_GROWTH
    return found


def _filter_by_unchecked_sources(
    members: DataFrame, sources: DataFrame, reach: int, how: str
) -> DataFrame:
    """Keep or drop members whose signature may have earlier documents not listed in `sources`."""
    cutoffs = sources.filter(col("last_rank") == reach).selectExpr(
        "signature AS key", "last_id"
    )
    return members.join(cutoffs, expr("signature = key AND last_id < doc_id"), how)


@stores_result
def _list_earliest_sources(groups: DataFrame, reach: int) -> DataFrame:
    """Collect the groups in each signature's first `reach` documents, batched into array columns."""
    signature_window = Window.partitionBy("signature").orderBy("doc_id")
    first_doc_id = F.first("doc_id").over(
        signature_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        groups.withColumns(
            {"rank": dense_rank().over(signature_window), "crowd": first_doc_id}
        )
        .filter(col("rank") <= reach)
        .groupBy(
            "signature", "crowd", expr(f"rank DIV {_SOURCES_PER_LIST}").alias("part")
        )
        .agg(
            collect_list(struct(*TARGET_COLUMNS)).alias("listed"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.max("rank").alias("last_rank"),
            count("*").alias("n_sources"),
        )
        .withColumns(
            {
                name: col("listed")[field]
                for name, field in zip(SOURCE_COLUMNS, TARGET_COLUMNS)
            }
        )
        .drop("listed", "part")
    )


@stores_result
def _add_spans_from_sources(
    sources: DataFrame,
    unsettled: DataFrame,
    found: DataFrame,
    docs: DataFrame,
    wave_pairs: int,
    settings: PassageSettings,
    realign: bool = False,
) -> DataFrame:
    """Extend `found` with matches against `sources`. All of a document's pairs share one batch."""
    candidates = (
        unsettled.select(*_MEMBERS)
        .join(sources, "signature")
        .filter("first_id < doc_id")
    )
    n_pairs = candidates.agg(F.sum("n_sources")).first()[0] or 0
    n_batches = math.ceil(n_pairs / wave_pairs)
    for batch_id in range(n_batches):
        batch = candidates.filter(
            pmod(xxhash64(lit("wave"), "doc_id"), lit(n_batches)) == batch_id
        )
        pairs = merged_pairs(
            batch.select(*TARGET_COLUMNS, *SOURCE_COLUMNS, "crowd"),
            n_pairs // n_batches,
        )
        found = found.unionByName(
            _verify_candidate_pairs(pairs, docs, settings, realign)
        )
    return _merge_matches(found)


@stores_result
def _verify_candidate_pairs(
    pairs: DataFrame, docs: DataFrame, settings: PassageSettings, realign: bool
) -> DataFrame:
    return _merge_matches(
        _explode_matches(_compare_pairs(pairs, docs, settings, realign))
    )


@stores_result
def _semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    return join_summary(rows, others.select(key).distinct(), key, "left_semi")


@stores_result
def _drop_covered_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Drop rows whose byte range from `low` to `high` is contained in a merged span in `found`."""
    spans = found.select("doc_id", "start", "end").toDF(
        "found_id", "found_start", "found_end"
    )
    is_covered = expr("doc_id = found_id AND found_start <= low AND high <= found_end")
    return rows.join(spans, is_covered, "left_anti")


@stores_result
def _extract_excerpts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    return with_span_text(materialize(merge_spans(groups, ["doc_id"])), docs)


def _shingle_records(chunk: Chunk, tokens: Tokens, size: int) -> np.ndarray:
    """Build `_SHINGLES` records, with each shingle as the signature of the span bounding its matches.

    `excerpt` is the excerpt's start offset, and `place` is the shingle's index within the excerpt.
    """
    rows = arrays.segment_ids(tokens.counts)
    row_offsets = arrays.lengths_to_offsets(tokens.counts)
    first, last = token_chain_bounds(tokens.hashes, tokens.counts, size)
    excerpt_starts = chunk.rows["start"].to_numpy()[rows]
    shift = excerpt_starts - chunk.offsets[rows]
    padding = _WINDOWS_AROUND * size
    starts = tokens.starts[np.maximum(first - padding, row_offsets[rows])] + shift
    ends = tokens.ends[np.minimum(last + padding, row_offsets[rows + 1] - 1)] + shift
    members = tokens.hashes.view(np.int64), chunk.doc_ids[rows], starts, ends
    positions = arrays.concat_ranges(0, tokens.counts)
    min_distinct = min_distinct_tokens(first, tokens.counts, size)
    return np.stack([*members, excerpt_starts, positions, min_distinct])


@stores_result
def _find_shared_shingles(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    def extract_records(chunk: Chunk) -> np.ndarray:
        return _shingle_records(
            chunk, chunk.words().shingles(settings.width), settings.min_tokens
        )

    expected_records = (
        texts.agg(expr("sum(end - start)")).first()[0] or 0
    ) / _BYTES_PER_WORD
    return find_duplicate_key_records(
        texts, extract_records, _SHINGLES, expected_records
    )


def _filter_seen_shingles(shingles: DataFrame) -> DataFrame:
    """Keep shingles that occur in an earlier document, with `frequency` and minimum `variety`."""
    summary = shingles.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"),
        count("*").alias("frequency"),
        F.min("variety").alias("variety"),
    )
    return join_summary(shingles.drop("variety"), summary, "signature").filter(
        "source_id < doc_id"
    )


def _attach_seen_shingles(
    texts: DataFrame, seen: DataFrame, value_col: Column
) -> DataFrame:
    """Return excerpts that have seen shingles, with a `seen` array of `value_col` per shingle."""
    by_excerpt = seen.groupBy("doc_id", col("excerpt").alias("start"))
    return texts.join(
        by_excerpt.agg(collect_list(value_col).alias("seen")), ["doc_id", "start"]
    )


@stores_result
def _find_required_shingles(
    texts: DataFrame, seen: DataFrame, found: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the `_MEMBERS` of rare shingles, one of which a source must contain to extend `found`."""

    def build_mask(
        excerpt_tokens: Tokens,
        seen_shingles: pa.StructArray,
        found_spans: pa.StructArray,
    ) -> np.ndarray:
        positions, *stats = (field.to_numpy() for field in seen_shingles.flatten())
        frequency, min_distinct = np.zeros((2, len(excerpt_tokens.hashes)), np.int64)
        frequency[positions], min_distinct[positions] = stats
        starts, ends = (field.to_numpy() for field in found_spans.flatten())
        span_ids = np.searchsorted(starts, excerpt_tokens.starts, "right") - 1
        span_ids[excerpt_tokens.ends > np.append(ends, 0)[span_ids]] = -1
        return mark_required_tokens(
            excerpt_tokens.hashes,
            frequency,
            min_distinct,
            span_ids,
            size,
            settings.threshold,
        )

    def select_required(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            tokens = chunk.words().shingles(settings.width)
            rows = zip(
                _iter_excerpt_tokens(chunk, tokens),
                chunk.rows["seen"],
                chunk.rows["cuts"],
            )
            is_required = np.concatenate(
                [
                    build_mask(excerpt, shingles.values, spans.values)
                    for excerpt, shingles, spans in rows
                ]
            )
            members = _shingle_records(chunk, tokens, size)[
                : len(_MEMBERS), is_required
            ]
            yield pa.record_batch(list(np.unique(members, axis=1)), _MEMBERS)

    size = settings.min_tokens
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    doc_spans = found.join(texts, "doc_id", "left_semi")
    annotated_excerpts = (
        _attach_seen_shingles(texts, seen, struct("place", "frequency", "variety"))
        .join(
            doc_spans.groupBy("doc_id").agg(sorted_spans.alias("cuts")),
            "doc_id",
            "left",
        )
        .withColumn("cuts", coalesce("cuts", array()))
    )
    return map_chunks(
        annotated_excerpts,
        select_required,
        ", ".join(f"{name} bigint" for name in _MEMBERS),
    )


@stores_result
def _find_candidate_spans(
    texts: DataFrame, seen: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the spans, from `low` to `high`, outside which no group can duplicate an earlier one.

    The spans are derived from shingles that occur in any earlier document. This avoids comparing
    copies of a common passage with each other just because their surrounding words differ.
    """

    def compute_bounds(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            tokens = chunk.words().shingles(settings.width)
            masks = [
                mark_candidate_tokens(
                    hashes, positions.values.to_numpy(), size, settings.threshold
                )
                for hashes, positions in zip(
                    _split_hashes_by_row(tokens), chunk.rows["seen"]
                )
            ]
            rows, *bounds = _find_marked_passages(
                chunk, tokens, np.concatenate(masks), size
            )
            yield pa.record_batch(
                [chunk.doc_ids[rows], *bounds], ["doc_id", "low", "high"]
            )

    size = settings.min_tokens
    schema = "doc_id bigint, low bigint, high bigint"
    return map_chunks(
        _attach_seen_shingles(texts, seen, col("place")), compute_bounds, schema
    )


def _find_exact_match_spans(
    spans: DataFrame, docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find exact matches of `min_words` consecutive words between any two documents in `spans`."""

    def extract_records(chunk: Chunk) -> np.ndarray:
        ngrams = chunk.words().shingles(settings.min_words)
        rows = arrays.segment_ids(ngrams.counts)
        starts = (
            ngrams.starts + (chunk.rows["start"].to_numpy() - chunk.offsets[:-1])[rows]
        )
        keys = ngrams.hashes.view(np.int64)
        return np.stack(
            [keys, chunk.doc_ids[rows], starts, ngrams.ends - ngrams.starts]
        )

    merged = materialize(merge_spans(spans, ["doc_id"]))
    expected_records = (
        merged.agg(expr("sum(end - start)")).first()[0] or 0
    ) / _BYTES_PER_WORD
    shared_ngrams = materialize(
        find_duplicate_key_records(
            with_span_text(merged, docs), extract_records, _GROUPS, expected_records
        )
    )
    first_docs = shared_ngrams.groupBy("signature").agg(
        F.min("doc_id").alias("source_id")
    )
    duplicates = join_summary(shared_ngrams, first_docs, "signature").filter(
        "source_id < doc_id"
    )
    return duplicates.withColumn("end", col("start") + col("size")).select(*_MATCHES)


def _split_hashes_by_row(tokens: Tokens) -> list[np.ndarray]:
    return np.split(tokens.hashes, np.cumsum(tokens.counts)[:-1])


def _iter_excerpt_tokens(chunk: Chunk, tokens: Tokens) -> Iterator[Tokens]:
    """Yield the tokens of each excerpt, with byte offsets relative to its document."""
    shifts = chunk.rows["start"].to_numpy() - chunk.offsets[:-1]
    for shift, (lo, hi) in zip(
        shifts, itertools.pairwise(arrays.lengths_to_offsets(tokens.counts))
    ):
        starts = tokens.starts[lo:hi] + shift
        ends = tokens.ends[lo:hi] + shift
        yield Tokens(tokens.hashes[lo:hi], starts, ends, np.array([hi - lo]))


def _compare(
    pairs: pa.Table, excerpts: Chunk, settings: PassageSettings, realign: bool
) -> pa.Table:
    """Shingle the excerpts once, then align the target and source spans of the pairs in batches."""
    tokens = excerpts.words().shingles(settings.width)
    data = excerpts.data.tobytes()
    target, source = (
        locate_spans(excerpts, pairs.select(columns))
        for columns in (TARGET_COLUMNS, SOURCE_COLUMNS)
    )
    bounds = zip(*(offsets.tolist() for offsets in (*target, *source)))
    differs = pa.array(
        (
            data[start:end] != data[src_start:src_end]
            for start, end, src_start, src_end in bounds
        ),
        pa.bool_(),
    )

    eligible_indices = np.flatnonzero(
        pairs["source_id"].to_numpy() < pairs["doc_id"].to_numpy()
    )
    pair_sizes = pa.array(
        (target[1] - target[0] + source[1] - source[0])[eligible_indices]
    )
    matches = [np.empty((3, 0), np.int64)]
    size = settings.min_tokens
    for batch_slice in slice_by_size(pair_sizes, CHUNK_BYTES):
        batch_indices = eligible_indices[batch_slice]
        target_tokens, source_tokens = (
            _tokens_in_ranges(tokens, starts[batch_indices], ends[batch_indices])
            for starts, ends in (target, source)
        )
        token_arrays = (
            target_tokens.hashes,
            target_tokens.counts,
            source_tokens.hashes,
            source_tokens.counts,
        )
        mask = mark_repeated_tokens_batch(
            *token_arrays, size, settings.threshold, realign
        )
        rows, *match_bounds = _find_marked_runs(target_tokens, mask, size)
        matches.append(np.stack([batch_indices[rows], *match_bounds]))

    rows, *match_bounds = np.hstack(matches)
    shift = (pairs["start"].to_numpy() - target[0])[rows]
    spans = pa.StructArray.from_arrays(
        [offsets + shift for offsets in match_bounds], ["start", "end"]
    )
    passages = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(pairs) + 1)), spans
    )
    compared_pairs = pairs.select([*TARGET_COLUMNS, *SOURCE_COLUMNS]).append_column(
        "differs", differs
    )
    return compared_pairs.append_column("passages", passages)


def _tokens_in_ranges(tokens: Tokens, starts: np.ndarray, ends: np.ndarray) -> Tokens:
    """Return the tokens contained in each byte range."""
    first_indices = np.searchsorted(tokens.starts, starts)
    counts = np.searchsorted(tokens.ends, ends, "right") - first_indices
    indices = arrays.concat_ranges(first_indices, counts)
    return Tokens(
        tokens.hashes[indices], tokens.starts[indices], tokens.ends[indices], counts
    )


def _find_marked_passages(
    chunk: Chunk, tokens: Tokens, mask: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and document-relative bounds of each run of `min_tokens` or more marked tokens."""
    rows, starts, ends = _find_marked_runs(tokens, mask, min_tokens)
    shift = (chunk.rows["start"].to_numpy() - chunk.offsets[:-1])[rows]
    return rows, starts + shift, ends + shift


def _find_marked_runs(
    tokens: Tokens, mask: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and chunk-relative bounds of each run of `min_tokens` or more marked tokens."""
    rows = arrays.segment_ids(tokens.counts)
    first_indices = np.flatnonzero(arrays.mark_run_starts(rows, mask))
    run_lengths = np.diff(first_indices, append=len(rows))
    is_passage = mask[first_indices] & (run_lengths >= min_tokens)
    first_indices, last_indices = (
        first_indices[is_passage],
        (first_indices + run_lengths - 1)[is_passage],
    )
    return rows[first_indices], tokens.starts[first_indices], tokens.ends[last_indices]
