"""Exact n-gram Jaccard similarity self-join, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives the overlap of every
document pair. At threshold t, sets of sizes m and n match if their overlap is at least
(m + n) t / (1 + t), which implies an overlap of at least t n. The product is pruned without losing
any matches:

- Identical rows are deduplicated, and identical columns are merged into one weighted column.
- Single-entry columns are dropped, as are rows left with fewer than t n entries.
- Prefix filtering: with columns ordered from rare to common, each of two matching rows has at least
  t n entries at or after their first shared column. The columns that qualify form a row's prefix.

Columns with the same minimum document ID form a block, and each row is assigned to the blocks in
its prefix. Large blocks are split into tiles of bounded size. For each row, a tile emits a match
count and the minimum document ID reachable within the tile, so pairs are never materialized as
DataFrame rows.
"""

import functools
import hashlib
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from erapanel.llm.arrays import mark_run_starts, lengths_to_offsets, segment_ids
from erapanel.llm.chunks import Chunk, map_chunks
from erapanel.llm.components import connected_components
from erapanel.llm.corpus import documents, lookup_documents
from erapanel.llm.shards import find_duplicate_key_records
from erapanel.llm.staging import join_summary, broadcast_if_small, stores_result
from erapanel.llm.tiles import IncidenceMatrix, weighted_overlaps, label_components
from erapanel.runtime.workspace import materialize

# Approximate limits on the rows and matrix entries in a band (one side of a tile).
BAND_ROWS = 1024
BAND_ENTRIES = 2**19


@stores_result
def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by matching shingle sets with Jaccard similarity of at least `threshold`.

    A shingle is `width` consecutive ASCII-lowercased words, or all the words of a shorter text, and
    is identified by a 64-bit hash. Returns each `doc_id` with its distinct shingle count
    (`n_shingles`), the minimum ID in its connected component (`component_id`) and its number of
    matches (`n_links`).

    Counting matches is distributed across tasks, but is quadratic in the size of a near-duplicate
    cluster. If `count_links` is false, `n_links` is omitted and the same components are found
    without comparing rows that are already known to be connected.

    Texts that are null or have no words match nothing. IDs are handled as in `documents`, and an
    empty corpus returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    docs = documents(docs)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    set_summaries = materialize(_summarize_shingle_sets(docs, width))
    distinct_sets = materialize(
        set_summaries.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    total_shingles = set_summaries.agg(F.sum("n_shingles")).first()[0] or 0
    matrix_rows = _build_matrix_rows(
        _shared_incidence_entries(docs, width, total_shingles),
        distinct_sets,
        min_similarity,
    )
    members = matrix_rows.withColumn("block", explode("blocks"))
    edges = (
        _multiply_blocks(members, lit(True), min_similarity)
        if count_links
        else _find_spanning_edges(members, min_similarity)
    )
    results_by_digest = (
        distinct_sets.join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(_component_roots(edges), "doc_id", "left")
        .select(
            "digest",
            coalesce("root", "doc_id").alias("root"),
            (col("copies") - 1 + zeroifnull("links")).alias("links"),
        )
    )
    result = join_summary(set_summaries, results_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum ID in each `jaccard_join` component, preserving all columns."""
    components = jaccard_join(docs, width=width, threshold=threshold, count_links=False)
    return lookup_documents(docs, components.filter("doc_id = component_id"))


def _shingle_sets(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes and the row index of each hash."""
    shingles = chunk.words().shingles(width)
    for start, end in itertools.pairwise(lengths_to_offsets(shingles.counts)):
        shingles.hashes[start:end].sort()
    row_idx = segment_ids(shingles.counts)
    is_first = mark_run_starts(shingles.hashes, row_idx)
    return shingles.hashes[is_first].view(np.int64), row_idx[is_first]


def _summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def summarize_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            shingles, row_idx = _shingle_sets(chunk, width)
            sizes = np.bincount(row_idx, minlength=len(chunk.rows))
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            digests = [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {"doc_id": chunk.doc_ids, "n_shingles": sizes, "digest": digests}
            )

    return map_chunks(
        docs, summarize_chunks, "doc_id bigint, n_shingles bigint, digest binary"
    )


def _incidence_entries(chunk: Chunk, width: int) -> np.ndarray:
    shingles, row_idx = _shingle_sets(chunk, width)
    return np.stack([shingles, chunk.doc_ids[row_idx]])


@stores_result
def _shared_incidence_entries(docs: DataFrame, width: int, expected: int) -> DataFrame:
    """Return the incidence matrix entries for shingles that occur in more than one document."""
    extract_entries = functools.partial(_incidence_entries, width=width)
    return find_duplicate_key_records(
        docs, extract_entries, ["shingle", "doc_id"], expected
    )


@stores_result
def _build_matrix_rows(
    entries: DataFrame, classes: DataFrame, least: Fraction
) -> DataFrame:
    """Return the distinct candidate rows with their `columns`, `weights` and prefix `blocks`.

    `classes` has one row per distinct shingle set, and `least` is the similarity threshold.
    """

    def meets_min_overlap(overlap: Column) -> Column:
        return overlap * least.denominator >= col("n_shingles") * least.numerator

    entry_counts = (
        entries.groupBy("doc_id").count().join(classes.drop("digest"), "doc_id")
    )
    candidates = broadcast_if_small(
        materialize(entry_counts.filter(meets_min_overlap(col("count"))))
    )
    entries = entries.join(candidates, "doc_id", "left_semi")
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("block"),
        bit_xor(xxhash64("doc_id")).alias("column"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "column")
    return (
        join_summary(entries, shingle_stats.filter("holders > 1"), "shingle")
        .groupBy("doc_id", "column", "holders", "block")
        .agg(count("*").alias("weight"))
        .join(candidates, "doc_id")
        .withColumn(
            "in_prefix", meets_min_overlap(F.sum("weight").over(frequency_window))
        )
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("cells"),
            collect_set(when(col("in_prefix"), col("block"))).alias("blocks"),
        )
        .filter("size(blocks) > 0")
        .withColumns({"columns": col("cells.column"), "weights": col("cells.weight")})
        .drop("cells")
    )


def _band_count(predicate: Column) -> Column:
    """Return an aggregate for the number of bands needed by a block's rows matching `predicate`."""
    n_entries = F.sum(when(predicate, size("columns")))
    return ceil(greatest(count_if(predicate) / BAND_ROWS, n_entries / BAND_ENTRIES))


@stores_result
def _multiply_blocks(members: DataFrame, is_open: Column, least: Fraction) -> DataFrame:
    """Multiply each block's `is_open` rows by all of its rows and return the edges from each tile.

    Rows are hash-partitioned into bands, with open rows in the lowest-numbered bands, and then
    replicated to every tile that includes their band.
    """
    block_sizes = members.groupBy("block").agg(
        count("*").alias("n_rows"),
        _band_count(is_open).alias("n_open"),
        _band_count(~is_open).alias("n_closed"),
    )
    n_open = col("n_open")
    n_closed = col("n_closed")
    doc_hash = xxhash64("doc_id")
    band = when(is_open, pmod(doc_hash, n_open)).otherwise(
        n_open + pmod(doc_hash, n_closed)
    )
    n_paired_bands = when(is_open, n_open + n_closed).otherwise(n_open)
    return (
        join_summary(members, block_sizes.filter("n_rows > 1 AND n_open > 0"), "block")
        .withColumn("band", band)
        .withColumn("other", explode(sequence(lit(0), n_paired_bands - 1)))
        .select(
            "block",
            F.least("band", "other").alias("low"),
            greatest("band", "other").alias("high"),
            "band",
            "doc_id",
            "n_shingles",
            "copies",
            "columns",
            "weights",
            F.filter("blocks", lambda block: block < col("block")).alias(
                "earlier_blocks"
            ),
        )
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, least),
            "doc_id long, reaches long, links long",
        )
    )


def _component_roots(found: DataFrame) -> DataFrame:
    return connected_components(found.drop("links")).withColumnRenamed("node", "doc_id")


def _find_spanning_edges(members: DataFrame, least: Fraction) -> DataFrame:
    """Find enough edges to determine the exact connected components.

    The first pass multiplies one pivot band per block by all of the block's rows, which connects
    most of a large near-duplicate cluster. The second pass compares the remaining rows, skipping
    pairs that are both already in the block's largest component.
    """
    band_counts = members.groupBy("block").agg(_band_count(lit(True)).alias("n_bands"))
    members = join_summary(members, band_counts.filter("n_bands > 1"), "block", "left")
    is_pivot = zeroifnull(pmod(xxhash64("doc_id", "block"), "n_bands")) == 0
    edges = _multiply_blocks(members, is_pivot, least)
    remaining = members.filter(~is_pivot)
    if remaining.isEmpty():
        return edges
    remaining = remaining.join(_component_roots(edges), "doc_id", "left")
    remaining = materialize(remaining.withColumn("root", coalesce("root", "doc_id")))
    component_sizes = remaining.groupBy("block", "root").count()
    largest_components = component_sizes.groupBy("block").agg(
        max_by("root", "count").alias("largest")
    )
    is_outside_largest = col("root") != col("largest")
    return edges.union(
        _multiply_blocks(
            join_summary(remaining, largest_components, "block"),
            is_outside_largest,
            least,
        )
    )


def _find_tile_edges(tile: pa.Table, least: Fraction) -> pa.Table:
    """Multiply a tile's two bands. A pair that shares several blocks counts only in the first."""
    tile = tile.sort_by("doc_id")
    doc_id, n_shingles, copies, band, low, high = (
        tile[name].to_numpy()
        for name in ("doc_id", "n_shingles", "copies", "band", "low", "high")
    )
    left = np.flatnonzero(band == low)
    right = np.flatnonzero(band == high)

    def compute_overlaps(*col_names: str) -> np.ndarray:
        sides = (tile.select(col_names).take(side).columns for side in (left, right))
        return weighted_overlaps(*itertools.starmap(IncidenceMatrix.of, sides))

    scaled_min_overlap = least.numerator * np.add.outer(
        n_shingles[left], n_shingles[right]
    )
    is_match = (
        compute_overlaps("columns", "weights") * (least.numerator + least.denominator)
        >= scaled_min_overlap
    )
    is_match &= compute_overlaps("earlier_blocks") == 0
    src, dst = np.nonzero(np.triu(is_match, 1) if low[0] == high[0] else is_match)
    src, dst = left[src], right[dst]
    match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    root_ids = doc_id[label_components(len(tile), src, dst)]
    edges = pa.table(
        {"doc_id": doc_id, "reaches": root_ids, "links": match_counts.astype(np.int64)}
    )
    return edges.filter(match_counts > 0)
