"""Build pairs of spans from two documents and join them with their text.

A cluster of similar spans (the `crowd` column) has far more pairs than members, so pairs hold only
ids and offsets. Each cluster's pairs are partitioned into tiles, and a text is shuffled once to
each tile that needs it.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64

from erapanel.llm import arrays
from erapanel.llm.chunks import Chunk, prepare_workers
from erapanel.llm.spans import excerpt, merge_spans
from erapanel.llm.staging import broadcast_if_small
from erapanel.runtime.workspace import materialize

# Approximate text size per side of a tile, and per UDF call across all of its tiles.
TILE_BYTES = 2**17
_TEXT_BATCH_BYTES = 2**20
_PAIR_BATCH_SIZE = 2**19

TARGET_COLUMNS = ("doc_id", "start", "end")
SOURCE_COLUMNS = ("source_id", "source_start", "source_end")
PAIR_COLUMNS = (*TARGET_COLUMNS, *SOURCE_COLUMNS, "crowd")


def with_span_text(spans_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text`, the bytes of `doc_id` from `start` to `end`, to a materialized span table."""
    hinted_df = broadcast_if_small(spans_df)
    if hinted_df is spans_df:
        # A shuffle hash join avoids sorting the texts, which would spill a second copy of them.
        hinted_df = spans_df.hint("shuffle_hash")
    texts_df = docs.select("doc_id", col("text").cast("binary"))
    span_text = excerpt(col("text"), col("start"), col("end"))
    return texts_df.join(hinted_df, "doc_id").select(
        *spans_df.columns, span_text.alias("text")
    )


def merged_pairs(listed: DataFrame, n_pairs: int) -> DataFrame:
    """Pair spans with their sources in earlier documents, and merge overlapping pairs.

    `listed` has the `PAIR_COLUMNS`, where the `SOURCE_COLUMNS` are arrays with about `n_pairs`
    elements in total. Pairs are merged if they link the same two documents and their target spans
    overlap or are adjacent.
    """
    sharded_df = listed.withColumn(
        "shard", _hash_shard(listed, n_pairs / _PAIR_BATCH_SIZE, "doc_id")
    )
    schema = ", ".join(f"{name} bigint" for name in PAIR_COLUMNS)
    return sharded_df.groupBy("shard").applyInArrow(_merge_pairs, schema)


def _merge_pairs(listed: pa.Table) -> pa.Table:
    listed = listed.sort_by([(name, "ascending") for name in TARGET_COLUMNS])
    rows = arrays.segment_ids(pc.list_value_length(listed["source_id"]).to_numpy())
    sources = [pc.list_flatten(listed[name]).to_numpy() for name in SOURCE_COLUMNS]
    order = np.flatnonzero(sources[0] < listed["doc_id"].to_numpy()[rows])
    order = order[np.argsort(sources[0][order], kind="stable")]
    source_id, source_start, source_end = (column[order] for column in sources)
    doc_id, start, end, cluster_id = (
        listed[name].to_numpy()[rows[order]] for name in (*TARGET_COLUMNS, "crowd")
    )

    is_run_start = arrays.mark_run_starts(source_id, doc_id)
    group_offsets = np.cumsum(is_run_start) << 32
    is_run_start[1:] = (group_offsets + start)[1:] > np.maximum.accumulate(
        group_offsets + end
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    source_start, cluster_id = (
        np.minimum.reduceat(column, run_starts) for column in (source_start, cluster_id)
    )
    source_end, end = (
        np.maximum.reduceat(column, run_starts) for column in (source_end, end)
    )
    targets = doc_id[run_starts], start[run_starts], end
    return pa.table(
        [*targets, source_id[run_starts], source_start, source_end, cluster_id],
        PAIR_COLUMNS,
    )


def apply_to_pairs(
    pairs: DataFrame,
    docs: DataFrame,
    work: Callable[[pa.Table, Chunk], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `work` to each shard of `pairs`, along with the excerpts that contain its spans.

    `pairs` is a materialized table with the `PAIR_COLUMNS`. Pairs that are likely to share documents
    should have the same `crowd`, which affects only performance. Use `locate_spans` to find a span
    in the excerpts.
    """

    def process_shard(shard_pairs: pa.Table, excerpts: pa.Table) -> pa.Table:
        sorted_excerpts = excerpts.sort_by(
            [(name, "ascending") for name in TARGET_COLUMNS]
        )
        return work(
            shard_pairs, Chunk.of(pa.concat_batches(sorted_excerpts.to_batches()))
        )

    prepare_workers(docs.sparkSession)
    tiled_df = _assign_tile_shards(pairs)
    spans_df = tiled_df.select("shard", *TARGET_COLUMNS).union(
        tiled_df.select("shard", *SOURCE_COLUMNS)
    )
    excerpts_df = with_span_text(
        materialize(merge_spans(spans_df, ["shard", "doc_id"])), docs
    )
    return (
        tiled_df.groupBy("shard")
        .cogroup(excerpts_df.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def locate_spans(excerpts: Chunk, spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Map (document id, start, end) spans to start and end offsets in `excerpts.data`."""
    doc_ids, starts, ends = (column.to_numpy() for column in spans.columns)
    excerpt_doc_ids = excerpts.doc_ids
    excerpt_starts = excerpts.rows["start"].to_numpy()
    excerpt_keys = (
        np.searchsorted(excerpt_doc_ids, excerpt_doc_ids) << 32
    ) + excerpt_starts
    rows = (
        np.searchsorted(
            excerpt_keys,
            (np.searchsorted(excerpt_doc_ids, doc_ids) << 32) + starts,
            "right",
        )
        - 1
    )
    shift = excerpts.offsets[rows] - excerpt_starts[rows]
    return starts + shift, ends + shift


def _assign_tile_shards(pairs: DataFrame) -> DataFrame:
    """Assign a `shard` per tile: one target bucket and one source bucket of a cluster's documents."""
    side_dfs = [
        pairs.select("crowd", lit(side is TARGET_COLUMNS), *side).toDF(
            "crowd", "is_own", *TARGET_COLUMNS
        )
        for side in (TARGET_COLUMNS, SOURCE_COLUMNS)
    ]
    cluster_sizes_df = materialize(
        DataFrame.union(*side_dfs)
        .groupBy("crowd", "is_own", "doc_id")
        .agg(expr("least(sum(end - start), max(end) - min(start)) AS size"))
        .groupBy("crowd")
        .agg(
            expr("sum(if(is_own, size, 0)) AS own"),
            expr("sum(if(is_own, 0, size)) AS other"),
        )
    )
    n_target_buckets, n_source_buckets = (
        ceil(col(side) / TILE_BYTES) for side in ("own", "other")
    )
    shuffle_bytes = F.sum(
        col("own") * n_source_buckets + col("other") * n_target_buckets
    )
    min_shards = (
        cluster_sizes_df.agg(shuffle_bytes).first()[0] or 0
    ) / _TEXT_BATCH_BYTES
    buckets = pmod(xxhash64("doc_id"), n_target_buckets), pmod(
        xxhash64("source_id"), n_source_buckets
    )
    joined_df = pairs.join(broadcast_if_small(cluster_sizes_df), "crowd")
    return joined_df.select(
        *TARGET_COLUMNS,
        *SOURCE_COLUMNS,
        _hash_shard(pairs, min_shards, "crowd", *buckets).alias("shard"),
    )


def _hash_shard(df: DataFrame, min_shards: float, *keys: str | Column) -> Column:
    """Hash `keys` to a shard id, using at least `min_shards` and at least one per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*keys), lit(max(math.ceil(min_shards), n_partitions)))
