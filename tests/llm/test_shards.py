"""Tests for sharded duplicate key detection and the helpers that limit broadcast size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from erapanel.llm import shards, staging
from erapanel.llm.chunks import prepare_workers
from erapanel.llm.frequencies import build_frequency_filter
from erapanel.runtime.limits import create_local_df
from tests.support import assert_same_rows


@pytest.mark.parametrize("fan_out", [shards.MAX_FAN_OUT, 2])
def test_routes_records_to_correct_shard_for_any_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    layout = shards.ShardLayout.of(spark, 11)
    keys = np.arange(-500, 500) << 40
    batches = [
        layout.parcels(chunk[None], layout.choose(chunk)) for chunk in np.split(keys, 5)
    ]
    assert max(map(len, batches)) <= fan_out
    prepare_workers(spark)
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    sums_df = layout.apply(
        packed_df, lambda records: records.sum(axis=1, keepdims=True), ["total"]
    )
    assert_same_rows(
        sums_df, [(keys[layout.choose(keys) == shard].sum(),) for shard in range(11)]
    )


def test_hot_key_is_spread_across_shards_independently_of_row_order(spark, monkeypatch):
    def extract_records(chunk) -> np.ndarray:
        keys = np.where(chunk.doc_ids % 3 == 0, -1, chunk.doc_ids % 8991)
        return np.stack([keys, chunk.doc_ids])

    def find_duplicates(sort_expr: str):
        ids_df = spark.range(0, 9000, 1, 2).sortWithinPartitions(expr(sort_expr))
        docs_df = ids_df.selectExpr("id AS doc_id", "'' AS text")
        return shards.find_duplicate_key_records(
            docs_df, extract_records, ["key", "doc_id"], 9000
        )

    expected = [n for n in range(9000) if n % 3 == 0 or n % 8991 < 9]
    assert sorted(row.doc_id for row in find_duplicates("id").collect()) == expected
    monkeypatch.setattr(
        shards.ShardLayout, "apply", lambda self, packed_df, *_: packed_df
    )
    assert_same_rows(find_duplicates("id"), find_duplicates("hash(id)"))
    shard_sizes = [
        size
        for _, size in find_duplicates("id").groupBy("shard").sum("n_records").collect()
    ]
    assert max(shard_sizes) < 1.2 * np.mean(shard_sizes)


def test_frequency_filter_respects_row_limit(spark):
    counts_df = create_local_df(
        spark, [(count,) for count in (900, 50, 50, 3, 1)], "count bigint"
    )
    assert [
        counts_df.filter(build_frequency_filter(counts_df, n)).count()
        for n in (0, 2, 3, 5)
    ] == [0, 1, 3, 5]


def test_table_with_few_large_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 100)
    small_df, large_df = (
        spark.range(2).select(lit("x" * length)) for length in (10, 60)
    )
    assert staging.broadcast_if_small(small_df) is not small_df
    assert staging.broadcast_if_small(large_df) is large_df


def test_sample_by_hash_matches_full_sort(spark):
    df = spark.range(20_000)
    hash_col = xxhash64("id")
    assert staging.sample_by_hash(df, hash_col, 50).collect() == df.orderBy(
        hash_col
    ).take(50)
