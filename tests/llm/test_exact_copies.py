"""Test streaming exact deduplication against a reference that groups by text instead of digest."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from erapanel.llm.exact_copies import StreamingDeduplicator, find_copies
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text, texts_by_id
from tests.support import assert_same_rows

LONG = random_text(100_000, 1)
TEXTS = [
    "a b",
    "ab",
    " a\tb",
    "a  b",
    "ba",
    "AB",
    "a b",
    "é😀",
    "é 😀",
    LONG,
    LONG + "x",
    LONG,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate([*TEXTS, *["the same line"] * 300])]


def write_input_file(directory: Path, name: str, rows: list) -> None:
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), directory / f"{name}.parquet"
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    result_df = find_copies(create_corpus_df(spark, ROWS))
    assert_same_rows(
        result_df.drop("digest"), plain.find_exact_duplicates(texts_by_id(ROWS))
    )


def test_state_survives_restart_and_hash_collisions_drop_no_rows(unbroadcast, tmp_path):
    first_batch = [(5, "a b"), (6, "cd"), (7, None), (None, "ab")]
    second_batch = [(1, "ab"), (2, " c d"), (3, "ef"), (5, "a b"), (8, "")]
    source_dir = tmp_path / "arriving files"

    def weak_digest(content):
        return length(content).cast("string")

    for name, rows in (("first", first_batch), ("later", second_batch)):
        write_input_file(source_dir, name, rows)
        deduplicator = StreamingDeduplicator(
            unbroadcast, str(source_dir), str(tmp_path / "state"), weak_digest
        )
        query = deduplicator.start()
        query.awaitTermination()
    assert_same_rows(
        deduplicator.verdicts().drop("digest"),
        plain.find_exact_duplicates(texts_by_id(first_batch + second_batch)),
    )
    assert {row.first_id for row in deduplicator.decisions().collect()} == {5, 7}
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == 2 and any(
        "rocksdb" in name for name in state.customMetrics
    )


def test_stream_fails_when_digest_match_cannot_be_verified(unbroadcast, tmp_path):
    deduplicator = StreamingDeduplicator(
        unbroadcast, str(tmp_path / "in"), str(tmp_path / "state")
    )
    write_input_file(tmp_path / "in", "first", [(0, "other"), (1, "text")])
    deduplicator.start().awaitTermination()
    write_input_file(tmp_path / "in", "first", [(0, "other")])
    write_input_file(tmp_path / "in", "later", [(2, "text")])
    with pytest.raises(StreamingQueryException, match="A text is gone"):
        deduplicator.start().awaitTermination()
