"""Exact deduplication with stateful streaming.

Texts are duplicates if they are equal after removing all whitespace. For each digest, a streaming
aggregation stores the ID and location (file and row index) of the first document seen with it. The
state is kept in RocksDB, contains no text and never expires. When a later document matches a known
digest, both texts are read back and compared in full, so a hash collision never drops a row.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    min_by,
    raise_error,
    replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from erapanel.llm.corpus import WHITESPACE, documents, lookup_documents, text_or_empty
from erapanel.llm.staging import join_summary, broadcast_if_small, stores_result
from erapanel.runtime import files
from erapanel.runtime.workspace import (
    ScratchTable,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from erapanel.streaming import running

# If a batch's matches span at most this many files, read only those; otherwise scan all of them.
MAX_LISTED_FILES = 10_000

_DECISION_SCHEMA = "doc_id bigint, n_chars int, digest string, first_id bigint, collided boolean, content string"
_DEDUP_KEY = ["digest", "collided", "content"]


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return functools.reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def _place() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("place")


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Finds exact duplicates across all documents that arrive as Parquet files in `source`.

    `folder` stores the checkpoint and decisions, so a new stream on the same folder resumes where
    the last one stopped. Source files must not be changed or removed, because they are reread to
    verify digest matches. Rows with a null ID are dropped. Null texts are treated as empty and are
    therefore duplicates of each other.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    schema: str = "doc_id bigint, text string"

    def start(
        self, *, every: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Process all available files and, if `every` is set, keep polling at that interval."""
        stream = running.read_parquet_stream(
            self.spark, self.source, self.schema, files_per_batch
        )
        doc_metadata = struct(
            current_timestamp().alias("batch_time"),
            col("doc_id").cast("bigint").alias("doc_id"),
            _place(),
            length(text_or_empty()).alias("n_chars"),
        )
        # Both branches of the union reuse this shuffle, so each text is hashed only once.
        incoming = (
            stream.filter("doc_id IS NOT NULL")
            .select(
                self.digest(remove_whitespace(text_or_empty())).alias("digest"),
                doc_metadata.alias("own"),
            )
            .repartition("own")
        )
        first_seen = incoming.groupBy("digest").agg(F.min("own").alias("first"))
        updates = incoming.unionByName(first_seen, allowMissingColumns=True)
        writer = updates.writeStream.outputMode("update").foreachBatch(self._decide)
        return running.start(self.spark, writer, f"{self.folder}/checkpoint", every)

    @scratch_scope()
    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's digest matches and idempotently write a decision per input row."""
        staged_batch = ScratchTable(batch)
        # Read through the main session: the stream's session disables AQE, and thus skew handling.
        updates = self.spark.read.schema(staged_batch.for_scope().schema).parquet(
            staged_batch.path
        )
        first_seen = updates.filter("first IS NOT NULL").drop("own")
        incoming = updates.filter("own IS NOT NULL").drop("first")
        incoming = materialize(incoming.join(broadcast_if_small(first_seen), "digest"))
        is_match = col("own.place") != col("first.place")
        verified = self._compare(
            incoming.filter(is_match).select(
                "own.place", col("first.place").alias("first_place")
            )
        )
        missing_text_error = raise_error(
            concat(lit("A text is gone from "), "first.place.file")
        )
        decisions = incoming.join(
            verified, col("own.place") == col("place"), "left"
        ).select(
            "own.doc_id",
            "own.n_chars",
            "digest",
            col("first.doc_id").alias("first_id"),
            when(is_match, coalesce("collided", missing_text_error))
            .otherwise(False)
            .alias("collided"),
            text_or_empty("content").alias("content"),
        )
        decisions.write.mode("overwrite").parquet(
            f"{self.folder}/decisions/batch={batch_id}"
        )

    def _compare(self, matches: DataFrame) -> DataFrame:
        """Flag matches whose normalized text differs from the first seen, and include that text."""
        texts = self.spark.read.schema(self.schema).parquet(self.source)
        matched_files = matches.select(
            explode(array("place.file", "first_place.file"))
        ).distinct()
        paths = [row[0] for row in matched_files.take(MAX_LISTED_FILES + 1)]
        if len(paths) <= MAX_LISTED_FILES:
            texts = texts.filter(col("_metadata.file_path").isin(paths))
        texts = texts.select(_place(), "text")
        matches = broadcast_if_small(matches)
        content = remove_whitespace(text_or_empty())
        expected = texts.withColumnRenamed("place", "first_place").join(
            matches, "first_place"
        )
        expected = expected.select("place", content.alias("expected"))
        actual = texts.join(matches, "place", "left_semi").select(
            "place", content.alias("actual")
        )
        is_collision = col("actual") != col("expected")
        return actual.join(expected, "place").select(
            "place",
            is_collision.alias("collided"),
            when(is_collision, col("actual")).alias("content"),
        )

    def decisions(self) -> DataFrame:
        """Return each ingested row with `first_id`, the first document seen with the same digest.

        On a hash collision, `collided` is true and `content` holds the row's normalized text.
        """
        reader = self.spark.read.schema(_DECISION_SCHEMA)
        path = f"{self.folder}/decisions"
        return reader.parquet(*[path] * files.exists(self.spark, path)).drop("batch")

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each document so far.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest ID.
        An ID that was ingested more than once is counted once, using its longest text.
        """
        longest_row = F.max(struct("n_chars", *_DEDUP_KEY)).alias("row")
        rows = (
            self.decisions()
            .groupBy("doc_id")
            .agg(longest_row)
            .select("doc_id", "row.*")
        )
        groups = rows.groupBy(*_DEDUP_KEY).agg(
            min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
            count("*").alias("group_size"),
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return join_summary(rows, groups, _DEDUP_KEY).select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )


def find_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Stream a Parquet corpus with fresh state and return `StreamingDeduplicator.verdicts`."""
    deduplicator = StreamingDeduplicator(
        spark, source, new_scratch_path(spark, "copies")
    )
    deduplicator.start().awaitTermination()
    return deduplicator.verdicts()


@stores_result
def find_copies(docs: DataFrame) -> DataFrame:
    """Return `StreamingDeduplicator.verdicts` for any corpus, handling IDs as in `documents`.

    The corpus is staged first so that each text has a file location. Empty input returns no rows.
    """
    staged_docs = ScratchTable(documents(docs))
    staged_docs.for_scope()
    return find_duplicates_in_files(docs.sparkSession, staged_docs.path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of exact duplicates, preserving all columns."""
    return lookup_documents(docs, find_copies(docs).filter("kept"))
