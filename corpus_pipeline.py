"""Pipeline that turns raw documents into a mixed and tokenized training corpus.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the
last return input rows with their columns unchanged, regardless of column names or null values.
Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from erapanel.llm import bpe, exact_copies, jaccard, mixing, quality, queries
from erapanel.llm.staging import freeing_shuffles
from erapanel.runtime.workspace import ScratchTable, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed checks or the rules learned from the labels in `sf_dir`.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are evaluated normally.
    """
    return quality.drop_low_quality(
        docs, queries.load_and_learn_quality_rules(spark, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts count as duplicates of each other. Rows with a null id are dropped. For
    duplicate ids, only the row with the greatest text is considered.
    """
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by shingle similarity >= 0.75.

    Null and blank texts match nothing and are kept. Rows with a null id are dropped. For duplicate
    ids, only the row with the greatest text is considered.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per document per epoch.

    A null language or source forms its own mixture node. Null or blank texts and rows with a null
    id are dropped. For duplicate ids, only the row with the greatest text is considered.
    """
    return mixing.mix_sources(docs, queries.TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the token `ids` and the `decoded` text for each row.

    Null and blank texts have no token ids. Duplicate rows and rows with a null id are preserved.
    """
    vocabulary = queries.load_word_vocabulary()
    n_tokens = size("ids").cast("bigint")
    encoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to the shared directory as Parquet and read back by the next
    stage. It is dropped as soon as the next stage's output has been materialized.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_table = None
    for _, stage in STAGES:
        with freeing_shuffles(spark), scratch_scope():
            table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.drop()
        docs, previous_table = table.rows, table
    return previous_table.for_scope()
