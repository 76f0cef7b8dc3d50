"""Shared definitions of documents, words and whitespace for all text operators.

A corpus is a table with an integer `doc_id` and a string `text`. Operators select only the columns
they need, so extra columns never collide with their output. Null text is treated as empty.
Whitespace is the six ASCII characters in `WHITESPACE`, and a word is a run of any other characters.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    split,
    struct,
    transform,
    translate,
)

from erapanel.llm.staging import join_summary

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words, in order."""
    return array_remove(split(text, r"\s+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once despite reuse or optimizer rewrites."""
    return transform(array(value), lambda x: func(x))[0]


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any `doc_id` is duplicated, reading only that column."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and the named `extra_cols`, deduplicated by `doc_id`.

    Rows with a null ID are dropped. Among rows that share an ID, the one whose text sorts last is
    kept. Texts are shuffled only if duplicate IDs are found.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    rows = docs.select(doc_id, text_or_empty().alias("text"), *extra_cols).filter(
        "doc_id IS NOT NULL"
    )
    if not has_duplicate_ids(rows):
        return rows
    payload = struct(*rows.columns[1:])
    max_row = max_by(payload, struct("text", payload.cast("string"))).alias("row")
    return rows.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def lookup_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the full `docs` row for each row of `selected_ids`, which may repeat a `doc_id`.

    Duplicate IDs in `docs` are resolved as in `documents`.
    """
    full_rows = documents(docs, struct("*").alias("whole"))
    id_counts = selected_ids.groupBy("doc_id").agg(
        count("*").cast("int").alias("copies")
    )
    return join_summary(full_rows, id_counts, "doc_id").select(
        inline(array_repeat("whole", "copies"))
    )
