"""Merge, extract and remove spans: half-open byte ranges `[start, end)` of documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    zip_with,
)

from erapanel.llm.corpus import evaluate_once


def merge_spans(
    spans: DataFrame, by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per group, computing `aggregations` over the merged rows."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_previous_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*by, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("run")
    )


def excerpt(content: Column, start: Column, end: Column) -> Column:
    """Return the bytes of a binary column in the range `[start, end)`."""
    return substr(content, (start + 1).cast("int"), (end - start).cast("int"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each document's text.

    Returns `doc_id`, `n_bytes`, the sorted `spans`, `n_removed` and the remaining bytes as `kept`.
    `spans` must already be merged. Any extra columns become additional fields of each span struct.
    """
    extra_columns = [
        name for name in spans.columns if name not in ("doc_id", "start", "end")
    ]
    sorted_spans = sort_array(collect_list(struct("start", "end", *extra_columns)))
    doc_spans_df = spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    joined_df = docs.join(doc_spans_df.hint("shuffle_hash"), "doc_id", "left")
    n_bytes = octet_length("text").cast("bigint")

    def concat_kept_bytes(content: Column) -> Column:
        starts = array_prepend("spans.end", lit(0).cast("bigint"))
        ends = array_append("spans.start", n_bytes)
        parts = zip_with(
            starts, ends, lambda start, end: excerpt(content, start, end).cast("string")
        )
        return array_join(parts, "").cast("binary")

    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined_df.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        n_removed.alias("n_removed"),
        evaluate_once(col("text").cast("binary"), concat_kept_bytes).alias("kept"),
    )
