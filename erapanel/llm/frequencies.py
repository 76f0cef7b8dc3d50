"""Split a vocabulary into a bounded head for broadcasting and a long tail for joining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2

_BINS_PER_DOUBLING = 16


def build_frequency_filter(counts: DataFrame, max_rows: int) -> Column:
    """Return a predicate on `count` that selects at most `max_rows` of the most frequent rows.

    The cutoff comes from a log-scale histogram of about a thousand bins, which avoids a large sort.
    The excluded rows are all infrequent, so joins against them have no hot keys.
    """
    binned = counts.groupBy(floor(_BINS_PER_DOUBLING * log2("count")).alias("step"))
    histogram = binned.agg(
        F.max("count").alias("highest"), count("*").alias("n_rows")
    ).collect()
    for bin_stats in sorted(histogram, reverse=True):
        max_rows -= bin_stats.n_rows
        if max_rows < 0:
            return col("count") > bin_stats.highest
    return lit(True)
