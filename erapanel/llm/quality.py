"""Quality filtering with two base checks and a decision list learned from labelled documents.

All statistics use row-level array and string functions, so assessing a corpus takes a single scan
with no shuffle and no Python on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from erapanel.llm.corpus import evaluate_once, text_or_empty, split_words
from erapanel.llm.decision_lists import DecisionList, learn_decision_list
from erapanel.llm.staging import sample_by_hash

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rule features as (numerator, denominator) counts. Ratios generalize to texts of any length.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
}


def text_counts(text: Column) -> Column:
    """Return a text's word, line, character class and repetition counts as a struct of longs."""

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_exclamations": count_chars("!"),
            "n_digits": count_chars("0-9"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        n_repeated = evaluate_once(
            evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(all_distinct, 0).otherwise(n_repeated)

    n_ngrams = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    ngrams = transform(
        F.slice(words, 1, n_ngrams),
        lambda first_word, start: concat_ws(
            " ",
            first_word,
            *(get(words, start + offset) for offset in range(1, REPEAT_WINDOW)),
        ),
    )
    return evaluate_once(ngrams, count_repeats)


def _ratios(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def _fails_base_checks(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject documents whose `quality` in `labels` is 0.

    The rules are fitted on at most `max_examples` labelled documents, sampled by a hash of their
    id. Documents that fail the base checks and label rows with nulls are excluded. If a document
    has multiple labels, the lowest is used. No rules are learned without low-quality examples.
    """

    def extract_features(counts: Column) -> Column:
        return when(~_fails_base_checks(counts), array(*_ratios(counts).values()))

    sample_key = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", "quality").dropna()
    min_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = sample_by_hash(min_labels, sample_key, max_examples)
    features = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            evaluate_once(text_counts(text_or_empty()), extract_features).alias(
                "ratios"
            ),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("ratios").alias("ratios"))
    )
    feature_rows = features.orderBy(sample_key).limit(max_examples).collect()
    examples = [row for row in feature_rows if row.ratios is not None]
    ratios = np.array([row.ratios for row in examples]).reshape(-1, len(_RATIOS))
    is_low_quality = np.array([row.quality == 0 for row in examples], bool)
    return learn_decision_list(
        dict(zip(_RATIOS, ratios.T)), is_low_quality, min_precision
    )


def _evaluate_rules(rules: DecisionList) -> Column:
    def build_result(counts: Column) -> Column:
        base_failed = _fails_base_checks(counts)
        rule = rules.first_match(_ratios(counts))
        return struct(
            *(counts[name].alias(name) for name in BASE_COUNTS),
            base_failed.alias("base_failed"),
            (~base_failed & rule.isNull()).alias("kept"),
            rule.alias("rule"),
        )

    return evaluate_once(text_counts(text_or_empty()), build_result)


def assess_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, `BASE_COUNTS`, `base_failed`, `kept` and first matching `rule`.

    A text fails the base checks if it has fewer than `MIN_WORDS` words (including null or empty
    text), or if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. Rows
    are evaluated independently on their full text, so duplicate rows and rows with a null id each
    get a result.
    """
    return docs.select("doc_id", inline(array(_evaluate_rules(rules))))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving all columns."""
    return docs.filter(_evaluate_rules(rules)["kept"])
