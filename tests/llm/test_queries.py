"""Tests for the text queries, run on the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erapanel.llm import queries, queries_sql
from tests.llm import plain
from tests.support import assert_matches_sql, assert_same_rows


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def test_exact_dedup_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), sample_dir, queries_sql.EXACT_DEDUP
    )


def test_ngram_jaccard_join_matches_sql(spark, sample_dir):
    result_df = queries.ngram_jaccard_join(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.NGRAM_JACCARD_JOIN)


def test_suffix_array_dedup_matches_brute_force_reference(spark, sample_dir, texts):
    expected = [
        (*row[:-1], sha256(row[-1])) for row in plain.remove_repeated_spans(texts)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_substring_dedup_finds_all_exact_duplicates_and_preserves_unique_text(
    spark, sample_dir, texts
):
    def find_docs_with_repeated_ngrams(width: int) -> set[int]:
        seen, doc_ids = set(), set()
        for doc_id in sorted(texts):
            hashes = {
                hash(ngram)
                for ngram in plain.shingles(texts[doc_id], width)
                if len(ngram) == width
            }
            doc_ids |= {doc_id} if hashes & seen else set()
            seen |= hashes
        return doc_ids

    modified_df = queries.substring_dedup(spark, sample_dir).filter("n_removed > 0")
    assert (
        find_docs_with_repeated_ngrams(50)
        <= {row.doc_id for row in modified_df.collect()}
        <= find_docs_with_repeated_ngrams(20)
    )


def test_language_model_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, texts
):
    train_texts = {
        n: text for n, text in texts.items() if zlib.crc32(str(n).encode()) % 10
    }
    total_tokens = sum(len(plain.words(text)) + 1 for text in train_texts.values())
    expected = [
        (doc_id, doc_id not in train_texts, n_tokens, n_known, total_tokens, score)
        for doc_id, n_tokens, n_known, score in plain.unigram_scores(train_texts, texts)
    ]
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(scores_df.drop("score"), expected)
    assert (
        scores_df.filter("held_out")
        .agg(F.sum("score") / F.sum("base_score"))
        .first()[0]
        < 0.98
    )


def test_bpe_round_trip_matches_tokenizer(spark, sample_dir, texts):
    tokenizer = queries.load_word_vocabulary().tokenizer()
    expected = []
    for doc_id, encoded in zip(texts, tokenizer.encode_batch(list(texts.values()))):
        packed = np.array(encoded.ids, "<u4").tobytes()
        decoded = tokenizer.decode(encoded.ids, skip_special_tokens=False).encode()
        expected.append((doc_id, len(encoded.ids), sha256(packed), sha256(decoded)))
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_quality_rules_match_reference_and_labels(spark, sample_dir, texts):
    results_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    assert {n: row[1:7] for n, row in results_by_id.items()} == {
        n: plain.compute_quality_counts(text) for n, text in texts.items()
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    rows = ((results_by_id[label["doc_id"]], label["quality"]) for label in labels)
    assert (
        np.mean([row.kept == is_good for row, is_good in rows if not row.base_failed])
        > 0.98
    )


def test_license_scan_flags_exactly_the_documents_with_license_notices(
    spark, sample_dir, texts
):
    license_markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            [
                family
                for family, marker in license_markers.items()
                if marker.lower() in text.lower()
            ],
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.license_scan(spark, sample_dir).select("doc_id", "families"), expected
    )


def test_source_mix_matches_token_budget_and_weights(spark, sample_dir, texts):
    tokens_by_domain = dict(
        queries.source_mix(spark, sample_dir)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    total_tokens = sum(len(plain.words(text)) for text in texts.values())
    weights = {"web": 0.45, "books": 0.25, "news": 0.2, "other": 0.1}
    assert sum(tokens_by_domain.values()) == total_tokens
    assert tokens_by_domain == pytest.approx(
        {name: weight * total_tokens for name, weight in weights.items()}, abs=1
    )


def test_url_filter_blocks_only_spam_hosts_when_no_rule_matches(spark, sample_dir):
    unmatched_df = queries.url_filter(spark, sample_dir).filter("rule IS NULL")
    outcomes_df = unmatched_df.select(
        col("host").rlike(queries.SPAM_PATTERN), "verdict"
    ).distinct()
    assert {tuple(row) for row in outcomes_df.collect()} - {(True, "allow")} == {
        (True, "block"),
        (False, "allow"),
    }
