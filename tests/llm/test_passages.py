"""Tests for passage deduplication, using near-duplicates injected into unrelated documents."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from erapanel.llm import passages
from erapanel.llm.passages import PassageSettings, remove_repeated_passages
from erapanel.runtime.workspace import ScratchTable
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    random_text,
    texts_by_id,
    words,
)

N_CASES = 40
VERBATIM, NEAR, FAR, SHORT, CROWD, LONGER, LONGER_AGAIN = range(1000, 8000, 1000)


def _embed_passage(passage: str, seed: int) -> str:
    return f"{random_text(seed % 70, 10_000 + seed)} open{seed}\n{passage}\nshut{seed} {random_text(30, -seed)}"


def _text_with_middle_word_replaced(n_words: int, seed: int) -> str:
    tokens = words(n_words, seed)
    return " ".join([*tokens[: n_words // 2], "changed", *tokens[n_words // 2 + 1 :]])


def _rows() -> list:
    cases = range(N_CASES)
    originals = (
        " ".join(random_text(80, 50_000 + offset + n) for offset in range(0, 400, 100))
        for n in cases
    )
    passages_by_id = {
        **dict(enumerate(originals)),
        **{VERBATIM + n: random_text(50, 50_000 + n) for n in cases},
        **{NEAR + n: _text_with_middle_word_replaced(70, 50_100 + n) for n in cases},
        **{
            FAR + n: replace_random_words(random_text(80, 50_200 + n), 20, n)
            for n in cases
        },
        **{SHORT + n: random_text(49, 50_300 + n) for n in cases},
        **{CROWD + n: random_text(60, 60_000) for n in range(200)},
        **{LONGER + n: f"{random_text(49, 50_300 + n)} more" for n in cases},
        **{LONGER_AGAIN + n: f"{random_text(49, 50_300 + n)} more" for n in cases},
    }
    long_text = random_text(50_000, 70_000)
    return [
        *(
            (doc_id, _embed_passage(passage, doc_id))
            for doc_id, passage in passages_by_id.items()
        ),
        (9000, long_text),
        (9001, long_text.replace("ka", "KA").replace(" ", "\n")),
        (9002, f"{random_text(80, 80_000)} {random_text(80, 80_000)}"),
        (9003, "la " * 500),
        (9004, "la " * 300),
        *EDGE_CASE_ROWS,
    ]


ROWS = _rows()
TEXTS = texts_by_id(ROWS)


@pytest.fixture(scope="module")
def cut(spark) -> dict:
    return {
        row.doc_id: row
        for row in remove_repeated_passages(create_corpus_df(spark, ROWS)).collect()
    }


def get_removed_passages(row) -> list[str]:
    return [
        TEXTS[row.doc_id].encode()[span.start : span.end].decode() for span in row.spans
    ]


def test_removes_exact_duplicate_passage_and_records_source_id(cut):
    for n in range(N_CASES):
        row = cut[VERBATIM + n]
        passage = random_text(50, 50_000 + n)
        assert get_removed_passages(row) == [passage] and row.spans[0].source_id == n
        assert row.kept == TEXTS[row.doc_id].replace(passage, "")


def test_detects_near_duplicates_without_fifty_consecutive_matching_words(cut):
    removed = [get_removed_passages(cut[NEAR + n]) for n in range(N_CASES)]
    assert sum(map(bool, removed)) >= 0.95 * N_CASES
    for n, spans in enumerate(removed):
        assert all(
            span in _text_with_middle_word_replaced(70, 50_100 + n) for span in spans
        )
        assert all(len(plain.words(span)) >= 50 for span in spans)


def test_detects_duplicate_despite_earlier_partial_match(cut):
    for n in range(N_CASES):
        assert not cut[LONGER + n].spans
        assert [span.source_id for span in cut[LONGER_AGAIN + n].spans] == [LONGER + n]


def test_detects_near_duplicate_regardless_of_earlier_partial_match_count(spark):
    def find_source_ids(partial_match_counts: list[int]) -> dict:
        passages_by_id = {}
        for n, count in enumerate(partial_match_counts):
            passages_by_id |= {
                100 * n + i: random_text(49, 90_000 + n) for i in range(count)
            }
            passages_by_id[5000 + n] = random_text(55, 90_000 + n)
            passages_by_id[6000 + n] = _text_with_middle_word_replaced(55, 90_000 + n)
        rows = [
            (doc_id, _embed_passage(passage, doc_id))
            for doc_id, passage in passages_by_id.items()
        ]
        results = (
            remove_repeated_passages(create_corpus_df(spark, rows))
            .filter("n_removed > 0")
            .collect()
        )
        return {row.doc_id: [span.source_id for span in row.spans] for row in results}

    baseline = find_source_ids([0] * N_CASES)
    assert len(baseline) >= 0.9 * N_CASES
    assert find_source_ids([1, 2, 5, 70] * (N_CASES // 4)) == baseline


def _make_near_duplicates(n_docs: int) -> list:
    return [
        (n, replace_random_words(random_text(200, 95_000), 8, n)) for n in range(n_docs)
    ]


def test_near_duplicate_text_is_not_materialized_per_pair(spark, monkeypatch):
    rows = _make_near_duplicates(28)
    column_sizes = []
    original_init = ScratchTable.__init__

    def init_and_record_sizes(table, df):
        original_init(table, df)
        for name in (
            name for name, dtype in df.dtypes if dtype in ("string", "binary")
        ):
            column_sizes.append(
                table.rows.agg(F.sum(octet_length(name))).first()[0] or 0
            )

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_sizes)
    assert (
        remove_repeated_passages(create_corpus_df(spark, rows))
        .filter("n_removed > 0")
        .count()
        > 20
    )
    assert max(column_sizes) <= sum(len(text.encode()) for _, text in rows)


def test_result_is_independent_of_batch_and_tile_size(spark, monkeypatch):
    docs_df = create_corpus_df(spark, _make_near_duplicates(28))
    pair_counts = []
    original_merge = passages.merged_pairs

    def merge_and_count(candidates, n_pairs):
        pair_counts.append(n_pairs)
        return original_merge(candidates, n_pairs)

    monkeypatch.setattr(passages, "merged_pairs", merge_and_count)
    single_batch_rows = sorted(remove_repeated_passages(docs_df).collect())
    monkeypatch.setattr(passages, "_MIN_WAVE_PAIRS", pair_counts.pop() - 1)
    monkeypatch.setattr(passages, "_BYTES_PER_WAVE_PAIR", 2**40)
    monkeypatch.setattr("erapanel.llm.span_pairs.TILE_BYTES", 2000)
    assert sorted(remove_repeated_passages(docs_df).collect()) == single_batch_rows
    assert len(pair_counts) == 2


def _make_templated_document(n: int) -> str:
    """Build a synthetic form with a unique field every 20 words, boilerplate and a name shared by two forms."""
    tokens = words(120, 96_000)
    for position in range(10, 120, 20):
        tokens[position] = f"entry{n}x{position}"
    remark = " ".join(f"remark{n}x{position}" for position in range(8))
    return " ".join([*tokens, remark, random_text(60, 97_000), f"name{n // 2}", remark])


def test_templated_documents_yield_linear_pair_count_and_match_later_sources(
    spark, monkeypatch
):
    pair_counts = []
    original_apply = passages.apply_to_pairs

    def apply_and_count(pairs_df, *args):
        pair_counts[-1] += pairs_df.count()
        return original_apply(pairs_df, *args)

    monkeypatch.setattr(passages, "apply_to_pairs", apply_and_count)
    for n_docs in (150, 600):
        pair_counts.append(0)
        rows = [(n, _make_templated_document(n)) for n in range(n_docs)]
        results = (
            remove_repeated_passages(create_corpus_df(spark, rows))
            .orderBy("doc_id")
            .collect()
        )
        assert results[0].n_removed == 0
        for row, (n, text) in zip(results[1:], rows[1:], strict=True):
            name = f" name{n // 2}" if n % 2 else ""
            assert row.kept == text.replace(random_text(60, 97_000) + name, "")
    assert pair_counts[1] < 5 * pair_counts[0]


def test_repeated_word_runs_do_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_apply = passages.apply_to_pairs

    def apply_and_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_apply(pairs_df, *args)

    monkeypatch.setattr(passages, "apply_to_pairs", apply_and_count)
    # Synthetic corrupted documents with long runs of repeated stop words.
    rows = [(n, f"{'the ' * 60}own{n}{' and' * 60}") for n in range(100)]
    results = (
        remove_repeated_passages(create_corpus_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [
        rows[0][1],
        *(f" own{n} " for n in range(1, 100)),
    ]
    assert sum(pair_counts) < 5 * len(rows)


def test_keeps_only_first_of_many_duplicates(cut):
    assert [span.source_id for n in range(200) for span in cut[CROWD + n].spans] == [
        CROWD
    ] * 199


def test_fully_removes_long_and_periodic_duplicates_ignoring_case_and_whitespace(cut):
    assert (cut[9001].kept, cut[9004].kept) == ("", " ")


def test_preserves_first_occurrences_and_short_or_dissimilar_passages(cut):
    assert cut.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        if doc_id < VERBATIM or FAR <= doc_id <= CROWD or doc_id in (9000, 9002, 9003):
            assert (cut[doc_id].kept, cut[doc_id].n_removed) == (text, 0)


def test_result_is_independent_of_row_order_partitioning_and_join_strategy(
    unbroadcast, cut
):
    result_df = remove_repeated_passages(
        create_corpus_df(unbroadcast, ROWS[::-1], partitions=2)
    )
    assert {row.doc_id: row for row in result_df.collect()} == cut


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []


def test_min_words_below_shingle_size_raises():
    with pytest.raises(ValueError, match="at least one shingle"):
        PassageSettings(min_words=4)
