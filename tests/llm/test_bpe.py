"""Test BPE encoding and decoding via a word lookup table against tokenizing whole texts."""

import json
import os
from pathlib import Path

import pytest

from erapanel.llm import bpe
from erapanel.llm.queries import load_word_vocabulary
from erapanel.runtime.limits import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text
from tests.support import assert_same_rows

TEXTS = [
    "It's 2031, ISN'T it?  Two spaces,\r\n\n\tand a tab.   ",
    "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|>",
    "é ́ ΟΔΟΣ İstanbul ß ﬁ 漢字 ½ \u0085    x ​",
    "x" * 30_000,
    random_text(40_000, 1),
    *(random_text(n, n) for n in range(30)),
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.mark.parametrize("frequent_words", [bpe.FREQUENT_WORDS, 0])
def test_encode_and_decode_match_tokenizer(spark, monkeypatch, frequent_words):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", frequent_words)
    vocabulary = load_word_vocabulary()
    tokenizer, expected = vocabulary.tokenizer(), []
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert_same_rows(
        bpe.decode(bpe.encode(create_corpus_df(spark, ROWS), vocabulary), vocabulary),
        expected,
    )


def test_byte_level_vocabulary_round_trips_all_texts(unbroadcast, monkeypatch):
    monkeypatch.setattr(bpe, "FREQUENT_WORDS", 300)
    vocabulary = bpe.Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer = vocabulary.tokenizer()
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in ROWS
    ]
    encoded_df = bpe.encode(create_corpus_df(unbroadcast, ROWS), vocabulary)
    assert_same_rows(bpe.decode(encoded_df, vocabulary), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(None, "old"), ([320, None, -1, 10**6, 321], "old")]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "ids array<int>, decoded string"),
        load_word_vocabulary(),
    )
    assert_same_rows(decoded_df.select("decoded"), [("",), ("a</w> b</w>",)])


def test_rejects_tokenizer_that_keeps_whitespace_without_decoding_it(tmp_path):
    config = json.loads(load_word_vocabulary().definition)
    config["pre_tokenizer"] = config["pre_tokenizer"]["pretokenizers"][-1]
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.Vocabulary.load(tmp_path / "other.json")


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The corrupted text is synthetic.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'2061FF620B630C' AS string) AS text")
    vocabulary = load_word_vocabulary()
    expected = vocabulary.tokenizer().encode("a�b c").ids
    assert_same_rows(bpe.encode(docs_df, vocabulary), [(1, expected)])
