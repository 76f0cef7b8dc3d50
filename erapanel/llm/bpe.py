"""Byte-pair encoding and decoding using a lookup table of distinct words.

Spark splits texts into words, and each distinct word is tokenized once. The token ids are then
joined back to the word positions: with a broadcast join for frequent words, which would be hot
keys in a shuffle, and with a shuffle join for the rest. Decoding is a broadcast join of token ids
with the token table. Both broadcast joins operate on whole Arrow arrays, so no text is exploded
into one row per token.
"""

import functools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from erapanel.llm.chunks import prepare_workers, slice_by_size
from erapanel.llm.corpus import (
    WHITESPACE,
    has_duplicate_ids,
    text_or_empty,
    split_words,
)
from erapanel.llm.frequencies import build_frequency_filter
from erapanel.llm.staging import freeing_shuffles, stores_result
from erapanel.runtime.workspace import ScratchTable, materialize, scratch_scope

# Maximum word count and word length for the broadcast part of the word table.
FREQUENT_WORDS = 2**19
FREQUENT_WORD_BYTES = 48

_ENCODED_BYTES_AT_ONCE = 2**16
_JOINED_AT_ONCE = 2**19
_IDS = pa.list_(pa.int32())
_BEFORE_WHITE_SPACE = r"(?=\s)(?<=\P{IsWhite_Space})"
# Byte-level tokens map spaces and non-printable bytes to code points starting at U+0100.
_INVISIBLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_STAND_INS = dict(enumerate(_INVISIBLE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer in the JSON format of the `tokenizers` library.

    Two kinds are supported, as neither merges across words: tokenizers that drop whitespace and
    have no decoder, and byte-level tokenizers, which attach whitespace to the following word.
    """

    definition: str
    is_byte_level: bool

    @classmethod
    def load(cls, path: str | Path) -> Self:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        decoder = config.get("decoder") or {}
        splitter = config.get("pre_tokenizer") or {}
        vocabulary = cls(
            definition, decoder.get("type") == splitter.get("type") == "ByteLevel"
        )
        if vocabulary.is_byte_level:
            is_supported = (
                splitter.get("use_regex", True) and not splitter["add_prefix_space"]
            )
        else:
            is_supported = (
                not decoder and not vocabulary.tokenizer().encode(WHITESPACE).ids
            )
        if not is_supported:
            raise ValueError(f"The tokenizer in {path} cannot be applied word by word.")
        return vocabulary

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def words(self, text: Column) -> Column:
        """Split text into words, only at boundaries where the tokenizer also splits."""
        return (
            split(text, _BEFORE_WHITE_SPACE)
            if self.is_byte_level
            else split_words(text)
        )

    def pieces(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id, with null for unused ids."""
        tokens = {
            token_id: piece for piece, token_id in self.tokenizer().get_vocab().items()
        }
        to_bytes = _decode_byte_level if self.is_byte_level else str.encode
        raw = {token_id: to_bytes(piece) for token_id, piece in tokens.items()}
        return pa.array(
            [raw.get(token_id) for token_id in range(max(raw) + 1)], pa.binary()
        )


def _decode_byte_level(piece: str) -> bytes:
    return piece.translate(_STAND_INS).encode("latin-1")


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


@stores_result
def word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count` and token `ids`."""
    prepare_workers(docs.sparkSession)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary_bc.value.tokenizer()
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["word"]), _ENCODED_BYTES_AT_ONCE
            ):
                words = batch["word"][rows].to_pylist()
                encoded = tokenizer.encode(
                    words, is_pretokenized=True, add_special_tokens=False
                )
                offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
                ids = pa.ListArray.from_arrays(
                    offsets, pa.array(encoded.ids, pa.int32())
                )
                yield batch[rows].append_column("ids", ids)

    words = docs.select(explode(vocabulary.words(_valid_utf8_text())).alias("word"))
    word_counts = words.groupBy("word").count()
    return word_counts.mapInArrow(
        encode_words, "word string, count bigint, ids array<int>"
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text.

    No special tokens are added and no truncation or padding is applied. The literal text of a
    special token encodes to that token. Null or empty text yields no token ids. Every input row
    produces an output row, including rows with a null `doc_id` and intentional duplicates from
    data mixing. Invalid UTF-8 bytes are treated as U+FFFD. An empty corpus yields no rows.
    """
    spark = docs.sparkSession
    with freeing_shuffles(spark), scratch_scope():
        lookup_df = word_table(docs, vocabulary)
        is_short = octet_length("word") <= FREQUENT_WORD_BYTES
        is_frequent = is_short & build_frequency_filter(
            lookup_df.filter(is_short), FREQUENT_WORDS
        )
        frequent_table = (
            lookup_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        frequent_words_bc, frequent_ids_bc = (
            spark.sparkContext.broadcast(column.combine_chunks())
            for column in (frequent_table["word"], frequent_table["ids"].cast(_IDS))
        )
        # Rows may share a join key only if they have the same rare words.
        variant = xxhash64("rare") if has_duplicate_ids(docs) else lit(0)
        join_key = struct("doc_id", variant.alias("variant"))
        indexed_df = _index_words(docs, vocabulary, frequent_words_bc).withColumn(
            "key", join_key
        )
        rare_ids = ScratchTable(
            _join_rare_words(indexed_df, lookup_df.filter(~is_frequent))
        )
    joined_df = indexed_df.drop("rare").join(rare_ids.for_scope(), "key", "left")
    return _assemble_token_ids(joined_df, frequent_ids_bc)


def _regroup_lists(
    lists: pa.ListArray, sizes: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Group `values` by the rows of `lists`, whose flattened element i spans `sizes[i]` values."""
    value_offsets = np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)
    list_offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        value_offsets[list_offsets - list_offsets[0]], values
    )


def _with_memory_release[Given, Made](
    work: Callable[[Given], Made],
) -> Callable[[Given], Made]:
    """Release unused Arrow memory after each call, as idle workers would otherwise retain it."""

    @functools.wraps(work)
    def wrapper(arg: Given) -> Made:
        result = work(arg)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


@_with_memory_release
def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts into words in Arrow, matching the output of `split_words`."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return _regroup_lists(parts, is_word, parts.values.filter(is_word))


def _index_words(
    docs: DataFrame, vocabulary: Vocabulary, frequent_words: Broadcast
) -> DataFrame:
    """Map words to frequent-word indices in `places`. Other words get -1 and are listed in `rare`.

    Sending a text to a worker as an array of words costs several times as much as sending it as
    one string, so plain whitespace splitting is done in the worker.
    """
    is_presplit = vocabulary.is_byte_level
    text = vocabulary.words(_valid_utf8_text()) if is_presplit else _valid_utf8_text()
    texts = docs.select(col("doc_id").cast("bigint"), text.alias("text"))

    @_with_memory_release
    def index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_lists = (
            batch["text"] if is_presplit else _split_on_whitespace(batch["text"])
        )
        words = word_lists.flatten()
        indices = pc.index_in(words, frequent_words.value).fill_null(-1)
        is_rare = indices.to_numpy() < 0
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "places": _regroup_lists(word_lists, np.ones_like(is_rare), indices),
                "rare": _regroup_lists(word_lists, is_rare, words.filter(is_rare)),
            }
        )

    schema = "doc_id bigint, places array<int>, rare array<string>"
    return texts.mapInArrow(lambda batches: map(index_batch, batches), schema)


def _join_rare_words(indexed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the token ids of each `key`'s rare words as `rare_ids`, in word order.

    The join is materialized so that its shuffle files are freed before the aggregation.
    """
    words = indexed_df.select("key", posexplode("rare").alias("position", "word"))
    joined_df = materialize(
        words.join(lookup_df, "word").select("key", "position", "ids")
    )
    ordered = sort_array(collect_set(struct("position", "ids")))
    return (
        joined_df.repartition("key")
        .groupBy("key")
        .agg(ordered["ids"].alias("rare_ids"))
    )


def _assemble_token_ids(indexed_df: DataFrame, frequent_ids: Broadcast) -> DataFrame:
    """Replace each index in `places` with the token ids of its frequent or next rare word."""

    @_with_memory_release
    def assemble_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lookup = pa.concat_arrays(
            [frequent_ids.value, chunk["rare_ids"].flatten().cast(_IDS)]
        )
        indices = chunk["places"].flatten().to_numpy().copy()
        indices[indices < 0] = np.arange(len(frequent_ids.value), len(lookup))
        per_word = lookup.take(indices)
        ids = _regroup_lists(
            chunk["places"], per_word.value_lengths().to_numpy(), per_word.values
        )
        return pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["places"].value_lengths(), _JOINED_AT_ONCE):
                yield assemble_chunk(batch[rows])

    return indexed_df.mapInArrow(assemble_batches, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing any column of that name.

    The text matches the tokenizer's output with special tokens kept. Without a decoder, tokens are
    joined with spaces. Null or unknown ids are skipped, and a null list is treated as empty.
    """
    prepare_workers(encoded.sparkSession)
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())
    separator = b"" if vocabulary.is_byte_level else b" "

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = pieces_bc.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(pieces_bc.value)))
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        return pc.binary_join(
            _regroup_lists(id_lists, is_known, tokens.drop_null()), separator
        )

    @arrow_udf("binary")
    @_with_memory_release
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(id_lists.value_lengths(), _JOINED_AT_ONCE)
        return pa.concat_arrays([decode_chunk(id_lists[rows]) for rows in slices])

    return encoded.withColumn(
        "decoded", make_valid_utf8(decode_ids("ids").cast("string"))
    )
