"""Jobs that run the text operators with production settings on full tables in a data directory."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2, size

from erapanel.llm import (
    bpe,
    exact_copies,
    jaccard,
    language_model,
    licenses,
    mixing,
    passages,
    quality,
    suffixes,
    urls,
)
from erapanel.llm.decision_lists import DecisionList
from erapanel.llm.mixing import ANY, Mixture
from erapanel.llm.url_rules import ALLOW, BLOCK, UrlRule

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Pages are unlabelled, so any page whose HTML contains one of these words is treated as spam.
SPAM_PATTERN = r"\b(?:casino|bets|pills|adult|spam|ads)\b"

# Documents have no domain column, so their numbered sources are mapped to four domains.
_DOMAIN_SQL = """
    CASE WHEN source RLIKE '^src[0-9]$' THEN 'web'
         WHEN source RLIKE '^src1[0-3]$' THEN 'books'
         WHEN source RLIKE '^src1[4-7]$' THEN 'news'
         WHEN source IS NOT NULL THEN 'other'
    END
"""
TRAINING_MIXTURE = Mixture(
    levels={"domain": _DOMAIN_SQL, "lang": "lang", "source": "source"},
    weights={
        ("web",): 9,
        ("books",): 5,
        ("news",): 4,
        ("other",): 2,
        (ANY, "en"): 10,
        (ANY, "de"): 4,
        (ANY, "fr"): 3,
        (ANY, "es"): 3,
    },
    max_epochs=2,
)


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_and_learn_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents in `data_dir`."""
    return quality.learn_quality_rules(
        _table(spark, data_dir), _table(spark, data_dir, "labels")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base checks and the learned quality rules."""
    return quality.assess_quality(
        _table(spark, data_dir), load_and_learn_quality_rules(spark, data_dir)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    dedup_results = exact_copies.find_duplicates_in_files(
        spark, f"{data_dir}/documents.parquet"
    )
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of every document."""
    docs = _table(spark, data_dir)
    model = licenses.train_license_model(licenses.build_training_examples(docs))
    return licenses.scan_licenses(docs, model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling plan with the `TRAINING_MIXTURE` weights and a corpus-sized token budget."""
    return mixing.plan_mix(_table(spark, data_dir), TRAINING_MIXTURE)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    pages = _table(spark, data_dir, "pages")
    return urls.judge_urls(pages, col("html").rlike(SPAM_PATTERN), URL_RULES)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard.jaccard_join(_table(spark, data_dir))


def _summarize_removals(deduplicated: DataFrame, *extra_cols: str) -> DataFrame:
    n_spans = size("spans").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, *extra_cols
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte substrings that occur in earlier documents."""
    return _summarize_removals(
        suffixes.remove_duplicate_substrings(_table(spark, data_dir))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate passages and the earlier documents they match."""
    return _summarize_removals(
        passages.remove_repeated_passages(_table(spark, data_dir)), "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split of the documents, then score all documents."""
    docs = _table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both outputs."""

    @arrow_udf("string")
    def ids_sha256(token_id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = load_word_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_rules,
        url_filter,
        license_scan,
        exact_dedup,
        ngram_jaccard_join,
        suffix_array_dedup,
        substring_dedup,
        language_model_scores,
        source_mix,
        bpe_round_trip,
    )
}
