"""Detect licenses with a paragraph classifier and confirm predictions against notice templates.

A logistic regression on word unigrams and bigrams labels each paragraph with a license family or
`UNKNOWN`, with probabilities calibrated on held-out examples. A prediction is confirmed only if the
paragraph also contains most of the n-grams of one of that family's templates.

Features are sparse: they are the n-grams of the known notices, excluding those made up entirely of
stop words and numbers. A paragraph with no features is scored by the bias alone, which predicts
`UNKNOWN`, so ordinary prose is filtered out during the scan, before any join.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from erapanel.llm.corpus import evaluate_once, documents, text_or_empty
from erapanel.llm.license_notices import HARD_NEGATIVES, TEMPLATES
from erapanel.llm.softmax_regression import SoftmaxModel, SparseRows, fit_softmax
from erapanel.llm.staging import literal_table, sample_by_hash

UNKNOWN = "unknown"

# Indentation and comment markers at the start of a line.
_COMMENT_PREFIX = r"[ \t]*+(?:--|<!--)?+[ \t#*/;%!>]*+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# English stop words. Like bare numbers, they appear in features only alongside a content word.
_STOP_WORDS = frozenset(
    "a all an and any are as be by can for in into is it may more no not of on one or that the "
    "this to with you".split()
)


def _split_paragraphs(text: Column, ngrams: Sequence[str] = ()) -> Column:
    """Split text on newlines, keeping line-wrapped sentences together.

    A line continues the previous one if it starts with a lowercase letter after any indentation and
    comment markers, or if the line break falls inside one of `ngrams`.
    """
    bigrams = (
        ngram.replace("license", "licen[cs]e").split()
        for ngram in ngrams
        if " " in ngram
    )
    bigram_patterns = (
        rf"(?iu:(?={_COMMENT_PREFIX}{b}\b)(?<=\b{a},?[ \t\r]{{0,3}}\n))"
        for a, b in bigrams
    )
    within_bigram = rf"(?<=[\p{{L}}\p{{N}},][ \t\r]{{0,3}}\n)(?:{'|'.join(bigram_patterns) or '(?!)'})"
    # `split` recompiles its pattern for every row, whereas `regexp_replace` compiles it once.
    return split(
        regexp_replace(text, rf"\n(?={_COMMENT_PREFIX}\p{{Ll}}|{within_bigram})", " "),
        "\n",
    )


def _tokenize(paragraph: Column) -> Column:
    normalized = replace(lower(paragraph), lit("licence"), lit("license"))
    return array_remove(split(normalized, _WORD_SEPARATOR), "")


def _ngrams(words: Column) -> Column:
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_distinct(concat(words, bigrams))


def _content_words(ngram: str) -> set[str]:
    return {
        word for word in ngram.split() if word not in _STOP_WORDS and not word.isdigit()
    }


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over `features`, plus each template's features. `families[0]` is `UNKNOWN`."""

    families: tuple[str, ...]
    features: tuple[str, ...]
    classifier: SoftmaxModel
    templates: tuple[tuple[str, tuple[str, ...]], ...]

    def features_of(self, paragraph: Column) -> Column:
        """Return the paragraph's features, or null if it has none of the model's content words."""
        keywords = sorted(set().union(*map(_content_words, self.features)))
        return evaluate_once(
            _tokenize(paragraph),
            lambda words: when(
                exists(words, lambda word: word.isin(keywords)),
                F.filter(_ngrams(words), lambda ngram: ngram.isin(*self.features)),
            ),
        )


def build_training_examples(
    docs: DataFrame, *, max_negatives: int = 3000, variants: int = 12, seed: int = 0
) -> DataFrame:
    """Build (`paragraph`, `family`) training examples from an unlabeled corpus.

    Up to `max_negatives` paragraphs, one per document, are sampled by hash and labeled `UNKNOWN`,
    excluding any that mention licenses or rights. Each template and hard negative is augmented into
    `variants` examples, which may be unchanged, have a word dropped, or be padded with corpus text.
    """
    sampled_paragraph = evaluate_once(
        _split_paragraphs(text_or_empty()),
        lambda parts: get(parts, pmod(F.hash(parts), size(parts))),
    )
    candidates = docs.select(
        sampled_paragraph.alias("paragraph"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    sample = sample_by_hash(candidates, col("draw"), max_negatives, "paragraph")
    has_legal_terms = col("paragraph").rlike(
        r"(?i)licen[cs]|rights|copyright|permission|public domain"
    )
    negatives = [row.paragraph for row in sample.filter(~has_legal_terms).collect()]

    rng = random.Random(seed)

    def augment(notice: str, variant: int) -> str:
        words = notice.split()
        if variant % 3 == 1 and len(words) > 7:
            del words[rng.randrange(len(words))]
        if variant % 2 == 1 and negatives:
            prefix, suffix = (rng.choice(negatives).split() for _ in range(2))
            words = [
                *prefix[-rng.randint(1, 30) :],
                *words,
                *suffix[: rng.randint(0, 30)],
            ]
        return " ".join(words)

    base_examples = [*TEMPLATES, *((UNKNOWN, sentence) for sentence in HARD_NEGATIVES)]
    rows = [
        (family, augment(notice, i))
        for family, notice in base_examples
        for i in range(variants)
    ]
    return _create_examples_df(
        docs.sparkSession, [*rows, *((UNKNOWN, paragraph) for paragraph in negatives)]
    )


def _create_examples_df(
    spark: SparkSession, rows: Sequence[tuple[str, str]]
) -> DataFrame:
    records = [{"family": family, "paragraph": paragraph} for family, paragraph in rows]
    return literal_table(spark, records, "family string, paragraph string")


def train_license_model(
    examples: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    max_examples: int = 20_000,
) -> LicenseModel:
    """Train the classifier on at most `max_examples` (`paragraph`, `family`) rows.

    Rows are sampled by hash, and every fifth is held out for calibration. A family that is null or
    has no template is treated as `UNKNOWN`. The templates are also used for training, so `examples`
    may be empty.
    """
    columns = [
        "family",
        evaluate_once(_tokenize(text_or_empty("paragraph")), _ngrams).alias("ngrams"),
    ]
    template_rows = (
        _create_examples_df(examples.sparkSession, templates).select(*columns).collect()
    )
    sample = sample_by_hash(examples, xxhash64("paragraph"), max_examples, "family")
    rows = sample.select(*columns).collect()

    families = (UNKNOWN, *sorted({family for family, _ in templates}))
    features = sorted(
        {
            ngram
            for row in template_rows
            for ngram in row.ngrams
            if _content_words(ngram)
        }
    )
    feature_index = {ngram: i for i, ngram in enumerate(features)}

    def encode(subset: list) -> tuple[SparseRows, np.ndarray]:
        subset = [*subset, (UNKNOWN, [])]
        indices = [
            [feature_index[ngram] for ngram in ngrams if ngram in feature_index]
            for _, ngrams in subset
        ]
        labels = [
            families.index(family) if family in families else 0 for family, _ in subset
        ]
        return SparseRows.of(indices), np.array(labels)

    train_rows = template_rows + [row for i, row in enumerate(rows) if i % 5]
    classifier = fit_softmax(*encode(train_rows), (len(families), len(features)))
    if rows:
        classifier = classifier.calibrated(*encode(rows[::5]))
    template_features = tuple(
        (row.family, tuple(filter(_content_words, row.ngrams))) for row in template_rows
    )
    return LicenseModel(families, tuple(features), classifier, template_features)


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs that the classifier assigns to a license family.

    Each row has `doc_id`, a zero-based `paragraph_no`, the predicted `family`, its `probability`,
    and `similarity`: the highest fraction of a template's n-grams found in the paragraph, across
    that family's templates.
    """
    spark = docs.sparkSession
    classes = range(len(model.families))
    weights = literal_table(
        spark,
        [
            {"feature": feature, "weights": class_weights}
            for feature, class_weights in zip(
                model.features, model.classifier.weights.T.tolist()
            )
        ],
        "feature string, weights array<double>",
    )
    templates = literal_table(
        spark,
        [
            {"family": family, "wording": features}
            for family, features in model.templates
        ],
        "family string, wording array<string>",
    )
    templates = templates.groupBy("family").agg(
        collect_list("wording").alias("wordings")
    )

    logits = (
        F.sum(col("weights")[i]) + float(model.classifier.bias[i]) for i in classes
    )
    paragraphs = _split_paragraphs(text_or_empty(), model.features)
    scored = (
        docs.select("doc_id", posexplode(paragraphs).alias("paragraph_no", "text"))
        .select(
            "doc_id",
            "paragraph_no",
            explode(model.features_of(col("text"))).alias("feature"),
        )
        .join(broadcast(weights), "feature")
        .groupBy("doc_id", "paragraph_no")
        .agg(array(*logits).alias("logits"), collect_set("feature").alias("features"))
    )
    max_logit = array_max("logits")
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    family = get(
        lit(list(model.families)), array_position("logits", max_logit).cast("int") - 1
    )
    similarities = transform(
        "wordings",
        lambda template: size(array_intersect(template, "features")) / size(template),
    )
    return (
        scored.withColumn("family", family)
        .join(broadcast(templates), "family")
        .select(
            "doc_id",
            "paragraph_no",
            "family",
            (1 / sum_exp).alias("probability"),
            array_max(similarities).alias("similarity"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per document with the licenses that meet both thresholds.

    `license` is the family of the confirmed paragraph with the highest probability, with ties going
    to the earliest paragraph. `probability`, `similarity` and `paragraph_no` describe that match.
    If there is none, as for a null or empty text, `license` is `UNKNOWN` and those columns are
    null. `families` lists all confirmed families, and `n_unconfirmed` counts paragraphs classified
    as a license that missed a threshold. IDs are handled as in `documents`.
    """
    docs = documents(docs)
    is_confirmed = (col("probability") >= min_probability) & (
        col("similarity") >= min_similarity
    )
    sort_key = -F.round("probability", 9)
    detection = struct(sort_key, "paragraph_no", "family", "probability", "similarity")
    detections = (
        classify_paragraphs(docs, model)
        .groupBy("doc_id")
        .agg(
            F.min(when(is_confirmed, detection)).alias("best"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    return (
        docs.select("doc_id")
        .join(detections, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            "best.paragraph_no",
            coalesce("families", array()).alias("families"),
            coalesce("n_unconfirmed", lit(0)).alias("n_unconfirmed"),
        )
    )
