"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

A text is tokenized into its words, with A to Z lower-cased, followed by an end-of-document token.
Tokens are identified by 64-bit hashes, and their exact counts are stored in a table. The model
reweights the smoothed unigram distribution of those counts based on context; see `maxent`.

Every training token has its own leaf. The tree of frequent tokens is broadcast. Rare tokens are
hash-partitioned into branches, whose number scales with their total count. Each branch's tree and
weights are stored as one table row, and token occurrences are shuffled to their branch for training
and scoring.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    inline,
    lit,
    log10,
    pmod,
    xxhash64,
    zeroifnull,
)

from erapanel.llm.arrays import rebatch_arrays, lengths_to_offsets
from erapanel.llm.chunks import Chunk, iter_chunks, map_chunks
from erapanel.llm.corpus import documents
from erapanel.llm.frequencies import build_frequency_filter
from erapanel.llm.maxent import FEATURES, Batch, FactoredSoftmax, Occurrences
from erapanel.llm.staging import broadcast_if_small, freeing_shuffles, stores_result
from erapanel.runtime.array_sums import partial_sums, merge_partial_sums
from erapanel.runtime.limits import BROADCAST_ROW_LIMIT, create_local_df
from erapanel.runtime.workspace import ScratchTable, materialize

_COUNTED_AT_ONCE = 2**22
# Target tokens per task, to amortize the cost of the fixed-size gradient each task emits.
_TOKENS_PER_GRADIENT = 2**21
# Coalesce up to this many tasks that would run sequentially on one core, so they emit one gradient.
_TASKS_JOINED = 4
_TOKENS_PER_BRANCH = 2**17
_OCCURRENCES_AT_ONCE = 2**15
_TOKENS_PER_BUCKET = 8
_MIN_BUCKETS = 2**14
# A tree's weights and their gradient must fit in a single task's memory.
_MAX_BUCKETS = 2**18
# Gradients are merged and applied in shards of this many buckets to avoid copying them in full.
_BUCKETS_PER_PIECE = 1536

_CONTEXTS = tuple(f"context_{i}" for i in range(len(FEATURES)))
_OCCURRENCE = ("token", *_CONTEXTS)
_PIECES = "key int, curvature binary, change binary"


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    Each class has `width` slots, each holding a token or a child class. At most `n_frequent` tokens
    go in the broadcast tree, and the rest go in branches. A tree's features are hashed into
    `n_buckets` buckets, by default proportional to its number of training tokens. Documents are
    hash-partitioned across `n_steps` gradient steps, so each is used once. The weight update is
    `rate * gradient / (l2 + accumulated curvature)`. `smoothing` is added to the count of every
    known token and of a single unknown token.
    """

    width: int = 32
    n_buckets: int | None = None
    n_steps: int = 6
    rate: float = 0.7
    l2: float = 8.0
    smoothing: float = 0.1
    n_frequent: int = BROADCAST_ROW_LIMIT.default


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the (`token`, `count`) table, its totals, and the fitted trees."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float
    softmax: FactoredSoftmax
    branches: DataFrame

    def unigram(self, count):
        """Return smoothed unigram probabilities for an array or Column of token counts."""
        return (count + self.smoothing) / (
            self.n_tokens + self.smoothing * (self.n_distinct + 1)
        )


def _init_softmax(
    tokens: np.ndarray, counts: np.ndarray, settings: TrainingSettings
) -> FactoredSoftmax:
    target_buckets = max(int(counts.sum()) // _TOKENS_PER_BUCKET, _MIN_BUCKETS)
    n_buckets = settings.n_buckets or min(target_buckets, _MAX_BUCKETS)
    return FactoredSoftmax(
        tokens, counts, np.zeros((n_buckets, settings.width), np.float32)
    )


def _compute_weight_update(
    stats: Sequence[np.ndarray], curvature: np.ndarray | float, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated curvature and the weight delta, given observed and expected counts."""
    observed, expected = (counts.astype(np.float32, copy=False) for counts in stats)
    curvature = np.float32(curvature) + (observed + expected) / 2
    return curvature, np.float32(learning_rate) * (observed - expected) / curvature


def _assign_step(settings: TrainingSettings) -> Column:
    return pmod(xxhash64("doc_id"), lit(settings.n_steps)).alias("step")


def _assign_branch(n_branches: int) -> Column:
    return pmod("token", lit(n_branches)).alias("branch")


def _occurrence_columns(batch: Batch, mask: np.ndarray) -> dict[str, np.ndarray]:
    """Return the `_OCCURRENCE` columns for the tokens selected by `mask`."""
    contexts = batch.features(mask).view(np.int64)
    return dict(zip(_OCCURRENCE, [batch.tokens[mask], *contexts]))


def _to_occurrences(rows: pa.Table) -> Occurrences:
    contexts = np.stack([rows[name].to_numpy() for name in _CONTEXTS])
    return Occurrences(rows["token"].to_numpy(), contexts.view(np.uint64))


def _batch_occurrences(found: Occurrences) -> Iterator[Occurrences]:
    for start in range(0, len(found.tokens), _OCCURRENCES_AT_ONCE):
        yield found[start : start + _OCCURRENCES_AT_ONCE]


@stores_result
def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for tokens in rebatch_arrays(
            (Batch(chunk).tokens for chunk in chunks), _COUNTED_AT_ONCE
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = map_chunks(docs, count_partition, "token bigint, count bigint")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Count the corpus tokens and fit the weights in one epoch of synchronous gradient steps.

    The model is independent of row order and partitioning, up to floating-point rounding. A null or
    empty text yields only the end-of-document token. IDs are handled as in `documents`. An empty
    corpus produces a model that maps every token to the unknown token.
    """
    docs = documents(docs)
    counts = _count_tokens(docs)
    n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("count")), F.count("*")).first()
    is_frequent = build_frequency_filter(counts, settings.n_frequent)
    frequent_counts = counts.filter(is_frequent).toArrow().sort_by("token")
    tokens, frequencies = (column.to_numpy() for column in frequent_counts.columns)
    branch_counts = np.zeros((n_tokens - frequencies.sum()) // _TOKENS_PER_BRANCH + 1)
    rare_by_branch = counts.filter(~is_frequent).groupBy(
        _assign_branch(len(branch_counts))
    )
    for branch, total, n_words in rare_by_branch.agg(
        F.sum("count"), F.count("*")
    ).collect():
        branch_counts[branch] = total + settings.smoothing * n_words

    softmax = _init_softmax(
        tokens, np.append(frequencies + settings.smoothing, branch_counts), settings
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    _train_broadcast_tree(
        docs,
        softmax,
        _gradient_task_count(n_tokens / settings.n_steps, n_cores),
        settings,
    )
    branches = _train_branches(docs, softmax, settings)
    return LanguageModel(
        counts, n_tokens, n_distinct, settings.smoothing, softmax, branches
    )


def _gradient_task_count(n_tokens: float, n_cores: int) -> int:
    """Return the number of tasks per step, a multiple of `n_cores` once all cores are in use."""
    n_tasks = max(math.ceil(n_tokens / _TOKENS_PER_GRADIENT), 1)
    return min(n_tasks, n_cores * math.ceil(n_tasks / n_cores / _TASKS_JOINED))


def _train_broadcast_tree(
    docs: DataFrame, softmax: FactoredSoftmax, n_tasks: int, settings: TrainingSettings
) -> None:
    """Fit the weights of the broadcast tree in place.

    Gradients stay on the executors and the curvature is stored in a table. The driver fetches only
    the weight deltas, one partition at a time.
    """
    shards = create_local_df(docs.sparkSession, [], _PIECES)
    state_table = None
    for step in range(settings.n_steps):
        step_docs = docs.filter(_assign_step(settings) == step)
        previous_table = state_table
        state_table = _run_gradient_step(step_docs, softmax, shards, n_tasks, settings)
        shards = state_table.rows
        if previous_table:
            previous_table.drop()
        for start, delta_bytes in shards.select("key", "change").toLocalIterator():
            delta = np.frombuffer(delta_bytes, np.float32).reshape(-1, settings.width)
            softmax.weights[start : start + len(delta)] += delta
    if state_table:
        state_table.drop()


@stores_result
def _train_branches(
    docs: DataFrame, softmax: FactoredSoftmax, settings: TrainingSettings
) -> DataFrame:
    """Fit each `branch` on all occurrences of its `tokens`. Trees do not share weights."""
    index_bc = docs.sparkSession.sparkContext.broadcast(softmax.index)

    def extract_rare_tokens(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            batch = Batch(chunk)
            is_rare = index_bc.value.get_indexer(batch.tokens) < 0
            steps = np.repeat(chunk.rows["step"].to_numpy(), batch.counts)
            yield pa.record_batch(
                {"step": steps[is_rare], **_occurrence_columns(batch, is_rare)}
            )

    def fit_branch(rows: pa.Table) -> pa.Table:
        occurrences = _to_occurrences(rows)
        steps = rows["step"].to_numpy()
        tokens, counts = np.unique(occurrences.tokens, return_counts=True)
        tree = _init_softmax(tokens, counts + settings.smoothing, settings)
        curvature = settings.l2
        for step in range(settings.n_steps):
            stats = tree.empty_tallies()
            for batch in _batch_occurrences(occurrences[steps == step]):
                tree.tally(batch, *stats)
            curvature, delta = _compute_weight_update(stats, curvature, settings.rate)
            tree = replace(tree, weights=np.add(tree.weights, delta, out=delta))
        params = (tokens, counts, tree.weights.ravel())
        columns = (
            pa.ListArray.from_arrays([0, len(values)], values) for values in params
        )
        return pa.table(
            [rows["branch"][:1], *columns], ["branch", "tokens", "counts", "weights"]
        )

    fields = ", ".join(f"{name} long" for name in ("step", *_OCCURRENCE))
    rare = map_chunks(
        docs.select("text", _assign_step(settings)), extract_rare_tokens, fields
    )
    schema = "branch long, tokens array<long>, counts array<long>, weights array<float>"
    return (
        rare.select("*", _assign_branch(softmax.n_branches))
        .groupBy("branch")
        .applyInArrow(fit_branch, schema)
    )


def _run_gradient_step(
    docs: DataFrame,
    softmax: FactoredSoftmax,
    shards: DataFrame,
    n_tasks: int,
    settings: TrainingSettings,
) -> ScratchTable:
    """Run one gradient step and return `_PIECES` rows, keyed by each shard's first bucket."""
    spark = docs.sparkSession
    softmax_bc = spark.sparkContext.broadcast(softmax)

    def compute_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        # Use a copy so that the softmax's cached properties do not outlive the task on the worker.
        local_softmax = replace(softmax_bc.value)
        stats = local_softmax.empty_tallies()
        for chunk in iter_chunks(batches):
            local_softmax.tally(Batch(chunk), *stats)
        starts = range(0, len(local_softmax.weights), _BUCKETS_PER_PIECE)
        return (
            (start, [counts[start : start + _BUCKETS_PER_PIECE] for counts in stats])
            for start in starts
        )

    def update_shard(partials: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(partials):
            return shard.append_column("change", pa.array([b""]))
        _, stats = merge_partial_sums(partials)
        curvature = settings.l2
        if len(shard):
            curvature = np.frombuffer(shard["curvature"][0].as_buffer(), np.float32)
        update = _compute_weight_update(
            [counts.ravel() for counts in stats], curvature, settings.rate
        )
        columns = (pa.array([values.tobytes()]) for values in update)
        return pa.table([partials["key"][:1], *columns], ["key", "curvature", "change"])

    try:
        grouped_stats = partial_sums(
            docs.coalesce(n_tasks), compute_stats, n_tasks
        ).groupBy("key")
        by_shard = grouped_stats.cogroup(shards.drop("change").groupBy("key"))
        with freeing_shuffles(spark):
            return ScratchTable(by_shard.applyInArrow(update_shard, _PIECES))
    finally:
        softmax_bc.destroy()


@stores_result
def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` per `doc_id`.

    Both scores are log10 probabilities of the full text. `base_score` uses the unigram distribution
    and `score` uses the model, in which unknown tokens fall back to their unigram probability. A
    null or empty text yields only the end-of-document token. IDs are handled as in `documents`, and
    an empty corpus returns no rows.
    """
    softmax = model.softmax
    counts = softmax.counts[: len(softmax.tokens)] - model.smoothing
    # The trailing entry is the default for tokens missing from the index (position -1).
    log_probs = np.append(np.log10(model.unigram(counts)), 0.0)
    model_bc = docs.sparkSession.sparkContext.broadcast((softmax, log_probs))

    def score_partition(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        softmax, log_probs = model_bc.value
        for chunk in chunks:
            batch = Batch(chunk)
            indices = softmax.index.get_indexer(batch.tokens)
            gains = softmax.log10_gains(batch)
            is_rare = indices < 0
            n_rare = batch.by_document(is_rare.astype(np.int64))
            rare = pa.record_batch(
                {**_occurrence_columns(batch, is_rare), "gain": gains[is_rare]}
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "n_tokens": batch.counts,
                    "frequent_score": batch.by_document(log_probs[indices]),
                    "gain": batch.by_document(np.where(is_rare, 0, gains)),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), rare.to_struct_array()
                    ),
                }
            )

    fields = ", ".join(f"{name} long" for name in _OCCURRENCE)
    schema = (
        "doc_id long, n_tokens long, frequent_score double, gain double, "
        f"rare array<struct<{fields}, gain double>>"
    )
    partial_scores = materialize(map_chunks(documents(docs), score_partition, schema))
    rare_scores = (
        _score_in_branches(partial_scores.select("doc_id", inline("rare")), model)
        .groupBy("doc_id")
        .agg(
            count_if(col("count") == 0).alias("n_unknown"),
            F.sum(log10(model.unigram(col("count")))).alias("rare_score"),
            F.sum("gain").alias("rare_gain"),
        )
    )
    base_score = col("frequent_score") + zeroifnull("rare_score")
    return partial_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") + zeroifnull("rare_gain")).alias("score"),
    )


def _score_in_branches(rare: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `doc_id`, token `count` and full-path `gain` of each rare-token occurrence.

    Branches with many occurrences are salted to mitigate skew: the branch is replicated for each
    salt value (`lane`), and its occurrences are distributed among them by `doc_id` hash.
    """
    width = model.softmax.weights.shape[1]
    smoothing = model.smoothing

    def score_branch(rows: pa.Table, branch: pa.Table) -> pa.Table:
        counts = np.zeros(len(rows), np.int64)
        gains = np.zeros(len(rows))
        if len(rows) and len(branch):
            params = (
                branch[name][0].values.to_numpy()
                for name in ("tokens", "counts", "weights")
            )
            tokens, frequencies, weights = params
            smoothed_counts = frequencies + smoothing
            tree = FactoredSoftmax(tokens, smoothed_counts, weights.reshape(-1, width))
            occurrences = _to_occurrences(rows)
            counts = np.append(frequencies, 0)[
                tree.index.get_indexer(occurrences.tokens)
            ]
            branch_gains = np.concatenate(
                [tree.log10_gains(batch) for batch in _batch_occurrences(occurrences)]
            )
            gains = np.where(counts > 0, rows["gain"].to_numpy() + branch_gains, 0)
        return pa.table({"doc_id": rows["doc_id"], "count": counts, "gain": gains})

    rare = rare.select("*", _assign_branch(model.softmax.n_branches))
    n_salts = ceil(F.count("*") / (2 * _TOKENS_PER_BRANCH)).alias("n_lanes")
    salt_counts = broadcast_if_small(materialize(rare.groupBy("branch").agg(n_salts)))
    salted = rare.join(salt_counts, "branch").withColumn(
        "lane", expr("pmod(xxhash64(doc_id), n_lanes)")
    )
    all_salts = expr("explode(sequence(0L, n_lanes - 1))")
    replicated = model.branches.join(salt_counts, "branch").withColumn(
        "lane", all_salts
    )
    grouped = (
        df.drop("n_lanes").groupBy("branch", "lane") for df in (salted, replicated)
    )
    grouped_rare, grouped_trees = grouped
    return grouped_rare.cogroup(grouped_trees).applyInArrow(
        score_branch, "doc_id long, count long, gain double"
    )
