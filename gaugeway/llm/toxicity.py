"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

The network scores sliding windows of 32 words that overlap by at least 8. A text's score is the
maximum over its windows, so a single insult is not diluted by a long document.

Labels are per document, not per window. Training therefore alternates between selecting each
labelled document's highest-scoring window and fitting the network to those windows.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.llm import recurrent, word_inputs
from gaugeway.llm.layout import repartition_for_text_udf
from gaugeway.llm.texts import (
    Words,
    sizes_to_offsets,
    positions_in_segments,
    iter_text_ranges,
    sanitize_text,
)
from gaugeway.llm.word_inputs import WordInputs
from gaugeway.plans.reuse import materialize
from gaugeway.storage import read_text, write_text

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TOXICITY_THRESHOLD = 0.5

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, training schedule and limits on the training sample.

    For each label, the sample holds at most ``sample_documents`` distinct texts, totalling at most
    ``sample_bytes``. Texts are sampled by their hash.
    """

    sample_documents: int = 4000
    sample_bytes: int = 8 << 20
    dimensions: int = 12
    units: int = 8
    iterations: int = 4
    steps: int = 120
    batch_windows: int = 96
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    sparsity: float = 4.0
    dropout: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network, or a ``constant`` score if the training data lacked either class."""

    inputs: WordInputs | None = None
    weights: recurrent.Weights | None = None
    constant: float = 0.0

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a single JSON file."""
        payload = {"constant": self.constant}
        if self.weights:
            payload["inputs"] = self.inputs.known.tolist()
            payload["weights"] = {
                name: values.tolist() for name, values in self.weights.items()
            }
        write_text(spark, location, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        payload = json.loads(read_text(spark, location))
        if "weights" not in payload:
            return cls(constant=payload["constant"])
        weights = {
            name: np.float32(values) for name, values in payload["weights"].items()
        }
        return cls(WordInputs(pd.Index(np.uint64(payload["inputs"]))), weights)

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the text is toxic. Null or letterless texts score 0."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_range in iter_text_ranges(texts):
                    yield pa.array(self.score_texts(texts[row_range]))

        return toxicity(sanitize_text(text))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute the `score` of an in-memory array of texts."""
        words = word_inputs.extract_words(texts)
        has_words = np.diff(words.bounds) > 0
        if self.weights is None:
            return self.constant * has_words
        windows = _Windows(words, self.inputs)
        max_logits = np.maximum.reduceat(
            windows.logits(self.weights), windows.bounds[:-1]
        )
        return recurrent.sigmoid(max_logits.astype(float)) * has_words


class _Windows:
    """Sliding windows over a batch of texts. The windows of text ``i`` start at ``bounds[i]``."""

    def __init__(self, words: Words, inputs: WordInputs):
        vocab, word_indices = words.distinct()
        self.rows = inputs.rows(vocab)
        self._places = np.append(word_indices, np.int32(len(vocab)))
        max_shifts = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
        window_counts = 1 + -(-max_shifts // STRIDE_WORDS)
        self.bounds = sizes_to_offsets(window_counts)
        shifts = np.minimum(
            positions_in_segments(self.bounds) * STRIDE_WORDS,
            np.repeat(max_shifts, window_counts),
        )
        self._starts = np.repeat(words.bounds[:-1], window_counts) + shifts
        self._ends = np.repeat(words.bounds[1:], window_counts)

    def words(self, windows: np.ndarray | slice) -> np.ndarray:
        """Return (step, window) indices into `rows`, padding short texts with the empty word."""
        positions = self._starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        return self._places[np.where(positions < self._ends[windows], positions, -1)]

    def batches(self) -> Iterator[np.ndarray]:
        for start in range(0, self.bounds[-1], _WINDOW_BATCH_SIZE):
            yield self.words(slice(start, start + _WINDOW_BATCH_SIZE))

    def logits(self, weights: recurrent.Weights) -> np.ndarray:
        embeddings = word_inputs.embed(weights["table"], self.rows)
        batch_logits = [
            recurrent.forward(weights, embeddings.take(batch, axis=0))[0]
            for batch in self.batches()
        ]
        return np.concatenate(batch_logits)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return self.bounds[:-1] + [
            text_scores.argmax() for text_scores in np.split(scores, self.bounds[1:-1])
        ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network on a bounded sample of the documents with a ``toxic`` value in ``labels``.

    Null labels and labels with no matching document are ignored. If an id has several labels, the
    highest is used. The model is deterministic regardless of row order or partitioning.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    text_hash = F.xxhash64("text", F.lit(config.seed))
    texts = docs.select("doc_id", sanitize_text()).withColumn("lot", text_hash)
    doc_sizes = texts.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
    sample_keys = _sample_training_documents(
        doc_sizes.join(doc_labels.dropna(), "doc_id"), config
    )
    broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = texts.join(broadcast_keys, ["doc_id", "lot"]).distinct().toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("lot", "ascending")])
    return train(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"], bool), config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and `ToxicityModel.score` of every row, including duplicates."""
    texts = repartition_for_text_udf(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return repartition_for_text_udf(docs, "doc_id").where(model.score() < threshold)


def train(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit the network on an in-memory array of texts."""
    words = word_inputs.extract_words(texts)
    # Dictionary encoding cuts the words' memory use to a quarter.
    words = Words(words.values.dictionary_encode(), words.bounds)
    pa.default_memory_pool().release_unused()
    usable_labels = is_toxic[np.diff(words.bounds) > 0]
    if usable_labels.all() or not usable_labels.any():
        return ToxicityModel(constant=float(usable_labels.any()))
    inputs, evidence = WordInputs.select(words, is_toxic)
    windows = _Windows(words, inputs)
    rng = np.random.default_rng(config.seed)

    # Predictive features start with similar embeddings and select the first iteration's windows.
    weights = recurrent.init_gru_weights(config.dimensions, config.units, rng)
    weights["table"] = np.zeros((inputs.table_rows, config.dimensions), np.float32)
    weights["table"][:, 0] = np.sqrt(evidence / max(evidence.max(), 1))
    word_evidence = evidence[windows.rows].max(axis=1)
    initial_scores = np.concatenate(
        [word_evidence[indices].max(axis=0) for indices in windows.batches()]
    )

    optimiser = recurrent.Adam(weights, config.weight_decay)
    penalties = config.sparsity / np.sqrt(1 + evidence[:, None])
    negatives = np.flatnonzero(~np.repeat(is_toxic, np.diff(windows.bounds)))
    hard_negatives = np.empty(0, int)
    for iteration in range(config.iterations):
        top_windows = windows.worst(
            windows.logits(weights) if iteration else initial_scores
        )
        hard_negatives = np.union1d(hard_negatives, top_windows[~is_toxic])
        for step in range(config.steps):
            pools = top_windows[is_toxic], hard_negatives, negatives
            batch = np.concatenate(
                [rng.choice(pool, config.batch_windows // 3) for pool in pools]
            )
            targets = np.arange(len(batch)) < len(batch) // 3
            feature_ids = windows.rows[windows.words(batch)]
            feature_ids *= rng.random(feature_ids.shape, np.float32) >= config.dropout
            progress = (iteration + step / config.steps) / config.iterations
            learning_rate = config.learning_rate * (1 - progress)
            optimiser.step(
                _compute_gradients(weights, feature_ids, targets), learning_rate
            )
            _apply_group_shrinkage(weights["table"], learning_rate * penalties)
    return ToxicityModel(inputs, weights)


def _compute_gradients(
    weights: recurrent.Weights, feature_ids: np.ndarray, targets: np.ndarray
) -> recurrent.Weights:
    """Compute mean cross-entropy gradients for ``feature_ids`` shaped (step, window, feature)."""
    flat_ids = feature_ids.reshape(-1, feature_ids.shape[2])
    embeddings = word_inputs.embed(weights["table"], flat_ids)
    logits, backward = recurrent.forward(
        weights, embeddings.reshape(*feature_ids.shape[:2], -1)
    )
    gradients, input_grad = backward(
        (recurrent.sigmoid(logits) - targets) / len(targets)
    )
    table_grad = word_inputs.compute_embedding_gradient(
        weights["table"], flat_ids, input_grad.reshape(embeddings.shape)
    )
    return gradients | {"table": table_grad}


def _apply_group_shrinkage(table: np.ndarray, shrinkage: np.ndarray) -> None:
    """Soft-threshold row norms, zeroing features that better-supported ones make redundant."""
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    table *= (1 - shrinkage / norms.clip(min=1e-12)).clip(min=0)


def _sample_training_documents(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return the ``doc_id``, ``lot`` and ``toxic`` of the sample, deduplicated by text."""
    eligible = labelled.where(F.col("bytes") <= config.sample_bytes)
    deduplicated = eligible.groupBy("toxic", "lot", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize(deduplicated)
    samples = []
    for label in (False, True):
        # With orderBy and limit, each task emits only its local top rows.
        label_docs = deduplicated.where(F.col("toxic") == label)
        candidates = label_docs.orderBy("lot").limit(config.sample_documents).toArrow()
        samples.append(
            candidates.filter(
                np.cumsum(candidates["bytes"].to_numpy()) <= config.sample_bytes
            )
        )
    return pa.concat_tables(samples).select(["doc_id", "lot", "toxic"]).combine_chunks()
