"""Score documents by their probability under a subword lattice model.

The lattice recursion runs once per distinct word in the corpus, producing a Spark table of word
metrics. A document's score is the sum over its words: frequent words are looked up map-side, in
the task that reads the text, and the rest are joined to the table. This avoids shuffling hot keys
without dropping rare words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.layout import repartition_for_text_udf
from gaugeway.llm.texts import (
    SLICE_BYTES,
    Words,
    strings_to_buffers,
    segment_sums,
    split_on_whitespace,
    strings_from_buffers,
    iter_text_slices,
    sanitize_text,
)
from gaugeway.llm.unigrams import PieceVocabulary, fit_piece_weights
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import materialize, materialize_with

# Together, these limits cap the lookup table sent to every task at about 20 MB.
MAX_FREQUENT_WORDS = 250_000
_MAX_FREQUENT_WORD_BYTES = 40

# Per-word metrics that are summed for each document.
_METRIC_COLUMNS = ("known", "log_count", "score", "vocabulary_score")
_PARTIAL_SUMS_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, held_out boolean, n_tokens long, "
    "rare array<string>, known double, log_count double, score double, vocabulary_score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    vocabulary: PieceVocabulary | None = None,
    iterations: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Compute each document's log10 probability, marginalised over all word segmentations.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended.
    ``vocabulary_score`` weights pieces by the vocabulary's own scores. ``score`` uses those
    scores after fitting them for ``iterations`` rounds on all documents not ``held_out``.
    ``base_score`` is a whole-word baseline with add-one smoothing. ``n_known`` counts the
    document's tokens seen in training, and ``train_tokens`` is the total training token count.

    Null or empty text yields only the end token. Without training text, no token is known and
    both lattice scores are equal. Every input row produces one output row, even if its id is null
    or duplicated.
    """
    vocabulary = vocabulary or PieceVocabulary.load()
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        F.col("doc_id").cast("long"), is_held_out.alias("held_out"), sanitize_text()
    )
    texts = repartition_for_text_udf(texts, "doc_id")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts, train_stats = materialize_with(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.zeroifnull(F.sum("count")),
        words=F.count_if(F.col("count") > 0),
    )
    word_metrics = materialize(
        _compute_word_metrics(word_counts, vocabulary, iterations)
    )
    log_normalizer = math.log10(train_stats["tokens"] + train_stats["words"] + 1)
    return _sum_word_metrics(texts, word_metrics, max_frequent_words).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round("known").cast("long").alias("n_known"),
        F.lit(train_stats["tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        "vocabulary_score",
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_on_whitespace(pc.ascii_lower(texts))
    data, offsets = strings_to_buffers(words.values)
    token_offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    return Words(
        strings_from_buffers(data, token_offsets),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, 2 * SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        words, word_indices = tokens.distinct()
        held_out = np.repeat(np.asarray(batch["held_out"]), np.diff(tokens.bounds))
        counts = np.bincount(word_indices[~held_out], minlength=len(words))
        yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})


def _compute_word_metrics(
    word_counts: DataFrame, vocabulary: PieceVocabulary, iterations: int
) -> DataFrame:
    train_counts = word_counts.filter("count > 0").withColumn("model", F.lit(0))
    models = np.vstack(
        [
            fit_piece_weights(train_counts, vocabulary, 1, iterations),
            vocabulary.log_prior,
        ]
    )

    @F.arrow_udf("score double, vocabulary_score double")
    def lattice_scores(words: pa.Array) -> pa.Array:
        scores = vocabulary.log_probabilities(words, models) / math.log(10)
        return pa.StructArray.from_arrays(list(scores.T), ["score", "vocabulary_score"])

    return word_counts.withColumn("lattice", lattice_scores("word")).select(
        "word",
        "count",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10(F.col("count") + 1).alias("log_count"),
        "lattice.*",
    )


def _collect_frequent_words(word_metrics: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent words, using a histogram of the counts to avoid a sort."""
    short_words = word_metrics.filter(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    count_bin = F.floor(F.col("log_count") * 20)
    min_bin = math.inf
    for bin_id, bin_size in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if bin_size > limit:
            break
        min_bin, limit = bin_id, limit - bin_size
    return (
        short_words.filter(count_bin >= min_bin)
        .select("word", *_METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _sum_word_metrics(
    texts: DataFrame, word_metrics: DataFrame, max_frequent_words: int
) -> DataFrame:
    # Rows with the same key have the same text, so the mean over their rare words is valid for each.
    key = F.struct("doc_id", "text_hash").alias("key")
    keyed_texts = texts.withColumn("text_hash", F.xxhash64("text")).select(
        key, "held_out", "text"
    )
    sum_frequent = partial(
        _sum_frequent_word_metrics,
        frequent=_collect_frequent_words(word_metrics, max_frequent_words),
    )
    partial_sums = materialize(
        keyed_texts.mapInArrow(sum_frequent, _PARTIAL_SUMS_SCHEMA)
    )
    rare_metrics = lookup_join(
        partial_sums.select("key.*", F.explode("rare").alias("word")),
        word_metrics,
        ["word"],
    )
    mean = F.struct(*(F.avg(name).alias(name) for name in _METRIC_COLUMNS)).alias(
        "mean"
    )
    rare_means = (
        rare_metrics.groupBy("doc_id", "text_hash").agg(mean).select(key, "mean")
    )
    totals = {
        m: F.col(m) + F.col("rare") * F.zeroifnull(f"mean.{m}") for m in _METRIC_COLUMNS
    }
    joined = partial_sums.withColumn("rare", F.size("rare")).join(
        rare_means, "key", "left"
    )
    return joined.withColumns(totals).select(
        "key.doc_id", "held_out", "n_tokens", *totals
    )


def _sum_frequent_word_metrics(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Sum each document's metrics over its ``frequent`` words, and list the rest in ``rare``."""
    frequent_words = frequent["word"].combine_chunks().cast(pa.large_string())
    metrics = {
        name: np.append(frequent[name].to_numpy(), 0.0) for name in _METRIC_COLUMNS
    }
    for batch in iter_text_slices(batches):
        tokens = _tokenize(batch["text"])
        word_indices = (
            pc.index_in(tokens.values, frequent_words).fill_null(-1).to_numpy()
        )
        rare_positions = np.flatnonzero(word_indices < 0)
        rare_words = tokens.values.take(rare_positions).cast(pa.string())
        yield pa.record_batch(
            {
                "key": batch["key"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(tokens.bounds),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, tokens.bounds), rare_words
                ),
                **{
                    name: segment_sums(values[word_indices], tokens.bounds)
                    for name, values in metrics.items()
                },
            }
        )
