"""Language identification using unigram models that marginalize over all segmentations.

Each language has its own probabilities for the pieces of a shared public vocabulary. A text is
assigned to the language under which its words are most likely. The vocabulary's own scores act
as a background model for unknown languages, so a filter can reject texts that match none of the
trained ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.layout import repartition_for_text_udf
from gaugeway.llm.texts import (
    SLICE_BYTES,
    StringCache,
    extract_letter_words,
    segment_sums,
    iter_text_ranges,
    iter_text_slices,
    sanitize_text,
)
from gaugeway.llm.unigrams import PieceVocabulary, fit_piece_weights
from gaugeway.plans.reuse import materialize
from gaugeway.plans.sizing import repartition_if_small

UNDETERMINED = "und"

# Limits the size of the model sent to every task, which holds languages x pieces weights.
MAX_LANGUAGES = 256

# Prior odds, used when filtering, that a text is in none of the trained languages.
UNKNOWN_LANGUAGE_ODDS = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (fractions of the documents) and piece log probabilities."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_shares: np.ndarray
    log_weights: np.ndarray

    def predict(
        self, text: str | Column = "text", unlearnt_odds: float = 0.0
    ) -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its probability ``score``.

        Ties resolve to the first language in code point order. Text that is null or has no
        letters gives ``und`` with score 0, as does any text if the model has no languages.

        Text in an unknown language is assigned the closest trained one. Its score is near 0 if
        the prior ``unlearnt_odds`` is positive; by default only trained languages are considered.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_cache = StringCache(self._word_scores)
            for texts in batches:
                for row_range in iter_text_ranges(
                    texts, SLICE_BYTES // (1 + len(self.languages) // 16)
                ):
                    yield self._likeliest(texts[row_range], score_cache, unlearnt_odds)

        return F.when(has_letter(text), predict_udf(sanitize_text(text))).otherwise(
            undetermined
        )

    def _word_scores(self, words: pa.Array) -> pa.Array:
        """Return each word's log probability under every language, then the background model."""
        models = np.vstack([self.log_weights, self.vocabulary.foreign_weights()])
        scores = self.vocabulary.log_probabilities(words, models)
        return pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), len(models))

    def _likeliest(
        self, texts: pa.Array, score_cache: StringCache, unlearnt_odds: float
    ) -> pa.Array:
        words = extract_letter_words(texts)
        distinct_words, indices = words.distinct()
        log_priors = np.append(
            self.log_shares, math.log(unlearnt_odds) if unlearnt_odds else -math.inf
        )
        scores_by_model = (
            score_cache(distinct_words)
            .flatten()
            .to_numpy()
            .reshape(-1, len(log_priors))
            .T
        )
        log_likelihoods = [
            segment_sums(scores[indices], words.bounds) for scores in scores_by_model
        ]
        log_joint = np.column_stack(log_likelihoods) + log_priors
        known_log_joint = log_joint[:, :-1]
        posterior = np.exp(
            known_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        predictions = pa.array(self.languages).take(known_log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, posterior], ["lang_pred", "score"]
        )


def has_letter(text: str | Column = "text") -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    vocabulary: PieceVocabulary | None = None,
    sample_per_language: int = 10_000,
    iterations: int = 2,
) -> LanguageModel:
    """Fit a model on the ``text`` of the rows with a non-null ``lang``.

    Languages with more than ``sample_per_language`` rows are downsampled to about that many by
    hashing ``doc_id``. Language priors are computed over all labelled rows.
    """
    vocabulary = vocabulary or PieceVocabulary.load()
    labelled = docs.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageModel(vocabulary, [], np.empty(0), np.empty((0, 0)))

    model_index = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(list(doc_counts.values()))[model_index])
        < sample_per_language
    )
    sample = repartition_for_text_udf(
        labelled.filter(is_sampled).select(model_index.alias("model"), sanitize_text())
    )
    partial_counts = sample.mapInArrow(
        _count_words, "model int, word string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("model", "word").agg(F.sum("count").alias("count"))
    )
    log_weights = fit_piece_weights(
        repartition_if_small(word_counts, "word"),
        vocabulary,
        len(doc_counts),
        iterations,
    )
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(vocabulary, list(doc_counts), np.log(priors), log_weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, unlearnt_odds: float = 0.0
) -> DataFrame:
    """Return each row's ``doc_id`` and `LanguageModel.predict` result, keeping duplicate rows."""
    texts = repartition_for_text_udf(docs.select("doc_id", "text"), "doc_id")
    prediction = model.predict(unlearnt_odds=unlearnt_odds)
    return texts.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
    unlearnt_odds: float = UNKNOWN_LANGUAGE_ODDS,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default any trained language is accepted, and texts that
    match none are rejected. A model with no languages rejects only texts without letters.
    """
    if not model.languages:
        return docs.filter(has_letter())
    prediction = model.predict(unlearnt_odds=unlearnt_odds)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return repartition_for_text_udf(docs, "doc_id").filter(
        is_allowed & (prediction["score"] >= min_score)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        for model_index in batch["model"].unique():
            all_words = extract_letter_words(
                batch["text"].filter(pc.equal(batch["model"], model_index))
            )
            words, counts = all_words.values.value_counts().flatten()
            columns = [
                pa.repeat(model_index, len(words)),
                words.cast(pa.string()),
                counts,
            ]
            yield pa.record_batch(columns, ["model", "word", "count"])
