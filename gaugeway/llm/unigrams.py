"""Unigram language models over the fixed pieces of a public SentencePiece vocabulary.

A model generates text by sampling pieces independently. A word's probability is the sum over all
segmentations of the word and its leading space. Pieces never span a space, so a text's probability
is the product of its word probabilities. Byte fallback ensures that any word can be segmented.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.inputs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from gaugeway.llm.lattice import MAX_LATTICE_SYMBOLS, Lattice, PieceTrie
from gaugeway.llm.texts import strings_to_buffers, iter_text_ranges, iter_text_slices

# End of text is represented by an empty word, encoded as one symbol outside the byte range.
END_WORD = ""
_END_SYMBOL = 256

# Total pseudo-count of the vocabulary prior, in pieces of training text.
PRIOR_PIECES = 1_000


@dataclass(frozen=True)
class PieceVocabulary:
    """A trie of pieces and the natural log of each piece's prior probability."""

    trie: PieceTrie
    log_prior: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "PieceVocabulary":
        """Build from log weights. Unlisted single bytes and the end symbol get the minimum score."""
        piece_scores = {
            (symbol,): min(scores.values()) for symbol in range(_END_SYMBOL + 1)
        }
        piece_scores |= {
            tuple(piece.encode()): score for piece, score in scores.items()
        }
        log_weights = np.array(list(piece_scores.values()), float)
        trie = PieceTrie(dict(enumerate(piece_scores)), _END_SYMBOL + 1)
        return cls(trie, log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def load(cls, path: str | None = None) -> "PieceVocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are negated ranks, which
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        )
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.minimum(-scores, len(model)))
        pieces = (model.id_to_piece(i).replace("▁", " ") for i in piece_ids)
        return cls.from_scores(dict(zip(pieces, scores)))

    def foreign_weights(self) -> np.ndarray:
        """Return the log prior for an unknown language, with the space piece raised to the maximum.

        A vocabulary may rank the standalone space last, but it starts every word in a poorly covered script.
        """
        log_weights = self.log_prior.copy()
        log_weights[ord(" ")] = log_weights.max()
        return log_weights - np.logaddexp.reduce(log_weights)

    def lattice(self, words: pa.Array) -> Lattice:
        data, offsets = strings_to_buffers(words)
        leading_symbols = np.where(np.diff(offsets) > 0, ord(" "), _END_SYMBOL)
        symbols = np.insert(data.astype(np.int16), offsets[:-1], leading_symbols)
        return self.trie.lattice(symbols, offsets + np.arange(len(offsets)))

    def log_probabilities(
        self, words: pa.Array, model_weights: np.ndarray
    ) -> np.ndarray:
        """Return a words x models matrix of log probabilities, given one row of piece log weights per model."""
        log_probs = np.empty((len(words), len(model_weights)))
        for word_range in iter_text_ranges(words, MAX_LATTICE_SYMBOLS):
            lattice = self.lattice(words[word_range])
            for model_index, log_weights in enumerate(model_weights):
                log_probs[word_range, model_index] = lattice.log_marginals(log_weights)
        return log_probs


def fit_piece_weights(
    word_counts: DataFrame,
    vocabulary: PieceVocabulary,
    num_models: int,
    num_iterations: int,
) -> np.ndarray:
    """Fit piece log probabilities per ``model`` index from a materialized table of ``word``, ``count``.

    Each expectation-maximisation (EM) iteration scans the table once. The vocabulary prior provides
    both the initial weights and smoothing. Only models x pieces sums are collected to the driver.
    """
    log_weights = np.tile(vocabulary.log_prior, (num_models, 1))
    for _ in range(num_iterations):
        expected_counts = _compute_expected_counts(word_counts, vocabulary, log_weights)
        expected_counts += PRIOR_PIECES * np.exp(vocabulary.log_prior)
        log_weights = np.log(
            expected_counts / expected_counts.sum(axis=1, keepdims=True)
        )
    return log_weights


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: PieceVocabulary, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_weights)
        for batch in batches:
            for model_index in batch["model"].unique().to_pylist():
                model_batch = batch.filter(pc.equal(batch["model"], model_index))
                for chunk in iter_text_slices(
                    [model_batch], MAX_LATTICE_SYMBOLS, "word"
                ):
                    lattice = vocabulary.lattice(chunk["word"])
                    counts[model_index] += lattice.expected_uses(
                        log_weights[model_index], chunk["count"].to_numpy()
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = word_counts.mapInArrow(
        compute_partition_counts, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    expected_counts = np.zeros_like(log_weights)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts
