"""Input features of a word for a neural network: characters, character n-grams and the whole word.

Each feature maps to a row of a shared embedding table, and a word's vector is the weighted sum of
its rows. Every byte has a row. Prefixes, suffixes and whole words get one only if they are
discriminative or very frequent in the training data, which limits overfitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugeway.llm import texts

# Longer letter sequences, as in scripts without spaces, are split into multiple words.
MAX_WORD_BYTES = 16
_PREFIXES, _SUFFIXES = range(3, 9), range(4, 8)
_NUM_FEATURES = 1 + len(_PREFIXES) + len(_SUFFIXES)
_BYTE_ROWS = 256

# Row 0 is the padding index. Character embeddings are averaged; other features have weight 1.
INPUT_WEIGHTS = np.float32([1] * _NUM_FEATURES + [1 / MAX_WORD_BYTES] * MAX_WORD_BYTES)

_NUM_COMMON_WORDS = 100
_MAX_FEATURES_PER_KIND = 1000
_MIN_G_STATISTIC = 10.0


@dataclass(frozen=True)
class WordInputs:
    """Hashes of the selected words and n-grams, in embedding table order."""

    known: pd.Index

    @property
    def table_rows(self) -> int:
        return _BYTE_ROWS + len(self.known)

    @classmethod
    def select(
        cls, words: texts.Words, labels: np.ndarray
    ) -> tuple["WordInputs", np.ndarray]:
        """Select features from labelled texts. Also return each embedding row's G statistic for label 1."""
        unique_words, token_word_ids = words.distinct()
        doc_ids, word_ids = _limit_pair_copies(words.owners(), token_word_ids, copies=1)
        # A discriminative feature must at least double the odds. Count at most two words per text.
        base_rate = max(labels.mean(), labels[doc_ids].mean())
        expected_rate = 2 * base_rate / (1 + base_rate)
        common_word_ids = np.argsort(-np.bincount(token_word_ids), kind="stable")[
            :_NUM_COMMON_WORDS
        ]
        selected = dict.fromkeys(
            texts.hash_strings(unique_words.take(common_word_ids)).tolist(), 0.0
        )
        for hashes in _hash_features(unique_words):
            codes, unique_hashes = pd.factorize(hashes)
            feature_doc_ids, feature_ids = _limit_pair_copies(
                doc_ids, codes.astype(np.int32)[word_ids], copies=2
            )
            positive_counts = np.bincount(
                feature_ids[labels[feature_doc_ids]], minlength=len(unique_hashes)
            )
            scores = _g_statistic(
                positive_counts, np.bincount(feature_ids), expected_rate
            )
            top_ids = np.argsort(-scores, kind="stable")[:_MAX_FEATURES_PER_KIND]
            top_ids = top_ids[
                (scores[top_ids] >= _MIN_G_STATISTIC) & (unique_hashes[top_ids] != 0)
            ]
            selected |= zip(unique_hashes[top_ids].tolist(), scores[top_ids])
        scores = np.concatenate([np.zeros(_BYTE_ROWS), list(selected.values())])
        return cls(pd.Index(np.fromiter(selected, np.uint64))), scores.astype(
            np.float32
        )

    def rows(self, words: pa.Array) -> np.ndarray:
        """Return each word's embedding indices, plus a final all-zero entry for padding short texts."""
        indices = np.zeros(
            (len(words) + 1, len(INPUT_WEIGHTS)), np.min_scalar_type(self.table_rows)
        )
        for column, hashes in enumerate(_hash_features(words)):
            positions = self.known.get_indexer(hashes)
            indices[:-1, column] = np.where(positions < 0, 0, positions + _BYTE_ROWS)
        data, offsets = texts.strings_to_buffers(words)
        indices[:-1, _NUM_FEATURES:][
            np.arange(MAX_WORD_BYTES) < np.diff(offsets)[:, None]
        ] = data
        return indices


def extract_words(documents: pa.Array) -> texts.Words:
    """Tokenize documents into letter sequences, split into chunks of at most `MAX_WORD_BYTES` bytes."""
    batches = [
        _extract_words(documents[doc_range])
        for doc_range in texts.iter_text_ranges(documents, 1 << 20)
    ]
    values = pa.chunked_array(
        [batch.values for batch in batches], pa.large_string()
    ).combine_chunks()
    word_counts = np.concatenate(
        [np.empty(0, int), *(np.diff(batch.bounds) for batch in batches)]
    )
    return texts.Words(values, texts.sizes_to_offsets(word_counts))


def _extract_words(documents: pa.Array) -> texts.Words:
    words = texts.extract_letter_words(documents)
    data, offsets = texts.strings_to_buffers(words.values)
    long_word_ids = np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)
    num_splits = (
        offsets[long_word_ids + 1] - offsets[long_word_ids] - 1
    ) // MAX_WORD_BYTES
    split_ids = np.repeat(long_word_ids, num_splits)
    split_offsets = offsets[split_ids] + MAX_WORD_BYTES * (
        texts.positions_in_segments(texts.sizes_to_offsets(num_splits)) + 1
    )
    chunks = texts.strings_from_buffers(
        data, np.insert(offsets, split_ids + 1, split_offsets)
    )
    return texts.Words(chunks, words.bounds + np.searchsorted(split_ids, words.bounds))


def embed(embeddings: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return each word's vector as the weighted sum of the embeddings at its indices."""
    vectors = np.zeros((len(indices), embeddings.shape[1]), embeddings.dtype)
    for weight, column in zip(INPUT_WEIGHTS, indices.T):
        vectors += weight * embeddings.take(column, axis=0)
    return vectors


def compute_embedding_gradient(
    embeddings: np.ndarray, indices: np.ndarray, grad_output: np.ndarray
) -> np.ndarray:
    """Backpropagate the gradient of the `embed` output to the embedding table."""
    word_ids, columns = np.nonzero(indices)
    embedding_ids = indices[word_ids, columns].astype(np.intp)
    weights = INPUT_WEIGHTS[columns]
    grad_columns = [
        np.bincount(embedding_ids, weights * grad[word_ids], len(embeddings))
        for grad in grad_output.T
    ]
    return np.column_stack(grad_columns).astype(embeddings.dtype)


def _hash_features(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of per-word hashes for each feature type, with 0 where the word is too short."""
    yield texts.hash_strings(words)
    data, offsets = texts.strings_to_buffers(words)
    lengths = np.diff(offsets)
    ngram_specs = [(size, offsets[:-1]) for size in _PREFIXES]
    ngram_specs += [(size, np.maximum(offsets[1:] - size, 0)) for size in _SUFFIXES]
    for feature_type, (size, starts) in enumerate(ngram_specs, 1):
        hashes = texts.mix64(texts.pack_bytes(data, starts, size)) + np.uint64(
            feature_type
        )
        yield hashes * (lengths >= size)


def _g_statistic(
    positive_counts: np.ndarray, total_counts: np.ndarray, expected_rate: float
) -> np.ndarray:
    """Compute the one-sided G statistic for a positive rate above ``expected_rate``."""
    rate = np.clip(positive_counts / total_counts, expected_rate, 1 - 1e-9)
    negative_term = (1 - rate) * np.log((1 - rate) / max(1 - expected_rate, 1e-9))
    return 2 * total_counts * (rate * np.log(rate / expected_rate) + negative_term)


def _limit_pair_copies(
    doc_ids: np.ndarray, item_ids: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (document, item) pairs, keeping at most ``copies`` occurrences of each."""
    packed_pairs = (
        np.stack([doc_ids, item_ids], axis=1, dtype=np.int32).view(np.int64).ravel()
    )
    packed_pairs.sort()
    keep_mask = np.ones(len(packed_pairs), bool)
    keep_mask[copies:] = packed_pairs[copies:] != packed_pairs[:-copies]
    return tuple(packed_pairs[keep_mask].view(np.int32).reshape(-1, 2).T)
