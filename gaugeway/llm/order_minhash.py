"""Order MinHash sketches, and exact pairwise comparison of the texts within a task.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). The k-mers here are word shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeway.llm.alignment import is_within_edit_distance
from gaugeway.llm.texts import GOLDEN_RATIO_64, iter_word_hashes, mix64, hash_shingles

# Lets a similarity exactly at the threshold pass despite floating-point rounding.
TOLERANCE = 1e-9

_MAX_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate criteria and sketch parameters.

    Two texts are near duplicates if their occurrence-labelled shingles of ``width`` words have a
    Jaccard similarity of at least ``similarity``, and their word edit distance is at most
    ``1 - similarity`` times the length of the longer text.

    Each of the sketch's ``keys`` hashes the first ``sampled`` k-mers under a random permutation,
    taken in text order. Texts whose shared k-mers are in the same order match on a key with
    probability ``similarity ** sampled``. With the defaults, the false negative rate for a pair
    exactly at the threshold is about 1 in 100,000.
    """

    width: int = 5
    similarity: float = 0.8
    sampled: int = 3
    keys: int = 16

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return the k-mer hashes in text order, each labelled with its occurrence index."""
        hashes = hash_shingles(words, self.width)
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            occurrence = np.arange(len(sorted_hashes)) - np.searchsorted(
                sorted_hashes, sorted_hashes
            )
            hashes[np.argsort(hashes, kind="stable")] += mix64(
                sorted_hashes * np.uint64(occurrence)
            )
        return hashes

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return the sketch keys for a text's `kmers`, or an empty array if it has no words."""
        if not len(kmers):
            return np.empty(0, np.int64)
        multipliers = mix64(
            np.arange(1, self.keys + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ) | np.uint64(1)
        sample_size = min(self.sampled, len(kmers))
        step = _MAX_BATCH_CELLS // len(kmers) + 1
        positions = np.empty((self.keys, sample_size), int)
        for start in range(0, self.keys, step):
            ranks = np.outer(multipliers[start : start + step], kmers)
            positions[start : start + step] = np.argpartition(ranks, sample_size - 1)[
                :, :sample_size
            ]
        keys = multipliers
        for column in kmers[np.sort(positions)].T:
            keys = keys * GOLDEN_RATIO_64 + column
        return keys.view(np.int64)

    def link(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the labels of near duplicates, skipping alignment for texts that share a label."""
        word_hashes = list(iter_word_hashes(texts))
        labels = labels.copy()
        for i, is_candidate in enumerate(np.triu(self._share_enough(word_hashes), 1)):
            for j in np.flatnonzero(is_candidate & (labels != labels[i])):
                if labels[j] != labels[i] and self._align(
                    word_hashes[i], word_hashes[j]
                ):
                    labels[labels == labels[j]] = labels[i]
        return labels

    def _align(self, first: np.ndarray, second: np.ndarray) -> bool:
        max_distance = int(
            (1 - self.similarity + TOLERANCE) * max(len(first), len(second))
        )
        return is_within_edit_distance(first, second, max_distance)

    def _share_enough(self, word_hashes: list[np.ndarray]) -> np.ndarray:
        """Check each pair against the Jaccard threshold, counting overlaps with matrix products."""
        kmers = [self.kmers(words) for words in word_hashes]
        sizes = np.array([len(text_kmers) for text_kmers in kmers])
        order = np.argsort(all_kmers := np.concatenate(kmers))
        is_repeat = np.concatenate([[False], np.diff(all_kmers[order]) == 0, [False]])[
            : len(all_kmers) + 1
        ]
        is_shared = is_repeat[:-1] | is_repeat[1:]
        text_indices = np.repeat(np.arange(len(word_hashes)), sizes)[order[is_shared]]
        kmer_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1

        overlap = np.zeros((len(word_hashes), len(word_hashes)))
        num_shared = kmer_indices.max(initial=-1) + 1
        step = _MAX_BATCH_CELLS // len(word_hashes) + 1
        for start in range(0, num_shared, step):
            chunk = slice(*np.searchsorted(kmer_indices, [start, start + step]))
            incidence = np.zeros(
                (len(word_hashes), min(step, num_shared - start)), np.float32
            )
            incidence[text_indices[chunk], kmer_indices[chunk] - start] = 1
            overlap += incidence @ incidence.T
        return overlap >= (self.similarity - TOLERANCE) * (
            np.add.outer(sizes, sizes) - overlap
        )
