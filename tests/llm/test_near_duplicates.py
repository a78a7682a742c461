"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeway.llm import near_duplicates, queries
from gaugeway.llm.alignment import is_within_edit_distance
from gaugeway.llm.order_minhash import OrderMinHash
from gaugeway.llm.texts import iter_word_hashes
from gaugeway.plans.reuse import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def edit_distance(left, right):
    right, offsets = np.array(right, object), np.arange(len(right) + 1)
    row = offsets
    for item in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def hash_kmer_occurrences(words):
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {
        hash((kmer, occurrence))
        for kmer, count in counts.items()
        for occurrence in range(count)
    }


def cluster_by_brute_force(texts):
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    kmers = {
        doc_id: hash_kmer_occurrences(doc_words) for doc_id, doc_words in words.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(sorted(texts, key=lambda n: len(words[n])), 2):
        if cluster_ids[a] == cluster_ids[b] or 5 * len(kmers[a]) < 4 * len(kmers[b]):
            continue
        if 9 * len(kmers[a] & kmers[b]) >= 4 * (len(kmers[a]) + len(kmers[b])):
            if words[a] == words[b] or 5 * edit_distance(words[a], words[b]) <= len(
                words[b]
            ):
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    n: low if label == high else label
                    for n, label in cluster_ids.items()
                }
    return cluster_ids


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_edit_distance_matches_full_matrix(left, right, max_distance):
    actual = is_within_edit_distance(
        np.array(left, np.uint64), np.array(right, np.uint64), max_distance
    )
    assert actual == (edit_distance(left, right) <= max_distance)


def test_key_collision_rate_reflects_kmer_overlap_count_and_order():
    minhash = OrderMinHash(keys=2000)
    text = generate_text(1, 600)
    chunks = [" ".join(chunk) for chunk in np.array_split(text.split(), 6)]
    variants = [
        apply_random_edits(text, 15, 1),
        f"{text} {text}",
        " ".join(reversed(chunks)),
    ]
    base_sketch, *sketches = (
        minhash.sketch(minhash.kmers(w))
        for w in iter_word_hashes(pa.array([text, *variants]))
    )
    a = hash_kmer_occurrences(text.split())
    b = hash_kmer_occurrences(variants[0].split())
    edited_rate, doubled_rate, reordered_rate = (
        (base_sketch == sketch).mean() for sketch in sketches
    )
    assert edited_rate == pytest.approx((len(a & b) / len(a | b)) ** 3, abs=0.04)
    assert doubled_rate == pytest.approx(0.5**3, abs=0.03) and reordered_rate < 0.05
    assert minhash.link(pa.array([text, *variants]), np.arange(4)).tolist() == [
        0,
        0,
        2,
        3,
    ]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir)}
    )
    cluster_sizes = Counter(expected.values())
    rows = sorted(queries.near_duplicate_groups(spark, sample_dir).collect())
    assert rows == [
        (n, label, cluster_sizes[label], n == label)
        for n, label in sorted(expected.items())
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the row count of each tiled comparison."""
    row_counts = []
    original_compare = near_duplicates._compare_in_tiles

    def compare_and_count(*args):
        compared_df = materialize(original_compare(*args))
        row_counts.append(compared_df.count())
        return compared_df

    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", compare_and_count)
    return row_counts


def test_excerpt_pivot_does_not_cause_quadratic_comparisons(spark, tile_rows):
    original = generate_text(1, 200)
    texts = [
        " ".join(original.split()[:145]),
        *(f"{original} tail{n}" for n in range(1200)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    actual = near_duplicates.cluster_near_duplicates(docs, block_texts=16).collect()
    assert Counter(row.class_id for row in actual) == {0: 1, 1: 1200}
    assert sum(tile_rows) < 5 * len(texts)


def test_oversized_buckets_do_not_miss_duplicates(spark, tile_rows):
    original = generate_text(1, 150)
    shared_passage = generate_text(2, 80)
    texts = [original] * 60 + [
        apply_random_edits(original, 1 + n % 9, n) for n in range(90)
    ]
    texts += [f"{generate_text(100 + n, 3 + n)} {shared_passage}" for n in range(60)]
    texts += [
        apply_random_edits(text, 1, 500 + n) for n, text in enumerate(texts[60::4])
    ]
    texts += itertools.accumulate(
        range(15),
        lambda text, n: apply_random_edits(text, 3, 900 + n),
        initial=original,
    )
    docs = documents(spark, list(enumerate(texts)))
    actual = near_duplicates.cluster_near_duplicates(docs, block_texts=4).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(
        dict(enumerate(texts))
    )
    assert sum(tile_rows) > 0


def test_deduplication_keeps_one_unchanged_row_per_edge_case_cluster(spark):
    long_duplicate = (
        1000,
        apply_random_edits(EDGE_CASE_ROWS[9][1], 200, 1),
        "north",
        "web",
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, long_duplicate])
    )
    expected = [
        row for n, row in enumerate(EDGE_CASE_ROWS[:-1]) if n not in (1, 2, 11, 12)
    ]
    assert Counter(deduplicated_df.collect()) == Counter(
        documents(spark, expected).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.cluster_near_duplicates(documents(spark, [])).collect() == []
