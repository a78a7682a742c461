"""Test the lattice against brute-force segmentation and document scores against reference sums."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeway.llm import queries
from gaugeway.llm.likelihood import score_documents
from gaugeway.llm.unigrams import END_WORD, PieceVocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import assert_same_rows

SCORES = {
    "a": -1.0,
    "b": -2.0,
    " ": -1.5,
    "ab": -2.5,
    " a": -3.0,
    "aba": -3.5,
    "é": -4.0,
    "bé": -9.0,
}
SMALL_VOCABULARY = PieceVocabulary.from_scores(SCORES)
PIECES = (
    [bytes([n]) for n in range(256)]
    + [None]
    + [p.encode() for p in SCORES if len(p.encode()) > 1]
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PIECES:
            yield from (
                [PIECES.index(data[:length]), *rest]
                for rest in enumerate_segmentations(data[length:])
            )


def tokens(text):
    return [
        word.decode()
        for word in re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    ] + [END_WORD]


def compute_reference_scores(rows, is_held_out, vocabulary):
    counts = Counter(
        t for doc_id, text, *_ in rows if not is_held_out(doc_id) for t in tokens(text)
    )
    words = list({token for row in rows for token in tokens(row[1])})
    log_probs = vocabulary.log_probabilities(
        pa.array(words), vocabulary.log_prior[None]
    )
    log10_by_word = dict(zip(words, log_probs[:, 0] / math.log(10)))
    total = counts.total()
    for doc_id, text, *_ in rows:
        doc_tokens = tokens(text)
        baseline_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc_tokens
        )
        token_stats = (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        yield doc_id, is_held_out(doc_id), *token_stats, baseline_score, float(
            sum(map(log10_by_word.get, doc_tokens))
        )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("abéc", min_size=1, max_size=7), min_size=1, max_size=5))
def test_forward_backward_sums_over_all_segmentations(words):
    lattice = SMALL_VOCABULARY.lattice(pa.array(words))
    expected_counts = np.zeros(len(PIECES))
    for count, (word, log_marginal) in enumerate(
        zip(words, lattice.log_marginals(SMALL_VOCABULARY.log_prior))
    ):
        segmentations = list(enumerate_segmentations(b" " + word.encode()))
        probs = np.exp(
            [SMALL_VOCABULARY.log_prior[piece_ids].sum() for piece_ids in segmentations]
        )
        assert log_marginal == pytest.approx(np.log(probs.sum()))
        for piece_ids, prob in zip(segmentations, probs):
            np.add.at(expected_counts, piece_ids, count * prob / probs.sum())
    assert lattice.expected_uses(
        SMALL_VOCABULARY.log_prior, np.arange(len(words))
    ) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    actual = SMALL_VOCABULARY.log_probabilities(
        pa.array(["c" * 70_000]), SMALL_VOCABULARY.log_prior[None]
    )
    assert actual == pytest.approx(
        SMALL_VOCABULARY.log_prior[ord(" ")]
        + 70_000 * SMALL_VOCABULARY.log_prior[ord("c")]
    )


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_lookup_and_join_match_reference_on_edge_cases(
    spark, as_if_large, frequent_words
):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores_df = score_documents(
        docs, F.col("doc_id") % 3 == 0, SMALL_VOCABULARY, 0, frequent_words
    )
    expected = compute_reference_scores(
        EDGE_CASE_ROWS,
        lambda doc_id: doc_id is not None and doc_id % 3 == 0,
        SMALL_VOCABULARY,
    )
    assert_same_rows(scores_df.drop("score"), list(expected))


def test_fitted_weights_improve_held_out_likelihood(spark, sample_dir):
    actual = queries.lattice_likelihoods(spark, sample_dir).toArrow()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir)]
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2, PieceVocabulary.load()
    )
    assert_same_rows(actual.drop_columns("score"), list(expected))
    held_out = actual.to_pandas().query("held_out")
    assert 0.8 * held_out.vocabulary_score.sum() < held_out.score.sum() < 0


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [(1, "ab")]), F.lit(True), SMALL_VOCABULARY
    ).collect()
    assert row[1:6] == (True, 2, 0, 0, 0) and row.score == pytest.approx(
        row.vocabulary_score
    )
    assert (
        score_documents(documents(spark, []), vocabulary=SMALL_VOCABULARY).collect()
        == []
    )
