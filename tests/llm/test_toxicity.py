"""Tests for the toxicity model's gradients and its accuracy on held-out and synthetic documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugeway.llm import queries, recurrent, toxicity, word_inputs
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
)

FAST_TRAINING_CONFIG = toxicity.TrainingConfig(iterations=2, steps=60)


def make_labelled_documents(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n % 70)} {'' if n % 5 else TOXIC_WORDS[n % 3]} {generate_text(-n, 20)}",
        )
        for n in range(100, 400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (100, 0),
        (99, None),
        (None, 1),
        (777, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return documents(spark, rows + EDGE_CASE_ROWS), labels_df


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_toxicity(*make_labelled_documents(spark), FAST_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in recurrent.init_gru_weights(3, 2, rng).items()
    }
    weights["table"] = np.vstack([np.zeros(3), rng.normal(0, 0.2, (4, 3))])
    embedding_ids = rng.integers(0, 5, (8, len(word_inputs.INPUT_WEIGHTS)))
    output_grad = rng.normal(size=2)

    def run_forward():
        return recurrent.forward(
            weights, word_inputs.embed(weights["table"], embedding_ids).reshape(4, 2, 3)
        )

    gradients, input_grad = run_forward()[1](output_grad)
    gradients["table"] = word_inputs.compute_embedding_gradient(
        weights["table"], embedding_ids, input_grad.reshape(8, 3)
    )
    for name, values in weights.items():
        for index in list(np.ndindex(values.shape))[3 * (name == "table") :]:
            baseline = run_forward()[0] @ output_grad
            values[index] += 1e-7
            assert (run_forward()[0] @ output_grad - baseline) / 1e-7 == pytest.approx(
                gradients[name][index], abs=1e-4
            )
            values[index] -= 1e-7


def test_detects_toxic_word_at_any_position(model):
    words = generate_text(7, 100).split()
    toxic_texts = [" ".join([*words[:n], "Grubnik!", *words[n:]]) for n in range(101)]
    long_text = generate_text(8, 40_000)
    scores = model.score_texts(
        pa.array([" ".join(words), long_text, f"{long_text} zorkface", *toxic_texts])
    )
    assert scores[:2].max() < 0.5 < scores[2:].min()


def test_training_is_independent_of_partitioning(spark, model):
    docs_df, labels_df = make_labelled_documents(spark)
    retrained = toxicity.fit_toxicity(
        docs_df.repartition(5), labels_df.repartition(3), FAST_TRAINING_CONFIG
    )
    assert all(
        (retrained.weights[name] == values).all()
        for name, values in model.weights.items()
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS + [(5000, "you blimphead")])
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows[:4]] == [0, 0, 0, 0]
    non_toxic_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert Counter(non_toxic_rows) == Counter(
        documents(spark, EDGE_CASE_ROWS).collect()
    )


@pytest.mark.parametrize(
    ("condition", "score"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_fits_constant_model_when_a_class_is_missing(spark, condition, score):
    docs_df, labels_df = make_labelled_documents(spark)
    constant_model = toxicity.fit_toxicity(docs_df, labels_df.filter(condition))
    assert constant_model.score_texts(pa.array(["grubnik", "fine", ""])).tolist() == [
        score,
        score,
        0,
    ]


def test_held_out_accuracy(spark, large_dir):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] > 0.85 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
