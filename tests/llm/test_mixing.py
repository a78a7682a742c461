"""Test that mixture weights meet their target and the schedule meets its token budgets."""

import itertools
from collections import Counter

import numpy as np
import pytest

from gaugeway.llm import queries
from gaugeway.llm.mixing import MixTarget, choose_exponent, plan_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows

SIZES = np.array([10, 300, 9000])
COUNTS = np.array([4, 2, 1])
EXPANDED_SIZES = np.repeat(SIZES, COUNTS)


def weights(exponent, sizes=EXPANDED_SIZES):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(probs):
    return -(probs * np.log2(probs)).sum()


def test_exponent_meets_target_entropy():
    def solve_exponent(**target):
        return choose_exponent(SIZES, COUNTS, MixTarget(max_epochs=1e9, **target))

    assert entropy(weights(solve_exponent(entropy_bits=2.0))) == pytest.approx(2.0)
    assert [
        solve_exponent(evenness=0),
        solve_exponent(entropy_bits=0.0),
    ] == pytest.approx([1, 1])
    assert [
        solve_exponent(evenness=1),
        solve_exponent(entropy_bits=9.0),
    ] == pytest.approx([0, 0], abs=1e-6)


def test_max_epochs_takes_precedence_over_evenness():
    exponent = choose_exponent(
        SIZES, COUNTS, MixTarget(evenness=1, max_epochs=3, budget=5000)
    )
    assert (weights(exponent) * 5000 / EXPANDED_SIZES).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="more than 2 passes"):
        choose_exponent(SIZES, COUNTS, MixTarget(max_epochs=2, budget=10**6))


def test_schedule_fills_budgets_with_shuffled_blocks(spark, as_if_large):
    sources = ["hot"] * 300 + ["mid"] * 60 + [None] * 20
    docs = documents(
        spark,
        [(n, generate_text(n, 5 + n % 20), "x", s) for n, s in enumerate(sources)],
    )
    mixture = plan_mixture(docs, MixTarget(block_tokens=60, max_epochs=3.5))
    schedule = mixture.schedule.orderBy("position").collect()
    source_plans = mixture.sources.collect()
    expected = weights(
        mixture.exponent, np.array([source.tokens for source in source_plans])
    )
    assert [source.weight for source in source_plans] == pytest.approx(expected)
    for source in source_plans:
        source_rows = [row for row in schedule if row.source == source.source]
        *starts, total_tokens = itertools.accumulate(
            (row.n_tokens for row in source_rows), initial=0
        )
        assert [row.start for row in source_rows] == starts and abs(
            total_tokens - source.budget
        ) <= 13
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert (
            np.ptp(
                [
                    doc_counts[n]
                    for n, name in enumerate(sources)
                    if name == source.source
                ]
            )
            <= 1
        )
        block_runs = [
            key
            for key, _ in itertools.groupby(
                (row.epoch, row.block) for row in source_rows
            )
        ]
        assert len(block_runs) == len(set(block_runs))

    first_epoch, second_epoch = (
        [r.doc_id for r in schedule if r.source is None and r.epoch == n]
        for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    mixed_df = mixture.apply(docs.repartition(3))
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in schedule
    )


def test_mixing_balances_sources_and_preserves_token_count(spark, sample_dir):
    tokens_before, tokens_after = Counter(), Counter()
    for doc in read_table_rows(sample_dir):
        tokens_before[doc["source"]] += len(doc["text"].split()) + 1
    for row in queries.temperature_mix(spark, sample_dir).collect():
        tokens_after[row.source] += row.n_tokens
    assert tokens_after.total() == pytest.approx(tokens_before.total(), rel=0.01)
    assert np.std(list(tokens_after.values())) < 0.6 * np.std(
        list(tokens_before.values())
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "one", "none"]
)
def test_proportional_weights_return_edge_case_rows_unchanged(spark, rows):
    docs = documents(spark, rows)
    mixed_df = plan_mixture(docs, MixTarget(evenness=0)).apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(docs.collect())
