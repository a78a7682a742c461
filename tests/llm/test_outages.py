"""Test that operators with a shuffle return the same rows when stages are recomputed."""

import pytest

from gaugeway.llm import queries
from tests.outages import losing_shuffle_output
from tests.support import assert_same_rows, rows_of

QUERIES_WITH_SHUFFLE = [
    queries.balanced_shards,
    queries.temperature_mix,
    queries.lattice_likelihoods,
    queries.nearest_embeddings,
    queries.token_file_index,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SHUFFLE, ids=lambda query: query.__name__
)
def test_lost_shuffle_output_does_not_change_results(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = rows_of(query(spark, data_dir))
    with losing_shuffle_output(spark, pause=0.3) as losses:
        actual = rows_of(query(spark, data_dir))
    assert losses and expected
    assert_same_rows(actual, expected)
