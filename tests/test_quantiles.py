"""Tests comparing approximate pressure quantiles with each pump's sorted values."""

from bisect import bisect_left, bisect_right

import pytest

from gaugeway.pumps import duckdb_sql, queries
from tests.support import rows_of, run_duckdb


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = rows_of(queries.approx_psi_quantiles(spark, data_dir))
    sorted_pressures = rows_of(run_duckdb(data_dir, duckdb_sql.SORTED_PRESSURES))
    for (pump, count, *quantiles), (expected_pump, values) in zip(
        estimates, sorted_pressures, strict=True
    ):
        assert (pump, count) == (expected_pump, len(values))
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * count, probability * count - max_rank)
                <= 0.002 * count + 1
            )
