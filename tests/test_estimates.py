"""Compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerloom.analytics.sketches import approx_active_customers, approx_sale_quantiles
from tests.comparing import run_sql

pytestmark = pytest.mark.parametrize(
    "data", ["large_sample_dir", "hostile_dir", "empty_dir"]
)


def test_approx_distinct_customer_counts_are_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:-1]: row[-1] for row in approx_active_customers(spark, data_dir).collect()
    }
    exact = {
        row[:-1]: row[-1] for row in run_sql("exact_active_customers", data_dir)[1]
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:2]: row for row in approx_sale_quantiles(spark, data_dir).collect()
    }
    amounts_by_group = {
        row[:2]: row[-1] for row in run_sql("sorted_sale_amounts", data_dir)[1]
    }
    assert estimates.keys() == amounts_by_group.keys()
    for group, amounts in amounts_by_group.items():
        row, tolerance = estimates[group], 0.002 * len(amounts) + 1
        assert row.transactions == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
