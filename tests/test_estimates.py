"""Tests that compare approximate reports with exact results from DuckDB."""

import math

from hourmesh.analytics.duckdb_sql import PM25_HISTORY
from hourmesh.analytics.queries import pm_percentiles
from hourmesh.quality.duckdb_sql import EXACT_COVERAGE
from hourmesh.quality.queries import distinct_coverage
from tests.compare import run_sql


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"SELECT state, list(pm2_5 ORDER BY pm2_5) AS ranked FROM {PM25_HISTORY} GROUP BY state"
    exact = {row["state"]: row["ranked"] for row in run_sql(sql, data_dir).to_pylist()}
    estimates = pm_percentiles(spark, data_dir).collect()
    assert {row.state: row.n_values for row in estimates} == {
        s: len(v) for s, v in exact.items()
    }
    for row in estimates:
        sorted_values = exact[row.state]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(sorted_values)), len(sorted_values)
            )
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_coverage_is_within_five_percent(spark, data_dir):
    exact_rows = run_sql(EXACT_COVERAGE, data_dir).to_pylist()
    exact = {(row["source"], row["local_day"]): row for row in exact_rows}
    estimates = {
        (r.source, r.local_day): r for r in distinct_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimates[key].n_rows == expected["n_rows"]
        for name in ("cells", "cell_hours"):
            assert abs(estimates[key][f"approx_{name}"] - expected[name]) <= max(
                0.05 * expected[name], 2
            )
