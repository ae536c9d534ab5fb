"""The accounts, label and ranking queries against DuckDB statements of the same rules."""

import pytest

from screenwise.operators import accounts as acc
from screenwise.operators import labels as lab
from screenwise.operators import value_rank as vr
from screenwise.plans import jobs

from .conftest import assert_same_rows

CASES = [
    (jobs.accounts_current, acc.ACCOUNTS_CURRENT_SQL, ["ticker", "year"]),
    (jobs.growth_labels, lab.GROWTH_LABELS_SQL, ["ticker"]),
    (jobs.profitability_labels, lab.PROFITABILITY_LABELS_SQL, ["ticker"]),
    (jobs.liquidity_label, lab.LIQUIDITY_LABEL_SQL, ["ticker"]),
    (jobs.valuation_labels, lab.VALUATION_LABELS_SQL, ["ticker"]),
    (jobs.leverage_labels, lab.LEVERAGE_LABELS_SQL, ["ticker"]),
    (jobs.earnings_yield_label, lab.EARNINGS_YIELD_LABEL_SQL, ["ticker"]),
    (jobs.leverage_ratios, lab.LEVERAGE_RATIOS_SQL, ["ticker", "year"]),
    (jobs.metric_means, lab.METRIC_MEANS_SQL, ["ticker", "metric"]),
    (jobs.value_quality_rank, vr.VALUE_QUALITY_RANK_SQL, ["ticker"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf01, duck, job, sql, key):
    assert_same_rows(job(spark, sf01), duck, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    """Repeated loads that tie on the latest load time, NULLs and copies give the same rows."""
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, key)
