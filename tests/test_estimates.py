"""Tests that compare approximate aggregations with exact results."""

import pytest

from blockweir.reports.index import approx_active_accounts, approx_busiest_deployments
from blockweir.reports.queue import approx_signal_quantiles
from blockweir.reports.sql import get_sql
from tests.support.chain import UNIT
from tests.support.compare import collect_sorted_rows, run_duckdb
from tests.support.sessions import sample_folder, session_with
from tests.support.unruly import populate_fuzzed_chain


@pytest.fixture(params=["sf0.1", "unruly"])
def folder(request, chain):
    return (
        populate_fuzzed_chain(chain, seed=3).dataset().folder
        if request.param == "unruly"
        else str(sample_folder("sf0.1"))
    )


def test_approx_active_accounts_are_within_three_percent(spark, folder):
    session = session_with(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    exact_counts = {
        (role, period): n
        for role, period, n in run_duckdb(folder, get_sql("active_accounts"))[1]
    }
    approx_counts = {
        (role, period): n
        for role, period, n in approx_active_accounts(session, folder).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    values_by_population = dict(run_duckdb(folder, get_sql("signal_by_population"))[1])
    rows = collect_sorted_rows(approx_signal_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (name, p)
        for name in sorted(values_by_population)
        for p in (10, 25, 50, 75, 90, 99)
    ]
    for population, percentile, size, estimate in rows:
        ranks = [
            rank
            for rank, value in enumerate(values_by_population[population], 1)
            if value == estimate
        ]
        assert size == len(values_by_population[population])
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= 0.001 * size + 1
        )


def test_approx_busiest_deployments_match_exact_results(spark, folder):
    assert (
        approx_busiest_deployments(spark, folder).collect()
        == run_duckdb(folder, get_sql("busiest_deployments"))[1]
    )


def test_single_value_population_returns_that_value_for_all_quantiles(spark, chain):
    chain.sealed("Signalled", signal=UNIT // 4)
    quantiles_df = approx_signal_quantiles(spark, chain.dataset())
    assert (
        collect_sorted_rows(quantiles_df, "population", "deployments", "net_signal")
        == [("unserved", 1, 0.25)] * 6
    )
