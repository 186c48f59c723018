"""Test each report against its reference SQL on clean, dirty, fuzzed and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blockweir.operators import running
from blockweir.reports import all_reports
from blockweir.reports.sql import has_sql, get_sql
from tests.support.chain import Chain
from tests.support.compare import assert_matches_sql, run_duckdb
from tests.support.sessions import NO_BROADCAST, sample_folder, session_with
from tests.support.unruly import populate_fuzzed_chain

REPORTS = all_reports()
FUZZ_SEED = 1

# Report results must not depend on these settings.
NON_DEFAULT_SETTINGS = NO_BROADCAST | {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd", "unruly", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """Yield a future for each selected report's SQL comparison. The dataset is small, so they run concurrently."""
    chain = Chain(spark, tmp_path_factory.mktemp("chain"))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "unruly":
            patch.setattr(running, "MIN_SLICE_ROWS", 2)
            patch.setattr(running, "SLICES_PER_PARTITION", 100)
            spark, data_dir = (
                session_with(spark, NON_DEFAULT_SETTINGS),
                populate_fuzzed_chain(chain, FUZZ_SEED).dataset().folder,
            )
        elif request.param == "empty":
            data_dir = chain.dataset().folder
        elif sample_folder(request.param).exists():
            data_dir = str(sample_folder(request.param))
        else:
            pytest.skip(f"there are no sample tables named {request.param}")

        def compare_with_sql(name):
            assert_matches_sql(REPORTS[name](spark, data_dir), data_dir, get_sql(name))

        test_params = [
            item.callspec.params
            for item in request.session.items
            if "comparisons" in item.fixturenames
        ]
        report_names = [
            params["name"]
            for params in test_params
            if params["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare_with_sql, name) for name in report_names}


@pytest.mark.parametrize("name", [name for name in REPORTS if has_sql(name)])
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in REPORTS if not has_sql(name)])
def test_estimate_or_model_is_empty_without_events(spark, chain, name):
    assert REPORTS[name](spark, chain.dataset()).collect() == []


def test_every_reference_query_returns_rows_on_fuzzed_chain(chain):
    data_dir = populate_fuzzed_chain(chain, FUZZ_SEED).dataset().folder
    assert [
        name
        for name in REPORTS
        if has_sql(name) and not run_duckdb(data_dir, get_sql(name))[1]
    ] == []
