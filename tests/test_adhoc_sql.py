"""Tests for ad hoc SQL over event tables, built-in views and user-defined view files."""

import pytest

from blockweir.adhoc.query import run_sql
from blockweir.adhoc.views import BUILT_IN_VIEWS
from blockweir.errors import BrokenViewError, RefusedRequestError
from blockweir.ingest.live import LiveDataset
from blockweir.reports.index import event_table_scan, index_status
from blockweir.reports.sql import get_sql
from blockweir.sources import scratch
from blockweir.sources.dataset import Dataset
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.sessions import sample_folder, session_with
from tests.support.unruly import populate_fuzzed_chain


@pytest.fixture
def data(chain):
    for tokens in (3, 20, 100):
        chain.sealed("Deposit", 1, tokens=tokens)
    chain.logged("Deposit", 2, tokens=7)
    chain.logged("EpochRun", 2, epoch=9)
    return chain.dataset()


@pytest.fixture
def views(tmp_path):
    views_dir = tmp_path / "views"
    views_dir.mkdir()
    return views_dir


@pytest.mark.parametrize("name", BUILT_IN_VIEWS)
def test_built_in_views_are_queryable_by_name(spark, name):
    data_dir = str(sample_folder("sf0.001"))
    assert_matches_sql(
        run_sql(Dataset(spark, data_dir), f"SELECT * FROM {name.upper()}"),
        data_dir,
        get_sql(name),
    )


def test_view_files_load_in_name_order_and_can_reference_earlier_views(data, views):
    (views / "20-large.sql").write_text(
        "create view large as select *, ';--' AS mark from amounts where n > 5"
    )
    (views / "10-amounts.sql").write_text(
        "-- It's two views; in one file.\n"
        "CREATE VIEW raw AS SELECT tokens FROM escrow__deposit; /* ; */\n"
        "CREATE OR REPLACE VIEW amounts (n) AS SELECT CAST(tokens AS INT) FROM raw; -- done"
    )
    (views / "notes.txt").write_text("not a view")
    assert run_sql(
        data, "SELECT * FROM large ORDER BY n DESC; -- all", views
    ).collect() == [(100, ";--"), (20, ";--")]


def test_views_are_isolated_between_calls_and_from_caller_session(
    spark, data, views, tmp_path
):
    (views / "10-base.sql").write_text("CREATE VIEW base AS TABLE escrow__deposit")
    other_views = tmp_path / "other"
    other_views.mkdir()
    (other_views / "10-needs-base.sql").write_text(
        "CREATE VIEW counted AS SELECT count(*) AS n FROM base"
    )
    session = session_with(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    session.range(7).createTempView("base")
    data = Dataset(session, data.folder)

    result_df = run_sql(
        data, "SELECT count(*) AS n, current_timezone() AS n FROM base", views
    )
    with pytest.raises(BrokenViewError, match="10-needs-base.sql"):
        run_sql(data, "TABLE counted", other_views)
    assert (
        result_df.collect() == [(3, "Asia/Tokyo")] and result_df.sparkSession is session
    )
    assert session.table("base").count() == 7 and not session.catalog.tableExists(
        "escrow__deposit"
    )


def test_every_listed_table_can_be_scanned_and_queried(spark, data):
    row_counts = dict(
        collect_sorted_rows(index_status(spark, data), "table_name", "n_rows")
    )
    query = " UNION ALL ".join(
        f"SELECT '{name}', count(entity_id) FROM {name}" for name in row_counts
    )
    assert len(row_counts) == 25 and dict(run_sql(data, query).collect()) == row_counts
    assert all(
        event_table_scan(spark, data, name).columns[0] == "entity_id"
        for name in row_counts
    )
    assert event_table_scan(spark, data, "epochs__epoch_run").dtypes[-2:] == [
        ("epoch", "string"),
        ("caller", "string"),
    ]


def test_resolving_a_view_writes_no_scratch_data(data, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", None)
    assert all(run_sql(data, f"TABLE {name}").columns for name in BUILT_IN_VIEWS)


def test_lazy_epoch_totals_handle_non_monotonic_epochs(chain):
    dataset = populate_fuzzed_chain(chain, seed=1).dataset()
    assert_matches_sql(
        run_sql(dataset, "TABLE epoch_totals"), dataset.folder, get_sql("epoch_totals")
    )


def test_live_sql_includes_tip_and_never_sealed_events(spark, data):
    query = "WITH d AS (TABLE escrow__deposit) SELECT epoch, (SELECT count(*) FROM d) FROM epochs__epoch_run"
    assert run_sql(LiveDataset(spark, data.folder), query).collect() == [("9", 4)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM x",
        "FROM escrow__deposit INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT tokens",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet (SELECT 1",
        "EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1\"",
        "CREATE TABLE t USING parquet LOCATION '{target}' AS SELECT 1",
        "SELECT 1; DROP VIEW escrow__deposit",
        "SET spark.sql.ansi.enabled = false",
        "",
    ],
)
def test_rejects_anything_but_a_single_read_only_query(data, tmp_path, statement):
    with pytest.raises(RefusedRequestError):
        run_sql(data, statement.format(target=tmp_path / "target"))
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize(
    "definition",
    [
        "CREATE VIEW v AS SELECT lost_column FROM escrow__deposit",
        "CREATE VIEW v AS SELECT * FROM defined_too_late",
        "CREATE VIEW v AS SELEKT 1",
        "DROP VIEW escrow__deposit",
    ],
)
def test_broken_view_error_includes_file_name(data, views, definition):
    (views / "10-broken.sql").write_text(definition)
    (views / "20-late.sql").write_text("CREATE VIEW defined_too_late AS SELECT 1")
    with pytest.raises(BrokenViewError, match="10-broken.sql"):
        run_sql(data, "SELECT 1", views)
