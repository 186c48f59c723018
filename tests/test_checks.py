"""Tests for data quality checks against pinned values and for golden file comparisons."""

import pytest
from py4j.protocol import Py4JJavaError

from blockweir.quality.checks import run_checks
from blockweir.quality.golden import diff_with_golden, write_golden_rows
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "pinned", "outcome"),
    [
        (
            "SELECT 1 AS a, 2 AS b",
            '[{"b": 2, "a": 1}]',
            [("a", 1, 1, True), ("b", 2, 2, True)],
        ),
        (
            "SELECT 1 AS a, NULL AS b",
            '[{"a": 2, "b": null}]',
            [("a", 1, 2, False), ("b", None, None, True)],
        ),
        (
            "SELECT 1 AS a",
            '[{"b": null}]',
            [("a", 1, None, False), ("b", None, None, False)],
        ),
        ("SELECT a FROM no_such_view", '[{"a": 1}]', [("a", None, 1, False)]),
        ("SELECT 1 DIV id AS a FROM range(1)", '[{"a": 1}]', [("a", None, 1, False)]),
        ("SELECT 1 AS a FROM range(2)", '[{"a": 1}]', [("a", None, 1, False)]),
        ("SELECT 1.5 AS a", '[{"a": 1}]', [("a", None, 1, False)]),
        ("SELECT 1 AS a", None, [("a", 1, None, False)]),
        ("SELECT a FROM no_such_view", "[", [("unavailable", None, None, False)]),
    ],
)
def test_metrics_are_compared_by_name_and_missing_values_fail(
    spark, tmp_path, query, pinned, outcome
):
    if pinned:
        (tmp_path / "mine.json").write_text(pinned)
    assert (
        collect_sorted_rows(
            run_checks(spark, {"mine": lambda: spark.sql(query)}, tmp_path).drop(
                "check_name"
            )
        )
        == outcome
    )


def test_golden_rows_preserve_nulls_and_decimal_precision(spark, tmp_path):
    def make_df(last_digit):
        return spark.sql(
            f"SELECT * FROM VALUES ('a', {'9' * 37}{last_digit}), (NULL, NULL) AS t (id, amount)"
        )

    path = str(tmp_path / "pinned")
    write_golden_rows(make_df(9), path)
    assert diff_with_golden(make_df(9).select("amount", "id"), path).collect() == []
    assert collect_sorted_rows(diff_with_golden(make_df(8), path)) == [
        ("missing", "a", 10**38 - 1),
        ("unexpected", "a", 10**38 - 2),
    ]


def test_handwritten_golden_file_is_parsed_strictly(spark, tmp_path):
    path = tmp_path / "ids.json"
    path.write_text('[\n  {"id": 1},\n  {"id": 0}\n]')
    assert diff_with_golden(spark.range(2), str(path)).collect() == []
    path.write_text('[{"id": "one"}]')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        diff_with_golden(spark.range(2), str(path)).collect()
