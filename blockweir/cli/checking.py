"""Commands that compare results with pinned baselines and exit non-zero on a mismatch."""

import json
import sys
from argparse import ArgumentParser, Namespace
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from blockweir.adhoc.query import load_views, run_sql
from blockweir.cli.common import (
    EXIT_FAILED,
    add_command,
    output_result,
    open_dataset,
    output_options,
    source_options,
)
from blockweir.errors import BrokenViewError
from blockweir.quality.checks import (
    PRODUCTION_PINS,
    Check,
    built_in_checks,
    collect_metrics,
    run_checks,
)
from blockweir.quality.golden import diff_with_golden, write_golden_rows
from blockweir.sources.scratch import materialized


def add_commands(subparsers: Any) -> None:
    """Register the data quality subcommands."""
    checks_help = "folder with a pinned NAME.json for every check, and a NAME.sql for each of your own"
    parser = add_command(
        subparsers, check, source_options, _views_option, output_options
    )
    parser.add_argument("--checks", type=Path, metavar="FOLDER", help=checks_help)
    parser = add_command(subparsers, pin_checks, source_options, _views_option)
    parser.add_argument(
        "--checks", type=Path, metavar="FOLDER", help=checks_help, required=True
    )

    for handler, options in ((pin, []), (diff, [output_options])):
        parser = add_command(
            subparsers, handler, source_options, _views_option, *options
        )
        parser.add_argument("query", help="one query in Spark SQL")
        parser.add_argument(
            "--pinned",
            required=True,
            metavar="PATH",
            help="where the pinned rows are kept",
        )


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality checks, and fail if a metric differs from its baseline or a view cannot be loaded."""
    results_df = run_checks(
        spark, _load_checks(spark, args), args.checks or PRODUCTION_PINS
    )
    output_result(results_df, args)
    try:
        load_views(open_dataset(spark, args), args.views)
    except BrokenViewError as error:
        print(f"broken view in {error}", file=sys.stderr)
        return EXIT_FAILED
    return 0 if results_df.filter("NOT passed").isEmpty() else EXIT_FAILED


def pin_checks(spark: SparkSession, args: Namespace) -> None:
    """Save the current metrics as the baseline for each check that does not have one yet."""
    args.checks.mkdir(parents=True, exist_ok=True)
    for name, check_fn in _load_checks(spark, args).items():
        baseline_path = args.checks / f"{name}.json"
        if not baseline_path.exists():
            baseline_path.write_text(json.dumps([collect_metrics(check_fn)]) + "\n")
            print(baseline_path)


def pin(spark: SparkSession, args: Namespace) -> None:
    """Save the full result of a query as a JSON baseline."""
    write_golden_rows(
        run_sql(open_dataset(spark, args), args.query, args.views), args.pinned
    )


def diff(spark: SparkSession, args: Namespace) -> int:
    """List the rows that differ between a query result and its baseline, and fail if there are any."""
    result_df = run_sql(open_dataset(spark, args), args.query, args.views)
    diff_df = materialized(diff_with_golden(result_df, args.pinned))
    output_result(diff_df, args)
    return 0 if diff_df.isEmpty() else EXIT_FAILED


def _views_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--views", type=Path, metavar="FOLDER", help="your own view files"
    )


def _load_checks(spark: SparkSession, args: Namespace) -> dict[str, Check]:
    data = open_dataset(spark, args)
    sql_files = sorted(args.checks.glob("*.sql")) if args.checks else []
    user_checks = {
        file.stem: partial(run_sql, data, file.read_text(), args.views)
        for file in sql_files
    }
    return {**built_in_checks(data), **user_checks}
