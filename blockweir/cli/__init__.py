"""Command-line interface."""

import argparse
import logging
import sys
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from blockweir.cli import checking, loading, querying
from blockweir.cli.common import EXIT_REFUSED
from blockweir.errors import BlockweirError
from blockweir.session import build_session
from blockweir.sources.scratch import scratch_scope

# Commands that do not need a writable scratch directory.
_READ_ONLY = (querying.sql, querying.tables, querying.describe)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="blockweir",
        description="Decode, store and analyse a staking protocol's event logs.",
        epilog="Exit status: 0 on success, 1 if a check, comparison or import fails, 2 if the request is refused.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (querying, loading, checking):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blockweir").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with nullcontext() if args.run in _READ_ONLY else scratch_scope(spark):
            return args.run(spark, args) or 0
    except (
        BlockweirError,
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"blockweir: {type(error).__name__}: {error}", file=sys.stderr)
        return EXIT_REFUSED
