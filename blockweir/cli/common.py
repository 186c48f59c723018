"""Shared CLI options and output helpers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blockweir.errors import RefusedRequestError
from blockweir.ingest.live import LiveDataset
from blockweir.sources.blocks import MAX_BLOCK_NUMBER, BlockRange
from blockweir.sources.bucketed import BucketedDataset
from blockweir.sources.dataset import Dataset

EXIT_FAILED = 1
EXIT_REFUSED = 2

Handler = Callable[[SparkSession, Namespace], int | None]
OptionGroup = Callable[[ArgumentParser], None]


def add_command(
    subparsers: Any, handler: Handler, *option_groups: OptionGroup
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def data_option(parser: ArgumentParser) -> None:
    """Add the ``--data`` option for the input table directory."""
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="folder of the input tables"
    )


def store_option(parser: ArgumentParser) -> None:
    """Add the ``--store`` option for the output table directory."""
    parser.add_argument(
        "--store",
        required=True,
        metavar="FOLDER",
        help="folder of the tables that jobs write",
    )


def source_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_dataset``."""
    data_option(parser)
    parser.add_argument(
        "--live", action="store_true", help="include the tip as well as sealed history"
    )
    parser.add_argument(
        "--history-from",
        metavar="STORE",
        help="read history from this store; implies --live",
    )
    parser.add_argument(
        "--tip-from",
        metavar="STORE",
        help="read the tip from this store; implies --live",
    )
    parser.add_argument(
        "--buckets-from",
        metavar="STORE",
        help="read sealed allocations from their bucketed copy",
    )


def block_options(parser: ArgumentParser) -> None:
    """Add the options used by ``get_block_range``."""
    parser.add_argument(
        "--from-block", type=int, default=0, metavar="N", help="first block"
    )
    parser.add_argument(
        "--to-block", type=int, default=MAX_BLOCK_NUMBER, metavar="N", help="last block"
    )


def output_options(parser: ArgumentParser) -> None:
    """Add the options used by ``output_result``."""
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="of --output",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="rows to print without --output",
    )


def open_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    """Open the sealed or live dataset selected by the CLI options."""
    if args.live or args.history_from or args.tip_from:
        if args.buckets_from:
            raise RefusedRequestError(
                "a bucketed copy holds sealed history only, and cannot be read live"
            )
        return LiveDataset(spark, args.data, args.history_from, args.tip_from)
    return (
        BucketedDataset(spark, args.data, args.buckets_from)
        if args.buckets_from
        else Dataset(spark, args.data)
    )


def get_block_range(args: Namespace) -> BlockRange:
    """Validate and return the range given by ``--from-block`` and ``--to-block``."""
    if not 0 <= args.from_block <= args.to_block:
        raise RefusedRequestError(
            f"there are no blocks from {args.from_block} to {args.to_block}"
        )
    return BlockRange(args.from_block, args.to_block)


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to ``--output`` if set, otherwise print its first rows."""
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.show, truncate=False)
