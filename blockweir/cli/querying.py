"""Commands for reports, ad hoc queries, table metadata and the pickup model."""

import inspect
from argparse import Namespace
from pathlib import Path
from typing import Any, get_args

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from blockweir.adhoc import descriptions
from blockweir.adhoc.declared import write_starter_views
from blockweir.adhoc.query import run_sql
from blockweir.adhoc.views import get_column_metadata, get_relation_loaders
from blockweir.cli.common import (
    add_command,
    output_result,
    open_dataset,
    output_options,
    source_options,
)
from blockweir.models.pickup import score_queue, train_pickup_model
from blockweir.plans.browse import entity_lookup
from blockweir.reports import Report, all_reports
from blockweir.sources.blocks import block_span
from blockweir.sources.files import Folder


def add_commands(subparsers: Any) -> None:
    """Register the query and reporting subcommands."""
    report_subparsers = add_command(subparsers, report).add_subparsers(
        title="reports", metavar="REPORT", required=True
    )
    for name, report_fn in sorted(all_reports().items()):
        parser = report_subparsers.add_parser(
            name, help=report_fn.__doc__, description=report_fn.__doc__
        )
        parser.set_defaults(report=report_fn)
        source_options(parser)
        output_options(parser)
        for parameter in _get_report_parameters(report_fn):
            value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )

    parser = add_command(subparsers, sql, source_options, output_options)
    parser.add_argument("query", help="one query in Spark SQL")
    parser.add_argument(
        "--views", type=Path, metavar="FOLDER", help="your own view files"
    )

    parser = add_command(subparsers, tables, source_options)
    parser.add_argument("name", nargs="?", help="a table or view")
    parser.add_argument(
        "--columns", action="store_true", help="list the columns of each"
    )

    parser = add_command(subparsers, describe, source_options)
    parser.add_argument("name", nargs="?", help="a table or view")
    parser.add_argument(
        "--descriptions",
        type=Path,
        metavar="FILE",
        help="your own descriptions, in TOML",
    )
    parser.add_argument(
        "--views", type=Path, metavar="FOLDER", help="your own view files"
    )

    add_command(subparsers, seed_descriptions, source_options).add_argument(
        "file", type=Path, help="a TOML file"
    )
    add_command(subparsers, starter_views, source_options).add_argument(
        "folder", type=Path, help="for the view files"
    )

    id_group = add_command(
        subparsers, entity, source_options, output_options
    ).add_mutually_exclusive_group(required=True)
    id_group.add_argument("--id", help="an entity id such as 000380000000-000012")
    id_group.add_argument(
        "--ids-from", metavar="PATH", help="text with one entity id on each line"
    )

    for handler, options in ((train_pickup, []), (score_pickup, [output_options])):
        parser = add_command(subparsers, handler, source_options, *options)
        parser.add_argument(
            "--model", required=True, metavar="FOLDER", help="where the model is kept"
        )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report."""
    report_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_report_parameters(args.report)
    }
    output_result(args.report(spark, open_dataset(spark, args), **report_kwargs), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run read-only SQL over event tables, built-in views and user-defined views."""
    output_result(run_sql(open_dataset(spark, args), args.query, args.views), args)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List all queryable tables and views, or the columns of one, flagging columns that need a cast."""
    data = open_dataset(spark, args)

    def format_columns(name: str) -> list[str]:
        return [
            " ".join(filter(None, column)) for column in get_column_metadata(data, name)
        ]

    if args.name:
        print("\n".join(format_columns(args.name)))
    else:
        print(
            "\n".join(
                f"{name}: {', '.join(format_columns(name))}" if args.columns else name
                for name in get_relation_loaders(data)
            )
        )


def describe(spark: SparkSession, args: Namespace) -> None:
    """Print descriptions of all tables and views, or of a single table or view and its columns."""
    descriptions_df = descriptions.describe(
        open_dataset(spark, args), args.name, args.descriptions, args.views
    )
    for *fields, description in descriptions_df.collect():
        print(
            " ".join(filter(None, fields)) + (f": {description}" if description else "")
        )


def seed_descriptions(spark: SparkSession, args: Namespace) -> None:
    """Add missing entries to a descriptions file from the ABIs. Existing entries are preserved."""
    print(
        f"{descriptions.seed_descriptions(open_dataset(spark, args), args.file)} descriptions added"
    )


def starter_views(spark: SparkSession, args: Namespace) -> None:
    """Write view files that select every parameter of every event table by its ABI name."""
    write_starter_views(
        open_dataset(spark, args).catalog,
        Folder(spark, f"file://{args.folder.resolve()}"),
    )


def entity(spark: SparkSession, args: Namespace) -> None:
    """Fetch events by entity id."""
    ids = spark.read.text(args.ids_from).toDF("entity_id") if args.ids_from else args.id
    data = open_dataset(spark, args)
    output_result(
        entity_lookup(data.all_history(), ids, data.unsealable_events()), args
    )


def train_pickup(spark: SparkSession, args: Namespace) -> None:
    """Train the queue pickup model on the full history and save it to a new directory."""
    data = open_dataset(spark, args)
    train_pickup_model(
        data.curation, data.allocations, block_span(data.allocations)
    ).save(args.model)


def score_pickup(spark: SparkSession, args: Namespace) -> None:
    """Score the current queue with a saved pickup model."""
    data = open_dataset(spark, args)
    output_result(
        score_queue(
            LogisticRegressionModel.load(args.model), data.curation, data.allocations
        ),
        args,
    )


def _get_report_parameters(report_fn: Report) -> list[inspect.Parameter]:
    """Return a report's parameters, excluding the leading Spark session and dataset."""
    return list(inspect.signature(report_fn).parameters.values())[2:]
