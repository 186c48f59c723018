"""Data quality checks: single-row integer metrics that should change only when the data changes."""

import json
import logging
from collections.abc import Callable, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from blockweir.errors import BlockweirError
from blockweir.functions.amounts import to_whole_units
from blockweir.plans.allocations import open_allocations
from blockweir.plans.curation import deployment_signal
from blockweir.plans.queue import SHORTLIST_SIGNAL_THRESHOLD, get_queued_deployments
from blockweir.sources.dataset import Dataset
from blockweir.sources.inputs import literal_table

# Baseline metrics for the built-in checks, taken from one full backfill of the production chain.
PRODUCTION_PINS = files("blockweir.quality") / "pinned"

Check = Callable[[], DataFrame]
Metrics = dict[str, int | None]

_CHECK_ERRORS = (
    BlockweirError,
    PySparkException,
    Py4JJavaError,
    OSError,
    TypeError,
    ValueError,
)
_log = logging.getLogger(__name__)


def check_populations(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Count ever-signalled, still-signalled and served deployments to check that history is complete."""
    deployments = deployment_signal(curation).unionByName(
        open_allocations(allocations), allowMissingColumns=True
    )
    return deployments.agg(
        count("net_signal").alias("deployments_ever_signalled"),
        count_if(col("net_signal") > 0).alias("still_signalled"),
        count("open_allocations").alias("deployments_with_open_alloc"),
    )


def check_port_queue(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the queue size, shortlist size and largest queued net signal in whole units."""
    signal = to_whole_units(col("net_signal"))
    return get_queued_deployments(curation, allocations).agg(
        count("*").alias("unserved_signalled"),
        count_if(signal > SHORTLIST_SIGNAL_THRESHOLD).alias(
            f"unserved_over_{SHORTLIST_SIGNAL_THRESHOLD}"
        ),
        F.max(signal).alias("largest_net_signal"),
    )


def compute_check_metrics(deployments: DataFrame) -> DataFrame:
    """Compute both checks' metrics in one row from per-deployment signal, curator and open allocation totals."""
    has_signal = col("net_signal") > 0
    is_served = col("open_allocations") > 0
    queued_signal = when(has_signal & ~is_served, to_whole_units(col("net_signal")))
    return deployments.agg(
        count_if(col("curators") > 0).alias("deployments_ever_signalled"),
        count_if(has_signal).alias("still_signalled"),
        count_if(is_served).alias("deployments_with_open_alloc"),
        count(queued_signal).alias("unserved_signalled"),
        count_if(queued_signal > SHORTLIST_SIGNAL_THRESHOLD).alias(
            f"unserved_over_{SHORTLIST_SIGNAL_THRESHOLD}"
        ),
        F.max(queued_signal).alias("largest_net_signal"),
    )


def built_in_checks(data: Dataset) -> dict[str, Check]:
    """Return the two built-in checks, keyed by baseline file name."""
    return {
        "populations": lambda: check_populations(data.curation, data.allocations),
        "port-queue": lambda: check_port_queue(data.curation, data.allocations),
    }


def collect_metrics(check: Check) -> Metrics:
    """Run a check and return its metrics, keyed by column name."""
    return _collect_single_row([row.asDict() for row in check().take(2)])


def run_checks(
    spark: SparkSession,
    checks: Mapping[str, Check],
    baselines: Traversable = PRODUCTION_PINS,
) -> DataFrame:
    """Compare each check with ``<baselines>/<name>.json`` by column name and return one row per metric.

    A broken check does not raise. A metric missing from either side fails, so broken views,
    missing columns and missing files are all reported as failures; the cause is logged.
    """

    def compare_with_baseline(name: str) -> list[tuple]:
        expected = _try_get_metrics(
            name,
            lambda: _collect_single_row(
                json.loads((baselines / f"{name}.json").read_text())
            ),
        )
        actual = _try_get_metrics(name, lambda: collect_metrics(checks[name]))
        matched = dict(actual.items() & expected.items())
        metric_names = list({**actual, **expected}) or ["unavailable"]
        return [
            (name, metric, actual.get(metric), expected.get(metric), metric in matched)
            for metric in metric_names
        ]

    results = [row for name in checks for row in compare_with_baseline(name)]
    schema = "check_name string, measure string, actual bigint, expected bigint, passed boolean"
    return literal_table(spark, results, schema)


def _collect_single_row(rows: list[dict]) -> Metrics:
    if not isinstance(rows, list) or len(rows) != 1:
        raise ValueError("a check has exactly one row")
    metrics = {
        name: None if value is None else int(value)
        for name, value in dict(rows[0]).items()
    }
    if metrics != rows[0]:
        raise ValueError("a check has only whole numbers")
    return metrics


def _try_get_metrics(name: str, get_metrics: Callable[[], Metrics]) -> Metrics:
    try:
        return get_metrics()
    except _CHECK_ERRORS as error:
        _log.error("check %s cannot pass: %s", name, error)
        return {}
