"""Ready-to-run reports: each is a function of a session and a folder of tables, or a ``Dataset``.

Reports give amounts as exact base-10 text. Those that exercise a job write its tables to a new scratch
folder and return what they read back; the command line runs the same jobs on a folder of your choice.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blockweir.reports import (
    allocations,
    curation,
    disputes,
    epochs,
    index,
    ingestion,
    payments,
    quality,
    queue,
)
from blockweir.sources.dataset import Source

Report = Callable[[SparkSession, Source], DataFrame]


def all_reports() -> dict[str, Report]:
    """Every report by name."""
    return {
        name: function
        for module in (
            queue,
            curation,
            allocations,
            epochs,
            disputes,
            payments,
            index,
            ingestion,
            quality,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
