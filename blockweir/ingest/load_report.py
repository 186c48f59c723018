"""Load metrics collected during a write: stored events, rejected logs and numeric overflows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from blockweir.functions.amounts import AMOUNT
from blockweir.ingest.quarantine import REASONS
from blockweir.sources.catalog import Catalog


@dataclass(frozen=True)
class LoadReport:
    """Counts of ``stored`` events, ``rejected`` logs by reason, and ``overflows`` by ``<table>.<parameter>``.

    An overflow is a number with more than 38 digits. It is stored without truncation, but any view that
    does arithmetic on it fails. Zero counts are omitted.
    """

    stored: int
    rejected: dict[str, int]
    overflows: dict[str, int]

    @classmethod
    def of(cls, metrics: Mapping[str, int]) -> "LoadReport":
        """Build a report from the :func:`load_metrics` values of a batch write or streaming progress update."""

        def get_counts(prefix: str) -> dict[str, int]:
            return {
                name.removeprefix(prefix): n
                for name, n in metrics.items()
                if name.startswith(prefix) and n
            }

        return cls(
            metrics.get("stored", 0), get_counts("rejected "), get_counts("overflow ")
        )

    def rows(self) -> list[tuple[str, str, int]]:
        """Return the report as (measure, subject, count) tuples."""
        measures = {
            "stored": {"events": self.stored},
            "rejected": self.rejected,
            "overflow": self.overflows,
        }
        return [
            (measure, *item)
            for measure, counts in measures.items()
            for item in counts.items()
        ]


def load_metrics(catalog: Catalog) -> list[Column]:
    """Return the aggregate expressions to observe on the rows being written."""
    conditions = {"stored": "rejected IS NULL"}
    conditions |= {
        f"rejected {reason}": f"rejected.reason = '{reason}'" for reason in REASONS
    }
    for event in catalog.listed:
        for column, parameter in zip(event.columns, event.parameters):
            if parameter.abi_type.rstrip("0123456789") in ("int", "uint"):
                exceeds_precision = (
                    f"length(trim(LEADING '-' FROM `{column}`)) > {AMOUNT.precision}"
                )
                qualified_name = f"{event.table_name}.{parameter.name or column}"
                conditions[f"overflow {qualified_name}"] = (
                    f"table_name = '{event.table_name}' AND {exceeds_precision}"
                )
    return [
        expr(f"count_if({condition})").alias(name)
        for name, condition in conditions.items()
    ]
