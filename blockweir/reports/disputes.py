"""Reports on disputes."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.plans import disputes
from blockweir.sources.dataset import Dataset, Source


def dispute_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each indexing and query dispute with its outcome, or ``Undecided``."""
    return cast_amounts_to_string(
        disputes.dispute_outcomes(Dataset.of(spark, source).disputes)
    )


def dispute_full_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return disputes across all three types and four resolutions, including legacy and cancelled disputes."""
    return disputes.dispute_full_lifecycle(Dataset.of(spark, source).disputes)


def disputed_proofs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each indexing dispute to the reward collections that posted the disputed proof."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(disputes.disputed_proofs(data.disputes, data.rewards))


def linked_dispute_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked disputes, which must be resolved together."""
    return disputes.linked_dispute_groups(Dataset.of(spark, source).disputes)
