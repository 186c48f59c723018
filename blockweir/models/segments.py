"""Segment curators by behaviour to distinguish scripts, large backers and one-off users."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, count_if, lit, log1p, when

from blockweir.functions.amounts import total, units
from blockweir.models.training import in_stable_order
from blockweir.plans.curation import is_mint, tokens_paid
from blockweir.session import run_concurrently
from blockweir.sources.scratch import materialized

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so fit with this many seeds and keep the lowest-cost model.
NUM_RESTARTS = 4

BEHAVIOUR_FEATURES = ("mints", "burns", "deployments", "tokens_in")


def curator_behaviour(curation: DataFrame) -> DataFrame:
    """Aggregate mints, burns, distinct deployments and whole tokens paid in for each curator that has minted."""
    return (
        curation.groupBy("curator")
        .agg(
            count_if(is_mint()).alias("mints"),
            count_if(~is_mint()).alias("burns"),
            count_distinct(when(is_mint(), col("deployment_id"))).alias("deployments"),
            units(total(tokens_paid())).alias("tokens_in"),
        )
        .filter(col("mints") > 0)
    )


def curator_segments(curation: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each curator's behaviour features and ``segment``, using k-means on ``ln(1 + x)`` of the four features.

    Segments are numbered from 0 in ascending order of their centroid's ``tokens_in``.
    """
    curators = materialized(curator_behaviour(curation))
    if curators.isEmpty():
        return curators.withColumn("segment", lit(0))
    features_df = curators.withColumn(
        "features", array_to_vector(array(*map(log1p, BEHAVIOUR_FEATURES)))
    )

    with in_stable_order(
        features_df.select("curator", "features"), "curator"
    ) as train_df:

        def fit(seed: int) -> KMeansModel:
            return KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(train_df)

        models = run_concurrently(curation.sparkSession, fit, range(NUM_RESTARTS))

    # Compare costs to six significant digits so floating-point noise does not break ties between equivalent models.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    centroids = [centroid.tolist()[::-1] for centroid in best_model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *curators.columns, labels[col("prediction")].alias("segment")
    )
