"""Account segmentation by follower, friend and like counts."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, log1p

from postweir.catalog import job
from postweir.operators.skew import last_per_key
from postweir.sources.scratch import materialize_with_metric
from postweir.sources.tables import read_table

logger = logging.getLogger(__name__)

COUNT_FEATURES = ("followers_count", "friends_count", "favourites_count")
_MAX_INITIALIZATIONS = 5
_MAX_UNEXPLAINED_VARIANCE = 0.44


def segment_accounts(captures: DataFrame, segments: int) -> DataFrame:
    """Cluster accounts with k-means on the log-scaled counts of their latest complete profile.

    Segments are numbered from 1 in ascending order of mean log follower count.
    """
    profiles = captures.selectExpr(
        "capture_id",
        "user.id_str AS user_id",
        *(f"user.{name}" for name in COUNT_FEATURES),
    ).filter(
        " AND ".join(
            ["user_id IS NOT NULL", *(f"{name} >= 0" for name in COUNT_FEATURES)]
        )
    )
    variance_sql = " + ".join(f"var_pop(log1p({name}))" for name in COUNT_FEATURES)
    accounts, total_sum_squares = materialize_with_metric(
        last_per_key(profiles, ["user_id"], "capture_id").drop("capture_id"),
        expr(f"count(*) * ({variance_sql})"),
    )
    if not total_sum_squares:
        return accounts.withColumn("segment", lit(1))

    features = accounts.withColumn(
        "features", array_to_vector(array(*map(log1p, COUNT_FEATURES)))
    )
    clustered = _fit_kmeans_with_restarts(
        features, segments, total_sum_squares
    ).transform(features)
    cluster_means = (
        clustered.groupBy("prediction").agg(avg(log1p("followers_count"))).collect()
    )
    cluster_order = [
        cluster for cluster, _ in sorted(cluster_means, key=lambda row: row[1])
    ]
    segment = array_position(lit(cluster_order), col("prediction")).cast("int")
    return clustered.select(*accounts.columns, segment.alias("segment"))


def _fit_kmeans_with_restarts(
    features: DataFrame, k: int, total_sum_squares: float
) -> KMeansModel:
    """Restart k-means until no cluster is empty and the model explains most of the variance.

    Each restart adds an initialization step to help find distinct centers when many points are
    duplicates. Falls back to the lowest-cost model if no attempt meets both criteria.
    """
    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=k, tol=0.01, maxIter=40, solver="row")
        model = kmeans.setParams(seed=attempt, initSteps=2 + attempt).fit(features)
        num_nonempty = sum(map(bool, model.summary.clusterSizes))
        if (
            num_nonempty == k
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE * total_sum_squares
        ):
            return model
        models.append(model)
    logger.warning("no start of k-means separated %d segments well; taking the best", k)
    return min(models, key=lambda model: model.summary.trainingCost)


@job
def account_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment posting accounts by their follower, friend and like counts.

    Returns each account with these counts and its ``segment``; segment 1 has the fewest followers.
    """
    return segment_accounts(read_table(spark, data_dir, "captures"), segments)
