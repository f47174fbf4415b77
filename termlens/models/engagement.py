"""Cluster students by the timing of their activity in the term: steady, early or last-minute."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, var_pop, when

from termlens.functions.numbers import sum_or_zero
from termlens.operators.rows import filter_not_null
from termlens.schema import TERM_WEEK_RANGE
from termlens.sources.workspace import materialize

SHARES = ["share_1", "share_2", "share_3", "share_4"]

# Skip further restarts once the fraction of unexplained variance is at or below this threshold.
_GOOD_FIT_THRESHOLD = 0.2


def activity_shares(
    logs: DataFrame, weeks: tuple[int, int] = TERM_WEEK_RANGE
) -> DataFrame:
    """Compute the fraction of each active student's events in each quarter of ``weeks``."""
    first, last = weeks
    week, events = col("num_week"), col("s_all")
    quarter = floor((week - first) * len(SHARES) / (last - first + 1))
    shares = (
        (sum_or_zero(when(quarter == index, events)) / F.sum(events)).alias(name)
        for index, name in enumerate(SHARES)
    )
    active = filter_not_null(logs, "userid").filter(
        week.between(first, last) & (events > 0)
    )
    return active.groupBy("userid").agg(*shares)


def engagement_clusters(
    logs: DataFrame, n_clusters: int = 4, max_starts: int = 4
) -> DataFrame:
    """Return ``activity_shares`` with a k-means ``cluster`` column.

    K-means can converge to a poor local optimum, so it is rerun with a new seed while the fit is
    poor, for up to ``max_starts`` runs in total. The model with the lowest cost is used.
    """
    shares = materialize(activity_shares(logs))
    # KMeans fails if it finds fewer distinct initial centroids than clusters, so cap k at the
    # number of distinct points and run one initialisation step per cluster.
    n_clusters = len(shares.select(SHARES).distinct().take(n_clusters))
    if n_clusters < 2:
        return shares.withColumn("cluster", lit(0))
    estimator = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=100, predictionCol="cluster"
    )

    total_sum_of_squares = shares.agg(sum(map(var_pop, SHARES)) * count("*")).first()[0]
    features = VectorAssembler(inputCols=SHARES, outputCol="features").transform(shares)
    models_by_cost: dict[float, KMeansModel] = {}
    for seed in range(max_starts):
        model = estimator.setSeed(seed).fit(features)
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= _GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return models_by_cost[min(models_by_cost)].transform(features).drop("features")
