"""K-means clustering of district, city and traveller profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.draws import DEFAULT_SEED
from waypost.functions.listings import UNKNOWN
from waypost.operators.profiles import NULL_TYPE_NAME, Profiles, build_type_profiles
from waypost.operators.ranking import most_frequent
from waypost.operators.rating_stats import join_ratings_to_places
from waypost.workspace import map_concurrently

N_CLUSTERS = 4
MAX_ITERATIONS = 20
SWEEP_K_VALUES = range(2, 9)
LABEL_SUFFIX = "-heavy"
TIE_TOLERANCE = 1e-9
FLOAT_EPSILON = 1e-14
MAX_FIT_ATTEMPTS = 10


def fit_kmeans(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, restarts: int = 1
) -> DataFrame:
    """Fit k-means on ``vector`` and add ``cluster_id`` and ``training_cost`` from the lowest-cost restart.

    MLlib may return fewer than ``k`` clusters. That is accepted only at zero cost, which means there
    are fewer than ``k`` distinct vectors. Otherwise the fit is retried with more initialisation steps.
    """
    features = points.withColumn("features", array_to_vector(F.col("vector")))

    def fit_with_retries(restart: int) -> KMeansModel:
        for attempt in range(MAX_FIT_ATTEMPTS):
            attempt_seed = seed + restart + attempt * restarts
            # MLlib may auto-select the block solver, which fails if initialisation yields fewer than k centroids.
            estimator = KMeans(
                k=k,
                seed=attempt_seed,
                maxIter=MAX_ITERATIONS,
                initSteps=2 + attempt * k,
                solver="row",
            )
            model = estimator.fit(features)
            if (
                np.count_nonzero(model.summary.clusterSizes) == k
                or model.summary.trainingCost < FLOAT_EPSILON
            ):
                return model
        raise RuntimeError(f"k-means found no {k} non-empty clusters")

    best_model = min(
        map_concurrently(points.sparkSession, fit_with_retries, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    cost = F.lit(best_model.summary.trainingCost).alias("training_cost")
    return best_model.transform(features).select(
        *points.columns, F.col("prediction").alias("cluster_id"), cost
    )


def fit_kmeans_from_centroids(
    points: DataFrame,
    initial_centroids: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add ``cluster_id`` using k-means with explicit initial centroids, which MLlib's DataFrame API does not support.

    Near-ties go to the lowest cluster id, and empty clusters keep their centroid. Each iteration runs
    one aggregation and collects the new centroids. Stops early on convergence.
    """
    centroids = np.array(initial_centroids)
    mean_vector = F.array(
        *(F.avg(F.col("vector")[axis]) for axis in range(centroids.shape[1]))
    )
    for _ in range(max_iterations - 1):
        new_centroids = centroids.copy()
        for cluster_id, centroid in (
            _assign_nearest_centroid(points, centroids)
            .groupBy("cluster_id")
            .agg(mean_vector)
            .collect()
        ):
            new_centroids[cluster_id] = centroid
        if np.abs(new_centroids - centroids).max() < FLOAT_EPSILON:
            break
        centroids = new_centroids
    return _assign_nearest_centroid(points, centroids)


def with_cluster_labels(clustered: DataFrame, profiles: Profiles) -> DataFrame:
    """Add a ``cluster_label`` based on each cluster's most frequent place type. Labels may not be unique."""
    type_counts = clustered.select(
        "cluster_id", F.posexplode("counts").alias("slot", "n")
    )
    dominant_type = profiles.type_array()[most_frequent("slot", "n")]
    label = F.concat(
        F.coalesce(dominant_type, F.lit(NULL_TYPE_NAME)), F.lit(LABEL_SUFFIX)
    )
    type_totals = type_counts.groupBy("cluster_id", "slot").agg(F.sum("n").alias("n"))
    cluster_labels = type_totals.groupBy("cluster_id").agg(label.alias("cluster_label"))
    return clustered.join(F.broadcast(cluster_labels), "cluster_id")


def cluster_districts(
    profiles: Profiles, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED, restarts: int = 1
) -> DataFrame:
    """Cluster standardised district profiles and label the clusters."""
    if not profiles.types:
        return _empty_cluster_result(profiles)
    return with_cluster_labels(
        fit_kmeans(profiles.standardised(), k, seed, restarts), profiles
    )


def summarise_clusters(clustered: DataFrame) -> DataFrame:
    """Summarise each cluster from ``cluster_districts`` with its label, size and largest district."""
    return clustered.groupBy("cluster_id", "cluster_label").agg(
        F.count("*").alias("n_districts"),
        F.sum("total").alias("n_places"),
        most_frequent("district", "total").alias("largest_district"),
        F.max("training_cost").alias("training_cost"),
    )


def sweep_cluster_counts(
    profiles: Profiles,
    k_values: Sequence[int] = SWEEP_K_VALUES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return cluster assignments and cost for each ``k`` in ``k_values``, standardising once and fitting concurrently."""
    if not profiles.types:
        return _empty_cluster_result(profiles).withColumn("k", F.lit(0))
    points = profiles.standardised()
    results = map_concurrently(
        points.sparkSession,
        lambda k: fit_kmeans(points, k, seed).withColumn("k", F.lit(k)),
        k_values,
    )
    return reduce(DataFrame.unionByName, results)


def cluster_cities(places: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster known cities by place type distribution, using the ``k`` largest cities as initial centroids."""
    profiles = build_type_profiles(
        places.filter(~F.col("city").isin("", UNKNOWN)), ["district", "city"]
    )
    if not profiles.types:
        return _empty_cluster_result(profiles)
    points = profiles.shares()
    largest_cities = points.orderBy(F.desc("total"), *profiles.key).limit(k).collect()
    return fit_kmeans_from_centroids(points, [city.vector for city in largest_cities])


def cluster_travellers(
    ratings: DataFrame, places: DataFrame, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster users by the distribution of place types they rate, and label the clusters."""
    ratings_with_type = join_ratings_to_places(
        ratings, places.dropna(subset="place_type"), "place_type"
    )
    profiles = build_type_profiles(ratings_with_type, ["user_id"])
    if not profiles.types:
        return _empty_cluster_result(profiles)
    return with_cluster_labels(fit_kmeans(profiles.shares(), k, seed), profiles)


def _assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid. Ties within ``TIE_TOLERANCE`` go to the lowest id."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    squared_distance = "aggregate(zip_with(vector, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    is_nearest = f"transform(distances, distance -> distance <= array_min(distances) + {TIE_TOLERANCE}D)"
    with_distances = points.selectExpr(
        "*",
        f"transform(array({centroids_sql}), centre -> {squared_distance}) AS distances",
    )
    return with_distances.selectExpr(
        *points.columns, f"int(array_position({is_nearest}, true) - 1) AS cluster_id"
    )


def _empty_cluster_result(profiles: Profiles) -> DataFrame:
    """Add the clustering output columns to empty profiles, since MLlib rejects empty input."""
    return profiles.rows.selectExpr(
        "*", "0 AS cluster_id", "0D AS training_cost", "'' AS cluster_label"
    )
