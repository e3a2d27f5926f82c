"""K-means clustering of cities by climate.

Centroids are initialized from equal-sized buckets of cities ordered by temperature, which MLlib's
estimator does not support. This needs no random seed, numbers the clusters roughly from cold to warm,
and guarantees that the result is never worse than the initial buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.quality import all_present, passes_quality_rules
from skyledger.operators.series import (
    add_cumulative_column,
    compute_quantile_boundaries,
    with_block,
)
from skyledger.operators.summary import convert_units
from skyledger.schema import MEANS
from skyledger.session import materialize

FEATURES = ("avg_temp_celsius", "avg_humidity", "avg_wind_speed_kmph")
MAX_PASSES = 100
# Convergence threshold: stop when an iteration reassigns at most this fraction of the cities.
SETTLED_SHARE = 0.01

_UNASSIGNED = -1
_SCALED = [f"scaled_{name}" for name in FEATURES]

Centroids = dict[int, list[float]]


def city_features(observations: DataFrame, min_readings: int) -> DataFrame:
    """Compute mean temperature, humidity and wind speed for each city with at least ``min_readings`` valid readings."""
    valid_readings = observations.filter(
        passes_quality_rules()
        & all_present(["city_name", "temp", "humidity", "wind_speed"])
    )
    cities = (
        convert_units(valid_readings)
        .groupBy("city_name")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(MEANS[name]).alias(name) for name in FEATURES),
        )
    )
    return cities.filter(F.col("readings") >= min_readings).drop("readings")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(_SCALED, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _update_centroids(
    cities: DataFrame, cluster: Column, previous: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each ``cluster`` and the number of cities reassigned from their ``previous`` cluster."""
    cluster_stats = (
        cities.withColumns({"cluster": cluster, "previous": previous})
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, _SCALED)).alias("centre"),
            F.expr("count_if(cluster != previous) AS moved"),
        )
        .collect()
    )
    return {row.cluster: row.centre for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _initial_centroids(cities: DataFrame, count: int, n_clusters: int) -> Centroids:
    """Return the centroids of equal-sized buckets of cities ordered by temperature."""
    blocked = with_block(
        cities,
        "avg_temp_celsius",
        compute_quantile_boundaries(cities, "avg_temp_celsius"),
    )
    ranked = add_cumulative_column(
        blocked, [], ["avg_temp_celsius", "city_name"], "rank", F.lit(1).cast("bigint")
    )
    bucket = F.expr(f"(rank - 1) * {n_clusters} DIV {count}")
    return _update_centroids(ranked, bucket, bucket)[0]


def _reseed_empty_clusters(
    cities: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Reseed each empty cluster at the city farthest from its nearest centroid."""
    for empty_cluster in sorted(set(range(n_clusters)) - set(centroids)):
        farthest = cities.agg(
            F.max_by(F.array(*_SCALED), _nearest_centroid(centroids)["distance"])
        ).first()[0]
        centroids = {**centroids, empty_cluster: farthest}
    return centroids


def cluster_cities(
    observations: DataFrame, n_clusters: int = 5, min_readings: int = 20
) -> DataFrame:
    """Return each city's features and ``cluster_id``. Clustering scales non-constant features to unit variance."""
    cities = materialize(city_features(observations, min_readings))
    count, *stddevs = cities.agg(F.count("*"), *map(F.stddev_pop, FEATURES)).first()
    if not count:
        return cities.withColumn("cluster_id", F.lit(0))
    # A standard deviation this small is floating-point error on a constant feature.
    scales = [1 / stddev if stddev > 1e-9 else 0.0 for stddev in stddevs]
    cities = cities.withColumns(
        {
            scaled: F.col(name) * scale
            for scaled, name, scale in zip(_SCALED, FEATURES, scales)
        }
    )

    centroids = _initial_centroids(cities, count, n_clusters)
    assignment = F.lit(_UNASSIGNED)
    for _ in range(MAX_PASSES):
        nearest = _nearest_centroid(
            _reseed_empty_clusters(cities, centroids, min(n_clusters, count))
        )["cluster"]
        next_centroids, n_reassigned = _update_centroids(cities, nearest, assignment)
        if n_reassigned <= SETTLED_SHARE * count and len(next_centroids) <= len(
            centroids
        ):
            break
        centroids, assignment = next_centroids, nearest
    else:
        raise RuntimeError(f"the groups have not settled after {MAX_PASSES} passes")
    return cities.select("city_name", *FEATURES, assignment.alias("cluster_id"))
