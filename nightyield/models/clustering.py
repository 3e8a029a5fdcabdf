"""Group listings into local markets by k-means clustering of their coordinates."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    lit,
    struct,
)

from nightyield.operators.relational import first_per_key
from nightyield.session import checkpoint

Point = tuple[float, float]

_MAX_ITERATIONS = 300


def get_latest_locations(listings: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each cleansed listing."""
    has_valid_coordinates = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    valid_df = listings.filter(col("scraped_date").isNotNull() & has_valid_coordinates)
    latest_df = first_per_key(
        valid_df, ["id"], desc("scraped_date"), desc("source_file")
    )
    return latest_df.select("id", "latitude", "longitude")


def cluster_locations(
    locations: DataFrame,
    num_clusters: int = 12,
    tolerance: float = 5e-4,
    seed: int = 29,
) -> DataFrame:
    """Assign each location to a ``cluster`` and add that cluster's centre.

    Produces exactly ``num_clusters`` non-empty clusters unless there are fewer distinct points. Every location is
    assigned to its nearest centre, and every centre is within ``tolerance`` degrees of its cluster's mean.
    """
    locations = checkpoint(locations)
    if locations.isEmpty():
        return _assign_clusters(locations, [(0.0, 0.0)])
    points_df = locations.select(
        array_to_vector(array("latitude", "longitude")).alias("features")
    )
    model = KMeans(
        k=num_clusters, tol=tolerance, maxIter=_MAX_ITERATIONS, seed=seed
    ).fit(points_df)
    centres = _refine_centres(
        locations, sorted(map(tuple, model.clusterCenters())), num_clusters, tolerance
    )
    return _assign_clusters(locations, centres)


def _squared_distance(latitude: Column, longitude: Column) -> Column:
    return (col("latitude") - latitude) ** 2 + (col("longitude") - longitude) ** 2


def _assign_clusters(locations: DataFrame, centres: Sequence[Point]) -> DataFrame:
    latitudes, longitudes = (
        [lit(float(centre[axis])) for centre in centres] for axis in (0, 1)
    )
    cluster = col("cluster")
    return (
        locations.withColumn(
            "_distances", array(*map(_squared_distance, latitudes, longitudes))
        )
        .withColumn(
            "cluster",
            (array_position("_distances", array_min("_distances")) - 1).cast("int"),
        )
        .withColumn("centre_latitude", array(*latitudes)[cluster])
        .withColumn("centre_longitude", array(*longitudes)[cluster])
        .drop("_distances")
    )


def _refine_centres(
    locations: DataFrame, centres: Sequence[Point], num_clusters: int, tolerance: float
) -> Sequence[Point]:
    """Check that the centres have converged, and run more k-means iterations if not.

    MLlib may return empty clusters or fewer than requested. The missing clusters are then seeded with the
    points farthest from their centres.
    """
    point = struct("latitude", "longitude")
    distance = _squared_distance(col("centre_latitude"), col("centre_longitude"))
    for _ in range(_MAX_ITERATIONS):
        by_cluster = _assign_clusters(locations, centres).groupBy("cluster")
        cluster_stats = by_cluster.agg(
            struct(avg("latitude"), avg("longitude")).alias("mean"),
            (F.min(point) < F.max(point)).alias("divisible"),
            F.max(struct(distance.alias("distance"), point.alias("point"))).alias(
                "farthest"
            ),
        ).collect()
        outliers = sorted(
            (row.farthest for row in cluster_stats if row.divisible), reverse=True
        )
        seeds = [
            tuple(outlier.point)
            for outlier in outliers[: num_clusters - len(cluster_stats)]
        ]
        centres_moved = any(
            math.dist(row.mean, centres[row.cluster]) > tolerance
            for row in cluster_stats
        )
        if len(cluster_stats) == len(centres) and not seeds and not centres_moved:
            return centres
        centres = sorted([tuple(row.mean) for row in cluster_stats] + seeds)
    raise RuntimeError(
        f"The clusters did not settle within {_MAX_ITERATIONS} iterations"
    )
