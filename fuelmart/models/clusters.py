"""K-means clustering of areas by their fuel prices relative to the national median."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart import config
from fuelmart.analytics.dispersion import MARKET_KEY
from fuelmart.operators.distributions import compute_medians
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import AREA, PRICE, PRODUCT
from fuelmart.session import checkpoint

RELATIVE_PRICES = {
    "rel_ethanol": config.ETHANOL,
    "rel_additive": config.ADDITIVE_PETROL,
    "rel_petrol": config.PETROL,
    "rel_diesel": config.DIESEL,
    "rel_s10": config.DIESEL_S10,
}
POINTS_PER_TASK = 100_000


def build_area_profiles(fact: DataFrame) -> DataFrame:
    """Compute each area's median ratio to the weekly national median per fuel, or 1 if missing.

    An area has one price per week and fuel, so groups are small enough for Spark's built-in `median`.
    """
    price = F.when(F.col(PRICE) > 0, F.col(PRICE))
    national_medians = compute_medians(fact, MARKET_KEY, price, "national")

    def relative_price(product: str) -> Column:
        ratios = F.when(F.col(PRODUCT) == product, F.col("relative"))
        return F.coalesce(F.max(ratios), F.lit(1.0))

    return (
        fact.join(broadcast_if_small(national_medians), MARKET_KEY, "left")
        .groupBy(AREA, PRODUCT)
        .agg(F.median(price / F.col("national")).alias("relative"))
        .groupBy(AREA)
        .agg(
            *[
                relative_price(product).alias(name)
                for name, product in RELATIVE_PRICES.items()
            ]
        )
    )


def assign_clusters(
    points: DataFrame, id_col: str, feature_cols: Sequence[str], k: int = 5
) -> DataFrame:
    """Add a k-means `cluster_no`, numbered from 1 by descending size and then by smallest id.

    There are fewer than `k` clusters only if there are fewer than `k` distinct points: if k-means
    leaves a cluster empty, the point furthest from its centroid seeds a new one.
    """
    points = checkpoint(points)
    centroids = _fit_centroids(points, id_col, feature_cols, k)
    if not centroids:
        return points.withColumn("cluster_no", F.lit(None).cast("long"))
    while True:
        distances = F.array(
            *[_squared_distance(feature_cols, centroid) for centroid in centroids]
        )
        nearest = F.array_position(distances, F.array_min(distances))
        seed_candidate = F.struct(
            F.array_min(distances).alias("distance"), F.array(*feature_cols).alias("at")
        )
        cluster_stats = points.groupBy(nearest.alias("centre")).agg(
            F.count("*").alias("size"),
            F.min(id_col).alias("first"),
            F.max(seed_candidate).alias("far"),
        )
        clusters = sorted(
            cluster_stats.collect(), key=lambda cluster: (-cluster.size, cluster.first)
        )
        furthest = max(cluster.far for cluster in clusters)
        if len(clusters) == k or furthest.distance == 0:
            ranking = F.lit([cluster.centre for cluster in clusters])
            return points.withColumn("cluster_no", F.array_position(ranking, nearest))
        centroids = [centroids[cluster.centre - 1] for cluster in clusters] + [
            furthest.at
        ]


def _fit_centroids(
    points: DataFrame, id_col: str, feature_cols: Sequence[str], k: int
) -> list:
    """Fit k-means and return the centroids.

    K-means is seeded per partition, so the points are partitioned and sorted deterministically.
    """
    n_points = points.count()
    if n_points == 0:
        return []
    vectors = (
        points.repartition(n_points // POINTS_PER_TASK + 1, id_col)
        .sortWithinPartitions(id_col)
        .select(array_to_vector(F.array(*feature_cols)).alias("features"))
    )
    model = KMeans(k=k, seed=0, maxIter=50, tol=1e-4).fit(vectors)
    return [centroid.round(9).tolist() for centroid in model.clusterCenters()]


def _squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> Column:
    return sum(
        F.pow(F.col(name) - coordinate, 2)
        for name, coordinate in zip(feature_cols, centroid, strict=True)
    )
