"""Cluster neighborhoods into market segments by price level, home size and time on market."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from gevel.functions.columns import all_not_null, alias_columns
from gevel.functions.homes import has_unit_price, unit_price
from gevel.operators.evaluation import materialize
from gevel.operators.quantiles import exact_quantiles
from gevel.sources.tables import LISTINGS

SEGMENTS = 5
MIN_LISTINGS = 5

_NEIGHBORHOOD_KEYS = ["city", "neighborhood"]
_FEATURE_COLUMNS = ["median_per_m2", "median_area", "median_days"]
_MAX_INITIALIZATIONS = 10
# A fixed partition count and row order make the random initialization, and therefore the segments, reproducible.
_NUM_PARTITIONS = 4


def profile_neighborhoods(listings: DataFrame) -> DataFrame:
    """Compute the exact median unit price, area and days on market for each neighborhood with enough listings."""
    valid_listings = listings.filter(
        has_unit_price() & all_not_null(*_NEIGHBORHOOD_KEYS, "sell_duration_days")
    )
    unpivoted = valid_listings.select(
        *_NEIGHBORHOOD_KEYS,
        posexplode(array(unit_price(), "surface_area", "sell_duration_days")),
    )
    medians = exact_quantiles(
        unpivoted, [*_NEIGHBORHOOD_KEYS, "pos"], col("col"), median=0.5
    ).filter(col("values") >= MIN_LISTINGS)
    feature_aggs = {
        feature: F.max(when(col("pos") == pos, col("median")))
        for pos, feature in enumerate(_FEATURE_COLUMNS)
    }
    return medians.groupBy(*_NEIGHBORHOOD_KEYS).agg(
        *alias_columns(listings=F.max("values"), **feature_aggs)
    )


def segment_neighborhoods(profiles: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Add a ``segment`` column using k-means on the standardized medians, numbered by ascending unit price."""
    means = {f"mean_{feature}": avg(feature) for feature in _FEATURE_COLUMNS}
    stddevs = {
        f"sd_{feature}": when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in _FEATURE_COLUMNS
    }
    neighborhoods = materialize(
        profiles.repartition(_NUM_PARTITIONS, *_NEIGHBORHOOD_KEYS).sortWithinPartitions(
            *_NEIGHBORHOOD_KEYS
        ),
        **means,
        **stddevs,
    )
    varying_features = [
        feature
        for feature in _FEATURE_COLUMNS
        if neighborhoods.measures[f"sd_{feature}"]
    ]
    if not varying_features:
        return neighborhoods.rows.withColumn("segment", lit(1))

    z_scores = (
        (col(feature) - neighborhoods.measures[f"mean_{feature}"])
        / neighborhoods.measures[f"sd_{feature}"]
        for feature in varying_features
    )
    points = neighborhoods.rows.withColumn(
        "features", array_to_vector(array(*z_scores))
    )
    num_clusters = (
        neighborhoods.rows.select(*varying_features).distinct().limit(segments).count()
    )
    model = _fit_kmeans(
        points,
        num_clusters,
        total_variation=neighborhoods.count * len(varying_features),
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = [sorted(centers).index(center) + 1 for center in centers]
    return model.transform(points).select(
        *profiles.columns, get(lit(segment_ids), "prediction").alias("segment")
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, total_variation: float
) -> KMeansModel:
    """Run k-means to convergence. Retry with a new seed and more init steps if a cluster is empty or the fit is poor."""
    attempts = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=1000, tol=1e-9
        ).fit(points)
        num_empty = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        if not num_empty and cost <= total_variation / 2:
            return model
        attempts.append((num_empty, cost, seed, model))
    return min(attempts)[-1]


def neighborhood_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the neighborhoods into five market segments."""
    return segment_neighborhoods(profile_neighborhoods(LISTINGS.load(spark, data_dir)))
