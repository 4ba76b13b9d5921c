"""Parcel clustering and nearest neighbors. Distances are Euclidean, in the stored microdegrees."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators import neighbors
from tabsift.operators.dbscan import dbscan, dbscan_sweep
from tabsift.operators.kmeans import DEFAULT_SEED, ScaledKMeans
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.scaling import MinMaxScaler
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import PARCELS, read_table
from tabsift.workspace import materialize

COORDINATES = ("latitude", "longitude")
SCALED_NAMES = {
    "latitude": "latitude_scaled",
    "longitude": "longitude_scaled",
    "yearbuilt": "year_scaled",
}
HOME_FEATURES = (
    *COORDINATES,
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "bathroomcnt",
    "bedroomcnt",
    "taxvaluedollarcnt",
)


def fit_parcel_clusters(
    parcels: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> ScaledKMeans:
    """Fit a k-means model on scaled coordinates and year built."""
    return ScaledKMeans.fit(parcels, SCALED_NAMES, k, seed)


def kmeans_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each parcel to a k-means cluster based on location and year built.

    Saves the scaling ranges and centroids as ``parcel_clusters`` for labeling other parcels.
    Parcels with a missing feature get nulls. If no parcel has all features, no model is saved.
    """
    parcels = read_table(spark, data_dir, PARCELS)
    if parcels.dropna(subset=list(SCALED_NAMES)).isEmpty():
        null_feature_exprs = [
            f"double(NULL) AS {name}" for name in SCALED_NAMES.values()
        ]
        null_cluster_exprs = (
            "int(NULL) AS cluster_id",
            "CAST(NULL AS array<double>) AS centre",
        )
        return parcels.selectExpr("parcelid", *null_feature_exprs, *null_cluster_exprs)
    model = fit_parcel_clusters(parcels, k, seed)
    JobOutput.open(spark, "kmeans_parcels", out_dir).model("parcel_clusters", model)
    return model.transform(parcels).select(
        "parcelid", *SCALED_NAMES.values(), "cluster_id", "centre"
    )


def dbscan_parcels(
    spark: SparkSession, data_dir: str, eps: float = 500.0, min_samples: int = 4
) -> DataFrame:
    """Find built-up areas with DBSCAN, labeling isolated parcels as noise."""
    parcels = read_table(spark, data_dir, PARCELS).select("parcelid", *COORDINATES)
    return dbscan(parcels, "parcelid", COORDINATES, eps, min_samples).drop(*COORDINATES)


def nearest_parcels(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return each parcel's ``k`` nearest neighbors, itself first, with no distance limit."""
    return neighbors.nearest_neighbors(
        read_table(spark, data_dir, PARCELS), "parcelid", COORDINATES, k
    )


def k_distance_curve(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return each parcel's distance to its k-th nearest neighbor, sorted, for choosing ``eps``."""
    return neighbors.k_distance_curve(
        read_table(spark, data_dir, PARCELS), "parcelid", COORDINATES, k
    )


def parcels_density_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    eps: float | None = None,
    min_samples: int = 2 * len(HOME_FEATURES),
) -> DataFrame:
    """Cluster homes with DBSCAN on location, age, size and value, labeling outliers as noise.

    Drops parcels with a missing feature and min-max scales the eight features to [0, 1]. Each home
    is returned with its nearest neighbor, and those distances are written in ascending order as
    ``k_distance_curve``. Unless ``eps`` is given, the radius is the smallest multiple of 0.001
    above that curve's elbow. Also saves the ``scaler`` and the ``radius``.
    """
    output = JobOutput.open(spark, "parcels_density_study", out_dir)
    parcels = read_table(spark, data_dir, PARCELS).select("parcelid", *HOME_FEATURES)
    homes = drop_null_rows(parcels, HOME_FEATURES)
    scaler = MinMaxScaler.fit(homes, HOME_FEATURES)
    output.model("scaler", scaler)
    points = materialize(scaler.transform(homes))

    nearest = neighbors.nearest_neighbors(points, "parcelid", HOME_FEATURES, k=2)
    nearest = materialize(nearest.filter("neighbor_rank = 2").drop("neighbor_rank"))
    curve = output.table(
        "k_distance_curve", neighbors.sorted_distances(nearest, "parcelid")
    )
    elbow = neighbors.elbow_distance(curve)
    radius = _next_thousandth(elbow or 0.0) if eps is None else float(eps)
    output.report("radius", elbow=elbow, eps=radius)

    clustered = dbscan_sweep(points, "parcelid", HOME_FEATURES, [radius], min_samples)
    return nearest.join(clustered.drop(*HOME_FEATURES), "parcelid")


def _next_thousandth(value: float) -> float:
    return next(n / 1000 for n in count(int(value * 1000)) if n / 1000 > value)
