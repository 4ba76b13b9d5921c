"""Model selection for customer clustering: choice of k, feature scaling, and k-means vs. DBSCAN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabsift.operators.charts import crosstab_labels
from tabsift.operators.dbscan import dbscan_sweep
from tabsift.operators.joins import left_join_by_key
from tabsift.operators.kmeans import (
    DEFAULT_SEED,
    KMeans,
    elbow_curve,
    fit_kmeans,
    predict_for_each_k,
)
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.neighbors import k_distance_curve, nearest_neighbors
from tabsift.operators.scaling import MinMaxScaler
from tabsift.operators.splitting import SPLIT_COLUMN, select_split
from tabsift.plans.customers.prepare import (
    FEATURES,
    KEY,
    SCALED_NAMES,
    SPLIT_SEED,
    prepare_customers,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_table
from tabsift.workspace import run_concurrently, materialize

SCORE_AND_INCOME = ("spending_score", "annual_income")

# Values of k for the elbow curve and the sweep around the elbow, and DBSCAN eps values.
ELBOW_KS = tuple(range(2, 12))
SWEEP_KS = (3, 4, 5, 6)
RADII = (5, 6)


def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    ks: tuple[int, ...] = ELBOW_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute k-means inertia per k on scaled customer features, for the elbow method."""
    customers_df = drop_null_rows(read_table(spark, data_dir, CUSTOMERS), FEATURES)
    scaled_df = MinMaxScaler.fit(customers_df, FEATURES).transform(customers_df)
    return elbow_curve(spark, fit_kmeans(scaled_df, FEATURES, ks, seed, scaled=True))


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: tuple[int, ...] = SWEEP_KS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers by spending score and income for each value of k."""
    points_df = _read_points(spark, data_dir)
    labelled_df = predict_for_each_k(
        points_df, fit_kmeans(points_df, SCORE_AND_INCOME, ks, seed)
    )
    return labelled_df.select(KEY, "k", *SCORE_AND_INCOME, "cluster_id", "centre")


def dbscan_customers(
    spark: SparkSession,
    data_dir: str,
    radii: tuple[float, ...] = RADII,
    min_samples: int = 4,
) -> DataFrame:
    """Run DBSCAN on spending score and income for each radius. Unclustered customers are noise."""
    labelled_df = dbscan_sweep(
        _read_points(spark, data_dir), KEY, SCORE_AND_INCOME, radii, min_samples
    )
    return labelled_df.drop(*SCORE_AND_INCOME)


def nearest_customers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Find each customer's k nearest neighbors by score and income, with the self-match first."""
    return nearest_neighbors(_read_points(spark, data_dir), KEY, SCORE_AND_INCOME, k)


def customers_cluster_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    split_seed: int = SPLIT_SEED,
) -> DataFrame:
    """Cluster the preprocessed training split with k-means (unscaled and scaled) and DBSCAN.

    Writes ``scaled_sets``; ``unscaled_inertia``, ``unscaled_labels`` and their ``scaled_``
    equivalents for several k; ``unscaled_versus_scaled``; and ``neighbor_distances``, the
    k-distance curve used to choose the DBSCAN radius.
    """
    output = JobOutput.open(spark, "customers_cluster_study", out_dir)
    prepared_df = materialize(
        prepare_customers(read_table(spark, data_dir, CUSTOMERS), split_seed)
    )
    scaled_df = MinMaxScaler.fit(
        select_split(prepared_df, "train"), SCALED_NAMES
    ).transform(prepared_df)
    train_df = select_split(scaled_df, "train")

    def run_kmeans_sweep(prefix: str, features: Sequence[str]) -> KMeans:
        models = fit_kmeans(train_df, features, [*ELBOW_KS, k], seed)
        labels_df = predict_for_each_k(
            train_df, {n: models[n] for n in SWEEP_KS}
        ).select(KEY, "k", "cluster_id")
        output.tables(
            **{
                f"{prefix}_inertia": elbow_curve(spark, models),
                f"{prefix}_labels": labels_df,
            }
        )
        return models[k]

    dbscan_df, unscaled_model, scaled_model, *_ = run_concurrently(
        spark,
        lambda: dbscan_sweep(train_df, KEY, SCORE_AND_INCOME, RADII),
        lambda: run_kmeans_sweep("unscaled", SCORE_AND_INCOME),
        lambda: run_kmeans_sweep(
            "scaled", [SCALED_NAMES[name] for name in SCORE_AND_INCOME]
        ),
        lambda: output.table(
            "neighbor_distances", k_distance_curve(train_df, KEY, SCORE_AND_INCOME)
        ),
        lambda: output.table(
            "scaled_sets", scaled_df.drop(*FEATURES), partition_by=SPLIT_COLUMN
        ),
    )
    kmeans_df = scaled_model.transform(
        unscaled_model.transform(train_df), "scaled_cluster"
    )
    kmeans_df = kmeans_df.select(KEY, "cluster_id", "scaled_cluster")
    output.table(
        "unscaled_versus_scaled",
        crosstab_labels(kmeans_df, "cluster_id", "scaled_cluster"),
    )
    dbscan_df = dbscan_df.groupBy(KEY).agg(
        *[
            expr(f"max(IF(eps = {eps}, cluster_id, NULL)) AS dbscan_{eps}")
            for eps in RADII
        ]
    )
    customers_df = prepared_df.select(KEY, *SCORE_AND_INCOME, SPLIT_COLUMN)
    return left_join_by_key(customers_df, kmeans_df.join(dbscan_df, KEY), [KEY])


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, CUSTOMERS).select(KEY, *SCORE_AND_INCOME).dropna()
    )
