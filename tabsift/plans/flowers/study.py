"""Evaluate how well k-means clusters of flower measurements match the species labels."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.charts import crosstab_labels
from tabsift.operators.columns import normalize_column_names, numeric_columns
from tabsift.operators.describe import group_stats
from tabsift.operators.kmeans import (
    DEFAULT_SEED,
    KMeans,
    elbow_curve,
    fit_kmeans,
    predict_for_each_k,
)
from tabsift.operators.missing import drop_null_rows
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import FLOWERS, get_table_path
from tabsift.workspace import run_concurrently

KEY = "specimen_id"
PETALS = ("petal_length", "petal_width")
THREE_FEATURES = (*PETALS, "sepal_length")
N_SPECIES = 3

# Values of k for the elbow curve and for the sweep around the elbow.
ELBOW_KS = tuple(range(2, 12))
SWEEP_KS = (2, 3, 4, 5)


def species_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each measurement per species."""
    flowers = _read_flowers(spark, data_dir)
    return group_stats(
        flowers,
        ["species"],
        numeric_columns(flowers, [KEY]),
        ["mean"],
        size="n_specimens",
    )


def clusters_versus_species(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit three clusters on petal size and cross-tabulate them against the species labels."""
    flowers = drop_null_rows(_read_flowers(spark, data_dir), PETALS)
    model = KMeans.fit(flowers, PETALS, N_SPECIES, seed)
    return crosstab_labels(
        model.transform(flowers), "species", "cluster_id"
    ).selectExpr(
        "species",
        "cluster_id",
        f"{model.centre_sql('cluster_id')} AS centre",
        "n_rows AS n_specimens",
        "share AS species_share",
    )


def flowers_cluster_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the specimens on petal size, and again with sepal length added.

    Writes ``species_means``; ``inertia`` and ``labels`` of petal clusters for several k; and
    ``species_by_cluster`` and ``species_by_three_feature_cluster``.
    """
    output = JobOutput.open(spark, "flowers_cluster_study", out_dir)
    flowers = drop_null_rows(_read_flowers(spark, data_dir), THREE_FEATURES)
    petal_models, three_feature_model = run_concurrently(
        spark,
        lambda: fit_kmeans(flowers, PETALS, ELBOW_KS, seed),
        lambda: KMeans.fit(flowers, THREE_FEATURES, N_SPECIES, seed),
    )
    clustered = petal_models[N_SPECIES].transform(flowers, "cluster_id", "centre")
    clustered = three_feature_model.transform(
        clustered, "three_feature_cluster", "three_feature_centre"
    )
    output.tables(
        species_means=species_means(spark, data_dir),
        inertia=elbow_curve(spark, petal_models),
        labels=predict_for_each_k(
            flowers, {k: petal_models[k] for k in SWEEP_KS}
        ).select(KEY, "k", "cluster_id"),
        species_by_cluster=crosstab_labels(clustered, "species", "cluster_id"),
        species_by_three_feature_cluster=crosstab_labels(
            clustered, "species", "three_feature_cluster"
        ),
    )
    return clustered.select(
        KEY,
        "species",
        "cluster_id",
        "centre",
        "three_feature_cluster",
        "three_feature_centre",
    )


def _read_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flowers table, normalizing column names such as ``Petal.Length``."""
    return normalize_column_names(spark.read.parquet(get_table_path(data_dir, FLOWERS)))
