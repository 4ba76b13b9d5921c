"""Customer preprocessing: outlier removal, imputation, binning, encoding, splitting and scaling."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.functions.codes import indicator
from tabsift.functions.intervals import cut, in_bin
from tabsift.functions.missing import missing_count
from tabsift.operators.encoding import OneHotEncoder
from tabsift.operators.histograms import cut_counts
from tabsift.operators.knn_imputer import KnnImputer
from tabsift.operators.outliers import remove_outliers
from tabsift.operators.scaling import MinMaxScaler
from tabsift.operators.splitting import (
    SPLIT_COLUMN,
    sizes_from_train_fractions,
    split_exactly,
    select_split,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_table

KEY = "customer_id"
FEATURES = ("age", "annual_income", "spending_score")
SCALED_NAMES = {
    "age": "age_scaled",
    "annual_income": "income_scaled",
    "spending_score": "score_scaled",
}
SPLIT_SEED = 123

# Bin edges for age in years (two bins or three bands) and income in thousands.
AGE_BINS = (0, 40, 80)
AGE_BANDS = (0, 30, 40, 80)
INCOME_BINS = (0, 40, 70, 140)


def with_is_male(customers_df: DataFrame) -> DataFrame:
    """Add ``is_male``: 1 if gender is exactly 'Male', otherwise 0 (including nulls)."""
    return customers_df.withColumn("is_male", indicator("gender", "Male"))


def split_customers(customers_df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split_name``: 60% train, 20% validate and 20% test."""
    return split_exactly(
        customers_df,
        sizes_from_train_fractions(before_test=0.8, train=0.75),
        seed,
        key=[KEY],
    )


def prepare_customers(
    customers_df: DataFrame,
    seed: int = SPLIT_SEED,
    fence_column: str | None = "annual_income",
) -> DataFrame:
    """Remove outliers, encode gender and assign splits. Features are left unscaled."""
    inliers_df = remove_outliers(
        customers_df,
        ["age", "spending_score", "annual_income"],
        fence_column=fence_column,
    )
    return split_customers(
        with_is_male(inliers_df).select(KEY, *FEATURES, "is_male"), seed
    )


def customers_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    scale: bool = False,
    own_fences: bool = False,
) -> DataFrame:
    """Prepare the customers for exploration: remove outliers, encode gender and split 60/20/20.

    The income outlier fences apply to age, score and income; set ``own_fences`` for per-column
    fences. Writes unscaled ``sets`` partitioned by split, and saves a ``scaler`` fitted on the
    training split. If ``scale`` is set, also writes ``scaled_sets``.
    """
    output = JobOutput.open(spark, "customers_prepare", out_dir)
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    prepared_df = prepare_customers(
        customers_df, seed, None if own_fences else "annual_income"
    )
    splits_df = output.table("sets", prepared_df, partition_by=SPLIT_COLUMN)
    scaler = MinMaxScaler.fit(select_split(splits_df, "train"), [*FEATURES, "is_male"])
    output.model("scaler", scaler)
    if scale:
        output.table(
            "scaled_sets", scaler.transform(splits_df), partition_by=SPLIT_COLUMN
        )
    return splits_df


def min_max_scale_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the customers and scale all splits using the training ranges. Saves the ``scaler``."""
    splits_df = split_customers(
        read_table(spark, data_dir, CUSTOMERS).select(KEY, *FEATURES), seed
    )
    scaler = MinMaxScaler.fit(select_split(splits_df, "train"), SCALED_NAMES)
    JobOutput.open(spark, "min_max_scale_splits", out_dir).model("scaler", scaler)
    return scaler.transform(splits_df)


def impute_knn_any_column(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Impute any missing age, income or spending score from the k nearest neighbors."""
    customers_df = read_table(spark, data_dir, CUSTOMERS).select(KEY, *FEATURES)
    imputer = KnnImputer.fit(customers_df, FEATURES, tie_break=[KEY], k=k)
    return imputer.transform(
        customers_df.withColumn("n_missing", missing_count(customers_df.schema))
    )


def cut_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_bins: tuple[float, ...] = AGE_BINS,
    age_bands: tuple[float, ...] = AGE_BANDS,
    income_bins: tuple[float, ...] = INCOME_BINS,
) -> DataFrame:
    """Bin customers by age and income. Writes ``<band>_counts``, including empty bins."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    bin_specs = {
        "age_bin": ("age", age_bins),
        "age_band": ("age", age_bands),
        "income_bin": ("annual_income", income_bins),
    }
    counts = {
        f"{name}_counts": cut_counts(customers_df, *spec)
        for name, spec in bin_specs.items()
    }
    JobOutput.open(spark, "cut_bins", out_dir).tables(**counts)
    return customers_df.select(
        KEY, *[cut(*spec).alias(name) for name, spec in bin_specs.items()]
    )


def filter_by_predicate_and_bin(
    spark: SparkSession,
    data_dir: str,
    condition: str = "is_male == 1",
    age_bin: tuple[float, float] = AGE_BINS[:2],
) -> DataFrame:
    """Filter customers by a Spark SQL predicate and a right-closed age bin."""
    customers_df = with_is_male(read_table(spark, data_dir, CUSTOMERS))
    filtered_df = customers_df.filter(condition).filter(in_bin("age", *age_bin))
    return filtered_df.select(KEY, *FEATURES, cut("age", age_bin).alias("age_bin"))


def one_hot_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical customer columns, with and without each first category.

    Writes ``encoded_customers``, with one column per indicator, and saves the ``encoder``.
    """
    output = JobOutput.open(spark, "one_hot_table", out_dir)
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    encoder = OneHotEncoder.fit(
        customers_df, ["gender", "transportation", "hair_color"]
    )
    output.table("encoded_customers", encoder.transform(customers_df))
    output.model("encoder", encoder)
    return customers_df.select(
        KEY,
        encoder.indicator_array().alias("indicators"),
        encoder.drop_first().indicator_array().alias("reduced_indicators"),
        encoder.hot_labels().alias("hot_columns"),
    )
