"""Profile and clean the home sales extracts, and build model-ready feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import DoubleType

from tabsift.functions.codes import recode
from tabsift.functions.dates import age_at_year, month_name
from tabsift.functions.missing import missing_count
from tabsift.operators.columns import (
    columns_of_type,
    numeric_columns,
    rename_columns,
    require_columns,
    select_columns,
    split_features_target,
)
from tabsift.operators.describe import describe
from tabsift.operators.frequencies import distinct_counts
from tabsift.operators.iterative_imputer import IterativeImputer
from tabsift.operators.missing import (
    Pruner,
    column_info,
    nulls_by_column,
    placeholder_to_null,
    prune,
    require_complete,
)
from tabsift.operators.outliers import Fences
from tabsift.operators.splitting import (
    SPLIT_COLUMN,
    sizes_from_holdout_fractions,
    split_exactly,
    select_split,
    with_row_ids,
)
from tabsift.operators.summary import summarize
from tabsift.plans.homes.extract import (
    COUNTIES,
    STUDY_YEAR,
    home_sales_cached,
    home_transactions_extract,
)
from tabsift.sources.outputs import JobOutput
from tabsift.workspace import run_concurrently, materialize

TARGET = "logerror"

# Completeness thresholds for the extract's columns and rows, and the minimum plausible living area.
MAX_MISSING = 0.20
REQUIRED_SHARE = 0.8
MIN_LIVING_AREA = 50

# Source columns used for exploratory analysis, mapped to their cleaned names.
CLEAN_NAMES = {
    "parcelid": "parcelid",
    "bathroomcnt": "bathroom_count",
    "bedroomcnt": "bedroom_count",
    "calculatedfinishedsquarefeet": "living_sq_feet",
    "fips": "county_by_fips",
    "landtaxvaluedollarcnt": "land_assessed_value",
    "latitude": "latitude",
    "logerror": "logerror",
    "longitude": "longitude",
    "lotsizesquarefeet": "property_sq_feet",
    "propertycountylandusecode": "county_zoning_code",
    "rawcensustractandblock": "blockgroup_assignment",
    "structuretaxvaluedollarcnt": "home_assessed_value",
    "taxamount": "taxamount",
    "taxvaluedollarcnt": "home_value",
    "transactiondate": "transaction_date",
    "yearbuilt": "year_built",
}


def home_sales_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Profile every column of the home sales extract, and flag those retained after pruning.

    Columns must be more than 80% complete and rows at least 80%. Writes ``pruned_extract``.
    """
    output = JobOutput.open(spark, "home_sales_profile", out_dir)
    extract = home_sales_cached(spark, data_dir, cache_dir)

    def write_pruned() -> DataFrame:
        require_complete(extract, ["latitude", "longitude"])
        pruner = Pruner.fit_missing_limit(
            extract, MAX_MISSING, REQUIRED_SHARE, inclusive=False
        )
        return output.table("pruned_extract", pruner.transform(extract))

    pruned, statistics, cardinalities = run_concurrently(
        spark,
        write_pruned,
        lambda: describe(extract, numeric_columns(extract)),
        lambda: materialize(distinct_counts(extract, extract.columns)),
    )
    return (
        column_info(extract)
        .join(broadcast(cardinalities), "feature")
        .join(broadcast(statistics), "feature", "left")
        .drop("n_values")
        .withColumn("kept", col("feature").isin(pruned.columns))
        .withColumn("n_rows_kept", lit(pruned.count()).cast("bigint"))
    )


def clean_home_sales(extract: DataFrame) -> DataFrame:
    """Prune the extract, drop implausibly small homes, and select and rename analysis columns."""
    require_columns(extract, CLEAN_NAMES)
    pruned = Pruner.fit_missing_limit(extract, MAX_MISSING, REQUIRED_SHARE).transform(
        extract
    )
    require_columns(pruned, CLEAN_NAMES, problem="too sparse")
    homes = pruned.filter(f"calculatedfinishedsquarefeet >= {MIN_LIVING_AREA}")
    renamed = rename_columns(select_columns(homes, list(CLEAN_NAMES)), CLEAN_NAMES)
    return renamed.withColumn("county_by_fips", recode("county_by_fips", COUNTIES))


def home_sales_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return the pruned and renamed home sales table used for exploratory analysis.

    Fails if a required column is more than 20% missing. Reports the table's ``shape``.
    """
    cleaned = clean_home_sales(home_sales_cached(spark, data_dir, cache_dir))
    output = JobOutput.open(spark, "home_sales_clean", out_dir)
    output.report("shape", n_rows=cleaned.count(), n_columns=len(cleaned.columns))
    return cleaned


def upper_outlier_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Rank the cleaned home features by their number of upper outliers."""
    cleaned = clean_home_sales(home_sales_cached(spark, data_dir, cache_dir))
    features = materialize(
        cleaned.select(columns_of_type(cleaned, DoubleType, exclude=[TARGET]))
    )
    return Fences.fit(features, features.columns).rank_upper_outliers(features)


def with_month_and_age(cleaned: DataFrame) -> DataFrame:
    """Add ``transaction_month`` and ``home_age`` to cleaned sales and drop ``transaction_date``."""
    derived_cols = {
        "transaction_month": month_name("transaction_date"),
        "home_age": age_at_year(STUDY_YEAR, "year_built"),
    }
    return cleaned.withColumns(derived_cols).drop("transaction_date")


def home_sales_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = 123,
    estimator: str = "bayesian_ridge",
) -> DataFrame:
    """Build home features: add month and age, split 56/24/20, and cap and impute the training set.

    The validation and test splits are unchanged; the saved ``caps`` and ``imputer`` can be applied
    to them or to new data. Writes ``predictors`` and ``target``, partitioned by split with join key
    ``row_id``, plus ``train_nulls`` and ``train_outliers``, computed before capping and imputation.
    """
    output = JobOutput.open(spark, "home_sales_features", out_dir)
    cleaned = clean_home_sales(home_sales_cached(spark, data_dir, cache_dir))
    homes = with_row_ids(with_month_and_age(cleaned), "row_id")
    homes = split_exactly(
        homes,
        sizes_from_holdout_fractions(test=0.2, validate=0.3),
        seed,
        key=["row_id"],
    )
    feature_cols = columns_of_type(homes, DoubleType, exclude=[TARGET])
    train = homes.filter(f"{SPLIT_COLUMN} = 'train'")
    holdout = homes.filter(f"{SPLIT_COLUMN} != 'train'")
    _, target = split_features_target(
        homes, TARGET, key=["row_id", "parcelid", SPLIT_COLUMN]
    )

    fences, *_ = run_concurrently(
        spark,
        lambda: Fences.fit(train, feature_cols),
        lambda: output.table("target", target, partition_by=SPLIT_COLUMN),
        lambda: output.table(
            "train_nulls", nulls_by_column(train.drop("row_id", SPLIT_COLUMN, TARGET))
        ),
    )
    capped = placeholder_to_null(fences.cap(train), "?")
    imputer, _ = run_concurrently(
        spark,
        lambda: IterativeImputer.fit(capped, feature_cols, estimator),
        lambda: output.table("train_outliers", fences.rank_upper_outliers(train)),
    )
    prepared = imputer.transform(capped).union(holdout)
    predictors = output.table(
        "predictors", prepared.drop("parcelid", TARGET), partition_by=SPLIT_COLUMN
    )
    require_complete(select_split(predictors, "train"), feature_cols)
    output.model("caps", fences)
    output.model("imputer", imputer)
    return prepared.drop("row_id")


def cap_and_impute_home_sales(homes: DataFrame, features_dir: str) -> DataFrame:
    """Cap and impute cleaned sales using the models saved by ``home_sales_features``.

    The models are not refitted. ``n_capped`` and ``n_filled`` count the values changed per row.
    """
    fences = Fences.load(homes.sparkSession, f"{features_dir}/caps.json")
    imputer = IterativeImputer.load(homes.sparkSession, f"{features_dir}/imputer.json")
    if "transaction_date" in homes.columns:
        homes = with_month_and_age(homes)
    n_missing = missing_count(homes.schema[name] for name in fences.quartiles)
    homes_with_counts = homes.withColumns(
        {"n_capped": fences.n_above(), "n_filled": n_missing}
    )
    return imputer.transform(placeholder_to_null(fences.cap(homes_with_counts), "?"))


def home_holdout_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Apply the caps and imputer fitted on the training split to the validation and test splits.

    ``features_dir`` is the output of ``home_sales_features``; if omitted, that job runs first and
    writes to ``features``. Writes ``predictors`` and ``target``, partitioned by split.
    """
    output = JobOutput.open(spark, "home_holdout_prepare", out_dir)
    if features_dir is None:
        features_dir = output.path("features")
        home_sales_features(spark, data_dir, features_dir, cache_dir)
    holdout, target = (
        spark.read.parquet(f"{features_dir}/{name}").filter(
            f"{SPLIT_COLUMN} != 'train'"
        )
        for name in ("predictors", "target")
    )
    prepared = cap_and_impute_home_sales(holdout, features_dir)
    predictors, target = run_concurrently(
        spark,
        lambda: output.table(
            "predictors", prepared.drop("n_capped", "n_filled"), SPLIT_COLUMN
        ),
        lambda: output.table("target", target, SPLIT_COLUMN),
    )
    require_complete(predictors, columns_of_type(predictors, DoubleType))
    base_cols = [name for name in CLEAN_NAMES.values() if name != "transaction_date"]
    return prepared.join(target, ["row_id", SPLIT_COLUMN]).select(
        *base_cols,
        "transaction_month",
        "home_age",
        SPLIT_COLUMN,
        "n_capped",
        "n_filled",
    )


def home_transactions_wrangle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise and prune all single-family sales, and describe each column's upper outliers.

    Writes the extract's ``head``, ``summary`` and ``row_nulls``, and ``scored_sales``: the pruned
    rows with each numeric column's excess over its upper fence in ``<column>_outliers_upper``.
    """
    output = JobOutput.open(spark, "home_transactions_wrangle", out_dir)
    extract = materialize(home_transactions_extract(spark, data_dir))

    def score_outliers() -> DataFrame:
        pruned = materialize(prune(extract))
        fences = Fences.fit(pruned, numeric_columns(pruned, exclude=["parcelid"]))
        output.table("scored_sales", fences.add_excess(pruned))
        return fences.describe_excess(pruned)

    report, _ = run_concurrently(
        spark, score_outliers, lambda: output.tables(**summarize(extract, ["parcelid"]))
    )
    return report
