"""A Spark ML decision tree wrapper that handles raw columns, nulls and unseen categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, concat, expr, get, lit

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import array_sql, quote, quote_all
from tabsift.operators.columns import (
    categorical_columns,
    numeric_columns,
    select_columns,
)
from tabsift.operators.encoding import OneHotEncoder
from tabsift.operators.missing import drop_null_rows
from tabsift.sources.models import Storable
from tabsift.workspace import materialize


@dataclass(frozen=True)
class TreeEncoding(Storable):
    """The feature encoding and index-to-label mapping of a decision tree."""

    encoder: OneHotEncoder
    numbers: list[str]
    classes: list[str]

    def vector(self) -> Column:
        """Build the feature vector: one-hot categories, zero-filled numerics and missing flags."""
        numeric_exprs = [
            sql
            for value in map(number_sql, self.numbers)
            for sql in (f"coalesce({value}, 0D)", f"double({value} IS NULL)")
        ]
        parts = self.encoder.indicator_array(), expr(array_sql(numeric_exprs))
        return array_to_vector(concat(*[part.cast("array<double>") for part in parts]))


@dataclass(frozen=True)
class TreeClassifier:
    """A decision tree that predicts a string label from categorical and numeric columns."""

    inputs: TreeEncoding
    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        max_depth: int = 8,
        min_leaf_rows: int = 40,
        seed: int = 42,
    ) -> Self:
        """Train on the labelled rows, first aggregating duplicates into weighted samples."""
        grouped = drop_null_rows(df, [label_col]).groupBy(
            *quote_all([*feature_cols, label_col])
        )
        samples = materialize(grouped.agg(expr("count(1) AS _weight")))
        features_df = select_columns(df, feature_cols)
        categories = dict(
            OneHotEncoder.fit(
                samples, [*categorical_columns(features_df), label_col]
            ).categories
        )
        classes = categories.pop(label_col)
        if not classes:
            raise ValueError(f"no row has a {label_col} to learn from")
        encoding = TreeEncoding(
            OneHotEncoder(categories), numeric_columns(features_df), classes
        )

        n_rows = samples.selectExpr("sum(_weight)").first()[0]
        label_index = (
            array_position(lit(classes), expr(f"string({quote(label_col)})")) - 1
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        train_df = samples.select(
            encoding.vector().alias("_vector"),
            label_index.cast("double").alias("_class", metadata=label_metadata),
            "_weight",
        )
        estimator = DecisionTreeClassifier(
            featuresCol="_vector",
            labelCol="_class",
            weightCol="_weight",
            predictionCol="_answer",
            rawPredictionCol="",
            probabilityCol="",
            maxDepth=max_depth,
            minWeightFractionPerNode=min(min_leaf_rows / n_rows, 0.05),
            seed=seed,
        )
        return cls(encoding, estimator.fit(train_df))

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add a prediction column, whose values are always labels seen during training."""
        predictions = self.tree.transform(
            df.withColumn("_vector", self.inputs.vector())
        )
        predicted_label = get(lit(self.inputs.classes), expr("int(_answer)"))
        return predictions.select(
            *quote_all(df.columns), predicted_label.alias(prediction_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        self.tree.save(f"{path}/tree")
        self.inputs.save(spark, f"{path}/inputs.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(
            TreeEncoding.load(spark, f"{path}/inputs.json"),
            DecisionTreeClassificationModel.load(f"{path}/tree"),
        )
