"""Linear and logistic regression models packaged with their feature lookups.

Models are fitted with Spark ML on sparse, one-hot encoded vectors, and stored as numeric coefficients
plus category weight tables. Scoring takes one join per categorical feature and needs neither
vectors nor Python on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.names import column
from modelyard.functions.numbers import finite_or_null
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup, TableSource
from modelyard.operators.ordered import with_ordinal
from modelyard.session import run_parallel
from modelyard.sources import files
from modelyard.sources.scratch import materialize

# Minimal regularization to make the solution unique, since one-hot columns are collinear with the intercept.
REG_PARAM = 1e-6

_CONVERGENCE_PARAMS = {"maxIter": 300, "tol": 1e-8}


def _as_finite_double(name: str) -> Column:
    return finite_or_null(column(name).cast("double"))


def _category(name: str) -> Column:
    """Encode a feature as a string key that is distinct for every value, including null."""
    return F.coalesce(F.concat(F.lit("="), column(name).cast("string")), F.lit("null"))


def _with_category_value(
    df: DataFrame, feature: str, mapping: DataFrame, name: str
) -> DataFrame:
    """Look up ``feature`` in a (category, value) table and add the value as ``name``; null for unseen categories."""
    keyed = df.withColumn("_category", _category(feature))
    return join_many_to_one(keyed, mapping.toDF("_category", name), ["_category"]).drop(
        "_category"
    )


@dataclass(frozen=True)
class NumericEncoding:
    """Mean imputation for null and non-finite values of numeric features."""

    means: dict[str, float]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> NumericEncoding:
        """Compute means from the training data, dropping features that are constant or have no finite value."""
        mean_exprs = [
            F.when(F.min(value) < F.max(value), F.avg(value))
            for value in map(_as_finite_double, features)
        ]
        means = zip(features, df.agg(*mean_exprs).first()) if features else []
        return cls({name: mean for name, mean in means if mean is not None})

    def terms(self) -> list[Column]:
        """Return one mean-imputed column expression per feature."""
        return [
            F.coalesce(_as_finite_double(name), F.lit(mean))
            for name, mean in self.means.items()
        ]


@dataclass(frozen=True)
class LinearModel:
    """A model with a weight per ``encoding`` term and a (``category``, ``weight``) table per categorical feature.

    Categories unseen in training have zero weight. A ``logistic`` model predicts the positive-class probability.
    """

    lookups: list[FeatureLookup]
    encoding: NumericEncoding
    weights: list[float]
    intercept: float
    logistic: bool = False
    categories: dict[str, DataFrame] = field(default_factory=dict)

    def numeric_part(self) -> Column:
        """Return the intercept plus the weighted sum of the numeric features."""
        weighted_terms = (
            term * weight
            for term, weight in zip(self.encoding.terms(), self.weights, strict=True)
        )
        return sum(weighted_terms, start=F.lit(self.intercept))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a DataFrame that already contains all features."""
        with_weights, margin = df, self.numeric_part()
        for index, (feature, weights) in enumerate(self.categories.items()):
            with_weights = _with_category_value(
                with_weights, feature, weights, f"_weight_{index}"
            )
            margin += F.coalesce(f"_weight_{index}", F.lit(0.0))
        prediction = 1 / (1 + F.exp(-margin)) if self.logistic else margin
        return with_weights.select(
            *map(column, df.columns), prediction.alias("prediction")
        )

    def score(self, spine: DataFrame, tables: TableSource) -> DataFrame:
        """Add a ``prediction`` column to a spine, looking up features with the keys and defaults used in training."""
        enriched = FeatureEnricher(self.lookups, tables).apply(spine)
        return self.predict(enriched).select(*map(column, spine.columns), "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature lookups to a new folder."""
        for index, weights in enumerate(self.categories.values()):
            weights.write.parquet(f"{path}/categories_{index}")
        metadata = {
            **vars(self),
            "lookups": [lookup.to_dict() for lookup in self.lookups],
            "encoding": self.encoding.means,
            "categories": list(self.categories),
        }
        files.create_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        lookups = [FeatureLookup.from_dict(entry) for entry in metadata["lookups"]]
        categories = {
            feature: spark.read.schema("category STRING, weight DOUBLE").parquet(
                f"{path}/categories_{index}"
            )
            for index, feature in enumerate(metadata["categories"])
        }
        return cls(
            **{
                **metadata,
                "lookups": lookups,
                "encoding": NumericEncoding(metadata["encoding"]),
                "categories": categories,
            }
        )


def _index_categories(df: DataFrame, feature: str) -> DataFrame:
    return with_ordinal(
        df.select(_category(feature).alias("category")).distinct(),
        ["category"],
        "number",
        start=0,
    )


def _assemble_vectors(
    df: DataFrame,
    label: Column,
    terms: Sequence[Column],
    categories: dict[str, DataFrame],
) -> tuple[DataFrame, list[int]]:
    """Return rows with ``label`` and ``features`` (numeric terms first), and the size of each one-hot vector."""
    numeric_cols = {f"_term_{index}": term for index, term in enumerate(terms)}
    index_cols, onehot_cols = (
        [f"_{kind}_{index}" for index in range(len(categories))]
        for kind in ("index", "flags")
    )
    for (feature, category_index), name in zip(categories.items(), index_cols):
        df = _with_category_value(df, feature, category_index, name)
    encoded = materialize(
        df.withColumns(numeric_cols).select(
            label.alias("label"), *numeric_cols, *index_cols
        )
    )
    sizes = []
    if categories:
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=onehot_cols, dropLast=False
        ).fit(encoded)
        encoded = encoder.transform(encoded)
        sizes = encoder.categorySizes
    return (
        VectorAssembler(
            inputCols=[*numeric_cols, *onehot_cols], outputCol="features"
        ).transform(encoded),
        sizes,
    )


def fit(
    df: DataFrame,
    target: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    lookups: Sequence[FeatureLookup],
    logistic: bool = False,
) -> LinearModel:
    """Fit a linear or logistic regression on feature-enriched rows, which must have valid target values.

    Falls back to an intercept-only model if the target or all features are constant.
    """
    spark = df.sparkSession
    label = column(target).cast("double")
    variation_checks = (
        F.min(value) < F.max(value) for value in (label, *map(_category, categorical))
    )
    count, label_sum, target_varies, *feature_varies = df.agg(
        F.count("*"), F.sum(label), *variation_checks
    ).first()
    encoding = NumericEncoding.learn(df, numeric)
    varying = [name for name, varies in zip(categorical, feature_varies) if varies]
    if not (target_varies and (encoding.means or varying)):
        label_sum = label_sum or 0.0
        intercept = (
            math.log((label_sum + 1) / (count - label_sum + 1))
            if logistic
            else label_sum / max(count, 1)
        )
        return LinearModel(list(lookups), NumericEncoding({}), [], intercept, logistic)

    categories = dict(
        zip(
            varying,
            run_parallel(
                spark, lambda feature: _index_categories(df, feature), varying
            ),
        )
    )
    vectors, sizes = _assemble_vectors(df, label, encoding.terms(), categories)
    fitted = (LogisticRegression if logistic else LinearRegression)(
        regParam=REG_PARAM, **_CONVERGENCE_PARAMS
    ).fit(vectors)
    weights, *category_weights = np.split(
        fitted.coefficients.toArray(), np.cumsum([len(encoding.means), *sizes])
    )

    def build_weight_table(
        category_index: DataFrame, coefficients: np.ndarray
    ) -> DataFrame:
        weights_df = spark.createDataFrame(
            pa.table({"number": np.arange(len(coefficients)), "weight": coefficients})
        )
        return materialize(
            category_index.join(weights_df, "number").select("category", "weight")
        )

    weight_tables = dict(
        zip(categories, map(build_weight_table, categories.values(), category_weights))
    )
    return LinearModel(
        list(lookups),
        encoding,
        weights.tolist(),
        fitted.intercept,
        logistic,
        weight_tables,
    )
