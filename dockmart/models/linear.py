"""Shared additive model: a linear model on numeric features plus an effect per level of each categorical feature.

Categorical features such as customer have unbounded cardinality, so their effects are lookup tables rather than
coefficients. Each table is computed by aggregating the training data, saved with the model, and joined back for
scoring. Every level gets an effect, however rare it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from dockmart.functions.measures import null_as_zero
from dockmart.operators.joins import lookup_join


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose ``margin`` is the sum of a linear term and one effect per categorical feature.

    Attributes:
        numbers: the numeric feature columns of the linear term.
        traits: the categorical feature columns, from most general to most specific. Null is its own level.
        linear_margin: extracts the linear term from the fitted estimator's output.
        response: the inverse link function; returns the expected label and its derivative at a given margin.
        smoothing: regularization strength that shrinks the effects of rare levels. An effect is halved when
            the derivatives for its level sum to this value.
    """

    numbers: Sequence[str]
    traits: Sequence[str]
    linear_margin: Callable[[], Column]
    response: Callable[[Column], tuple[Column, Column]]
    smoothing: float

    def fit(
        self,
        train_df: DataFrame,
        estimator: Estimator,
        prior_labels: Sequence[float],
        path: str,
    ) -> None:
        """Fit the model to the ``label`` column of ``train_df`` and save it to a new ``path``.

        Each categorical feature is fitted in turn to the remaining residuals, using one Newton step per level.
        """
        assembler = VectorAssembler(inputCols=list(self.numbers), outputCol="features")
        linear_model = Pipeline(stages=[assembler, estimator]).fit(
            self._with_prior(train_df, prior_labels)
        )
        linear_model.save(f"{path}/linear")
        scored_df = linear_model.transform(train_df).select(
            *self.traits, "label", self.linear_margin().alias("margin")
        )
        expected, derivative = self.response(col("margin"))
        effect = F.sum(col("label") - expected) / (F.sum(derivative) + self.smoothing)
        for feature in self.traits:
            scored_df.groupBy(feature).agg(effect.alias("effect")).write.parquet(
                f"{path}/effects/{feature}"
            )
            scored_df = _with_effect(scored_df, feature, path)

    def with_margin(self, df: DataFrame, path: str) -> DataFrame:
        """Add the ``margin`` predicted by the model at ``path``. Levels unseen in training have zero effect."""
        df = (
            PipelineModel.load(f"{path}/linear")
            .transform(df)
            .withColumn("margin", self.linear_margin())
        )
        for feature in self.traits:
            df = _with_effect(df, feature, path)
        return df

    def _with_prior(self, train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
        """Append a weak prior to ``train_df``: one low-weight pseudo-observation with all-zero features per label.

        It barely affects a fit on real data, but keeps the model defined when the data is empty or has one class.
        """
        prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).select(
            *(lit(0.0).alias(name) for name in self.numbers),
            explode(lit(list(labels))),
            lit(0.01),
        )
        return train_df.select(*self.numbers, "label", lit(1.0).alias("weight")).union(
            prior_df
        )


def _with_effect(df: DataFrame, feature: str, path: str) -> DataFrame:
    effects_df = df.sparkSession.read.parquet(f"{path}/effects/{feature}")
    joined_df = lookup_join(df, effects_df, [feature], nulls_match=True)
    return joined_df.withColumn("margin", col("margin") + null_as_zero("effect")).drop(
        "effect"
    )
