"""Regression model that estimates the volume of unmeasured items, trained on machine-scanned items."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, exp, greatest, least, lit, log, when

from dockmart.functions.choices import all_of, classify, map_codes
from dockmart.functions.measures import null_as_zero
from dockmart.models.linear import AdditiveModel
from dockmart.plans.entities import box_litres
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import new_working_path

KILOGRAMS_PER_UNIT = {"KG": 1.0, "G": 0.001}

_MODEL = AdditiveModel(
    numbers=["weighed"],
    traits=["category", "subcategory", "family", "size_code"],
    linear_margin=lambda: col("prediction"),
    response=lambda margin: (margin, lit(1.0)),
    smoothing=0.5,
)

# Clip the predicted log volume to +/- this limit so that extreme inputs cannot overflow the estimate.
_LOG_LIMIT = 30.0


def item_features(items_df: DataFrame) -> DataFrame:
    """Return each item's ``role``, ``measured_litres`` (if all three dimensions are positive) and model features.

    The categorical features predict density for items with a weight and typical volume for those without, so
    the two cases use separate levels. A weight with an unknown unit is treated as missing.
    """
    measured_litres = when(
        all_of(col(dim) > 0 for dim in ("height", "width", "depth")), box_litres()
    )
    log_weight = log(col("weight") * map_codes(col("weight_uom"), KILOGRAMS_PER_UNIT))
    has_weight = log_weight.isNotNull()
    return items_df.select(
        "sku",
        "activity",
        classify(
            {
                "UNMEASURED": measured_litres.isNull(),
                "TRAIN": col("scanned_flag") == "1",
            },
            "CHECK",
        ).alias("role"),
        measured_litres.alias("measured_litres"),
        *(
            concat_ws("/", has_weight.cast("string"), feature).alias(feature)
            for feature in _MODEL.traits
        ),
        null_as_zero(log_weight).alias("log_weight"),
        has_weight.cast("double").alias("weighed"),
    )


def train_volume_model(features_df: DataFrame, path: str) -> None:
    """Fit log litres per kilogram (per piece if weight is missing) on scanned items and save the model to ``path``."""
    label = log("measured_litres") - col("log_weight")
    train_df = features_df.filter(col("role") == "TRAIN").withColumn("label", label)
    estimator = LinearRegression(
        weightCol="weight", solver="normal", regParam=1e-6, standardization=False
    )
    _MODEL.fit(train_df, estimator, prior_labels=[-1.0, 1.0], path=path)


def estimate_volume(features_df: DataFrame, path: str) -> DataFrame:
    """Predict ``estimated_litres`` for each item using the model saved at ``path``."""
    clipped_log_volume = least(
        greatest(col("margin") + col("log_weight"), lit(-_LOG_LIMIT)), lit(_LOG_LIMIT)
    )
    scored_df = _MODEL.with_margin(features_df, path)
    return scored_df.select(
        "sku",
        "activity",
        "role",
        "measured_litres",
        exp(clipped_log_volume).alias("estimated_litres"),
    )


def item_volume_estimate(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Train a piece volume model on scanned items, save it to ``model``, and estimate the volume of all items.

    The estimates impute missing volumes and reveal manual measurements recorded in the wrong unit.
    """
    features_df = item_features(Replica.of(spark, source)["item_master"])
    model = model or new_working_path(spark, "item-volume-model")
    train_volume_model(features_df, model)
    return estimate_volume(features_df, model)
