"""Predict which preps will miss their packing deadline so they can be prioritized."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, exp, greatest, lit, log1p

from dockmart.defaults import RISK_TRAINING_END
from dockmart.domain import PREP_KEY
from dockmart.functions.measures import null_as_zero, sum_if
from dockmart.functions.times import (
    placeholder_as_null,
    minutes_between,
    timestamp_ntz_literal,
    week_start,
)
from dockmart.models.linear import AdditiveModel
from dockmart.plans.entities import get_latest_child_shipments
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import materialize, new_working_path

_MODEL = AdditiveModel(
    numbers=["slack", "lines", "pieces"],
    traits=["urgent_flag", "channel", "priority", "flow", "customer"],
    linear_margin=lambda: vector_to_array("rawPrediction")[1],
    response=lambda margin: (_logistic(margin), _logistic(margin) * _logistic(-margin)),
    smoothing=2.0,
)


def prep_features(replica: Replica) -> DataFrame:
    """Return one row per prep with a deadline: features known at creation, and the ``was_late`` label once packed."""
    created, deadline, packed = (
        placeholder_as_null(col(name))
        for name in ("created_ts", "latest_pack_ts", "packed_ts")
    )
    shipments = get_latest_child_shipments(replica["shipments"]).filter(
        created.isNotNull() & deadline.isNotNull()
    )
    prep_sizes = (
        replica["prep_lines"]
        .groupBy(*PREP_KEY)
        .agg(count("*").alias("lines"), sum_if("ordered_qty").alias("pieces"))
    )
    return (
        replica["prep_headers"]
        .select(*PREP_KEY, "flow", "customer")
        .join(shipments, PREP_KEY)
        .join(prep_sizes, PREP_KEY, "left")
        .select(
            *PREP_KEY,
            "created_ts",
            (packed > deadline).cast("int").alias("was_late"),
            *_MODEL.traits,
            _log_scale(_working_hours_between(created, deadline)).alias("slack"),
            _log_scale(col("lines")).alias("lines"),
            _log_scale(col("pieces")).alias("pieces"),
        )
    )


def train_risk_model(preps: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labelled rows of ``preps`` and save it to ``path``."""
    labelled = preps.filter(col("was_late").isNotNull()).withColumn(
        "label", col("was_late").cast("double")
    )
    # Without standardization, this L2 penalty shrinks each coefficient toward 0 with the weight of a few observations.
    reg_param = _MODEL.smoothing / (labelled.count() + 1)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
    )
    _MODEL.fit(labelled, estimator, prior_labels=[0.0, 1.0], path=path)


def score_risk(preps: DataFrame, path: str) -> DataFrame:
    """Score ``preps`` with the model at ``path``; ``risk`` is the probability of being packed late."""
    return _MODEL.with_margin(preps, path).select(
        *PREP_KEY, "was_late", _logistic(col("margin")).alias("risk")
    )


def late_packing_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = RISK_TRAINING_END,
    model: str | None = None,
) -> DataFrame:
    """Train on preps created before ``cutoff``, save to the ``model`` path, and score the remaining preps."""
    preps = materialize(prep_features(Replica.of(spark, source)), "prep-features")
    model = model or new_working_path(spark, "packing-risk-model")
    is_before_cutoff = col("created_ts") < timestamp_ntz_literal(cutoff)
    train_risk_model(preps.filter(is_before_cutoff), model)
    return score_risk(preps.filter(~is_before_cutoff), model)


def _working_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, excluding intervening Sundays, when the warehouse is closed."""
    num_sundays = datediff(week_start(end), week_start(start)) / 7
    return minutes_between(start, end) / 60 - 24 * num_sundays


def _log_scale(amount: Column) -> Column:
    return log1p(greatest(null_as_zero(amount), lit(0)))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
