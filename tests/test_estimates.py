"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col, when

from dockmart import Replica
from dockmart.defaults import RISK_TRAINING_END
from dockmart.functions.times import timestamp_ntz_literal
from dockmart.models.item_volume import (
    estimate_volume,
    item_features,
    item_volume_estimate,
)
from dockmart.models.packing_risk import late_packing_risk
from dockmart.plans.audits.landing import (
    LAG_PERCENTILES,
    LAG_SOURCES,
    approx_landing_lag,
)
from dockmart.plans.productivity.handling import approx_distinct_handling
from dockmart.statements import load_statement
from tests.support import (
    TablesFactory,
    assert_same_rows,
    sample_folder,
    run_duckdb_query,
)
from tests.warehouse import at, header, item, movement, shipment


def area_under_curve(predictions: list[Row]) -> float:
    """Return the ROC AUC: the probability that a late prep has a higher risk score than an on-time prep."""
    on_time_scores = sorted(row["risk"] for row in predictions if row["was_late"] == 0)
    late_scores = [row["risk"] for row in predictions if row["was_late"] == 1]
    return mean(
        (bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score)) / 2
        for score in late_scores
    ) / len(on_time_scores)


@pytest.fixture(params=["large", "odd", "empty"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Provide three datasets: one large enough to cause approximation error, one with edge cases and one empty."""
    return (
        sample_folder("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_level(
    spark: SparkSession, any_tables: str
) -> None:
    exact = {
        row[:4]: row[4:]
        for row in run_duckdb_query(
            any_tables, load_statement("exact_distinct_handling")
        ).fetchall()
    }
    estimated = {
        row[:4]: row[4:]
        for row in approx_distinct_handling(spark, any_tables).collect()
    }
    assert estimated == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, counts in exact.items()
    }


def test_distinct_counts_include_empty_strings_and_ignore_nulls(
    spark: SparkSession, tables: TablesFactory
) -> None:
    movements = [
        movement(movement_id, support=support, sku=None)
        for movement_id, support in enumerate(["", " ", " ", None])
    ]
    counts = (
        approx_distinct_handling(spark, tables(stock_movements=movements))
        .select("supports", "skus")
        .collect()
    )
    assert_same_rows(counts, [(2, 0)] * 3)


def test_lag_percentiles_are_within_rank_tolerance(
    spark: SparkSession, any_tables: str
) -> None:
    percentile_rows = approx_landing_lag(spark, any_tables).orderBy("percent").collect()
    for table_name in LAG_SOURCES:
        query = f"SELECT (epoch_us(landed_ts) - epoch_us(change_ts)) FROM {table_name} WHERE change_ts IS NOT NULL"
        lags = sorted(
            micros / 10**6
            for (micros,) in run_duckdb_query(any_tables, query).fetchall()
        )
        rows = [row for row in percentile_rows if row["source"] == table_name]
        assert [row["percent"] for row in rows] == (LAG_PERCENTILES if lags else [])
        assert sorted(rows, key=lambda row: row["lag_seconds"]) == rows
        for _, percent, count, estimate in rows:
            assert count == len(lags)
            assert bisect_left(lags, estimate) <= (percent / 100 + 0.005) * count + 1
            assert bisect_right(lags, estimate) >= (percent / 100 - 0.005) * count - 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_meets_auc_and_calibration_targets_on_holdout(
    spark: SparkSession, scale: str
) -> None:
    predictions = (
        late_packing_risk(spark, sample_folder(scale))
        .dropna(subset="was_late")
        .collect()
    )
    assert area_under_curve(predictions) >= 0.75
    assert mean(row["risk"] for row in predictions) == pytest.approx(
        mean(row["was_late"] for row in predictions), abs=0.1
    )


def test_risk_model_scores_tight_deadlines_higher(
    spark: SparkSession, tables: TablesFactory
) -> None:
    rng = random.Random(1)

    def make_shipment(prep_no: int) -> dict:
        created_ts = at(rng.choice([12, 13, 19, 26]), 6)
        deadline, packed_ts = (
            created_ts + timedelta(hours=rng.uniform(*hour_range))
            for hour_range in ((1, 30), (10, 14))
        )
        return shipment(
            prep_no,
            prep_no,
            created_ts=created_ts,
            latest_pack_ts=deadline,
            packed_ts=packed_ts,
        )

    source = tables(
        prep_headers=[header(prep_no) for prep_no in range(300)],
        shipments=[make_shipment(prep_no) for prep_no in range(300)],
    )
    assert area_under_curve(late_packing_risk(spark, source).collect()) > 0.95


def test_risk_model_scores_rare_late_customer_higher_at_high_cardinality(
    spark: SparkSession, tables: TablesFactory
) -> None:
    history = [(f"C{number % 5200}", number % 7 == 0) for number in range(15_600)] + [
        ("rare", True)
    ] * 2
    preps = [(*prep, 12) for prep in history] + [
        ("rare", False, 26),
        ("unseen", False, 26),
    ]
    source = tables(
        prep_headers=[
            header(prep_no, customer=prep[0]) for prep_no, prep in enumerate(preps)
        ],
        shipments=[
            shipment(
                prep_no,
                prep_no,
                created_ts=at(day),
                latest_pack_ts=at(day, 9),
                packed_ts=at(day, 8 + 2 * is_late),
            )
            for prep_no, (_, is_late, day) in enumerate(preps)
        ],
    )
    rare_risk, unseen_risk = (
        row["risk"]
        for row in late_packing_risk(spark, source).orderBy("prep_no").collect()
    )
    assert (
        unseen_risk == pytest.approx(1 / 7, abs=0.01) and rare_risk > 1.5 * unseen_risk
    )


def test_risk_model_does_not_leak_future_labels(spark: SparkSession, odd: str) -> None:
    replica = Replica.of(spark, odd)
    in_training_period = col("created_ts") < timestamp_ntz_literal(RISK_TRAINING_END)
    masked_replica = replica.replacing(
        shipments=replica["shipments"].withColumn(
            "packed_ts", when(in_training_period, col("packed_ts"))
        )
    )
    predictions = [
        late_packing_risk(spark, source).drop("was_late").collect()
        for source in (replica, masked_replica)
    ]
    assert_same_rows(*predictions)
    assert predictions[0] and all(0 <= row["risk"] <= 1 for row in predictions[0])


def test_risk_defaults_to_one_half_without_training_data(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[header(1)],
        shipments=[shipment(1, 1, created_ts=at(26), latest_pack_ts=at(27))],
    )
    assert late_packing_risk(spark, source).first()["risk"] == pytest.approx(0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_most_volume_estimates_are_within_tolerance_of_manual_measurements(
    spark: SparkSession, scale: str
) -> None:
    holdout_rows = (
        item_volume_estimate(spark, sample_folder(scale))
        .filter(col("role") == "CHECK")
        .collect()
    )
    assert (
        mean(
            abs(row["estimated_litres"] / row["measured_litres"] - 1) <= 0.25
            for row in holdout_rows
        )
        >= 0.5
    )


def test_saved_volume_model_is_trained_on_scanned_items_only(
    spark: SparkSession, tables: TablesFactory, tmp_path: Path
) -> None:
    def make_item(sku: str, litres: int, **overrides: object) -> dict:
        return item(
            sku,
            height=Decimal(10),
            width=Decimal(10),
            depth=Decimal(10 * litres),
            **overrides,
        )

    scanned_items = [
        make_item(
            f"s{kg}", 4 * kg, weight=Decimal(kg), weight_uom="KG", scanned_flag="1"
        )
        for kg in range(1, 30)
    ]
    unscanned_outliers = [
        make_item(f"m{number}", 9000, weight=Decimal(2500), weight_uom="G")
        for number in range(50)
    ]
    model_path = str(tmp_path / "model")
    item_volume_estimate(
        spark, tables(item_master=scanned_items + unscanned_outliers), model=model_path
    )

    inference_df = Replica.of(spark, tables(item_master=unscanned_outliers[:1]))[
        "item_master"
    ]
    assert estimate_volume(item_features(inference_df), model_path).first()[
        "estimated_litres"
    ] == pytest.approx(10, rel=0.05)


def test_every_item_has_positive_finite_volume_estimate(
    spark: SparkSession, odd: str, tables: TablesFactory
) -> None:
    unscanned_source = tables(
        item_master=[item(), item("heavy", weight=Decimal(10**14), weight_uom="KG")]
    )
    for source in (odd, unscanned_source):
        estimates = [
            row["estimated_litres"]
            for row in item_volume_estimate(spark, source).collect()
        ]
        assert len(estimates) == Replica.of(spark, source)["item_master"].count()
        assert all(0 < litres < math.inf for litres in estimates)
