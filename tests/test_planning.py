"""Tests for recall tracing, allocation, work sessions and order affinity, using hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import asc

from dockmart.operators.allocation import allocate_in_order
from dockmart.plans.inbound.recall import receipt_recall_trace
from dockmart.plans.items.affinity import sku_order_affinity
from dockmart.plans.productivity.spells import work_spell_productivity
from dockmart.plans.stock.allocation import open_line_allocation
from tests.support import TablesFactory, assert_rows, assert_same_rows
from tests.warehouse import (
    at,
    header,
    line,
    movement,
    order_shipment,
    receipt,
    shipment,
    split,
    unit,
)


def test_recall_trace_reconciles_with_received_quantity(
    spark: SparkSession, tables: TablesFactory
) -> None:
    receipt_key = {"receipt_year": 25, "receipt_no": 1}
    source = tables(
        receipts=[receipt(1)],
        stock_movements=[movement(1, qty=20, sign="-")] * 2
        + [movement(2, receipt_no=9)],
        stock_units=[
            unit(1, **receipt_key),
            unit(2, line_no=404, qty=1, **receipt_key),
            unit(3, line_no=1, **receipt_key),
            unit(
                4,
                line_no=1,
                stock_type="900",
                **split("created", at(14)),
                **receipt_key,
            ),
            unit(5, sku="8002", **receipt_key),
        ],
        prep_lines=[line(1, 2), line(0, 2)],
        prep_headers=[header(2, customer="C1")],
    )
    assert_rows(
        receipt_recall_trace(spark, source),
        "sku state prep_no inbound_ref customer pieces left_on",
        ("8001", "STORED", None, "D1", None, 5, None),
        ("8001", "RESERVED", 2, "D1", "C1", 4, None),
        ("8001", "SHIPPED", 2, "D1", "C1", 4, date(2025, 8, 14)),
        ("8001", "UNTRACED", None, "D1", None, 7, None),
        ("8002", "STORED", None, "D1", None, 4, None),
        ("8002", "UNTRACED", None, "D1", None, -4, None),
    )


def test_allocates_oldest_stock_to_earliest_deadline(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(
        prep_headers=[
            header(1, order_ref=None),
            header(2),
            header(3, order_ref="O3"),
            header(4, exit_flag="1"),
        ],
        shipments=[
            order_shipment(1, latest_pack_ts=at(20)),
            shipment(2, 3, latest_pack_ts=at(15)),
        ],
        prep_lines=[
            *(line(prep, prep, pick_done="0") for prep in range(1, 5)),
            line(5, 3, pick_done="0", owner=None),
        ],
        stock_units=[
            unit(1),
            unit(2, **split("created", at(9))),
            unit(3, **split("created", at(2))),
            unit(4, block_code="PTW"),
            unit(5, owner=None),
        ],
    )
    assert_rows(
        open_line_allocation(spark, source),
        "line_no deadline stock_id status pieces",
        (3, at(15), 3, "ALLOCATED", 4),
        (3, at(15), 2, "ALLOCATED", 1),
        (2, at(20), 2, "ALLOCATED", 3),
        (2, at(20), 1, "ALLOCATED", 2),
        (1, None, 1, "ALLOCATED", 2),
        (1, None, None, "SHORT", 3),
        (5, at(15), None, "SHORT", 5),
    )


def test_allocation_matches_brute_force_result(spark: SparkSession) -> None:
    rng = Random(1)
    datasets = [
        [(rng.choice(keys), row_id, rng.randint(1, 6)) for row_id in range(200)]
        for keys in ("aab", "abbc")
    ]
    expected = Counter()
    for key in "abc":
        demand_ids, supply_ids = (
            [
                row_id
                for row_key, row_id, qty in rows
                if row_key == key
                for _ in range(qty)
            ]
            for rows in datasets
        )
        expected.update(zip(demand_ids, supply_ids + [None] * len(demand_ids)))
    demand_df, supply_df = map(
        spark.createDataFrame,
        datasets,
        (["key", id_col, "qty"] for id_col in ("demand", "supply")),
    )
    allocations_df = allocate_in_order(
        demand_df, supply_df, ["key"], [asc("demand")], [asc("supply")]
    )
    assert_same_rows(
        allocations_df.collect(), [(*pair, pieces) for pair, pieces in expected.items()]
    )


def test_work_session_ends_only_after_gap_over_30_minutes(
    spark: SparkSession, tables: TablesFactory
) -> None:
    def make_movement(move_id: int, seconds: int, **overrides: object) -> dict:
        return movement(
            move_id,
            **{"badge": "B1"}
            | split("moved", at(12, 23, 20) + timedelta(0, seconds))
            | overrides,
        )

    movements = [
        *[make_movement(1, 0, sign="-")] * 2,
        make_movement(2, 1800, move_type="330", sign=None, qty=3),
        make_movement(3, 1800, move_type="010", done_flag="1"),
        make_movement(4, 3600, move_type="020", done_flag="1"),
        make_movement(5, 5401, move_type="300"),
        make_movement(6, 4500, badge=None),
        make_movement(7, 4500, moved_mm=13),
    ]
    assert_same_rows(
        work_spell_productivity(spark, tables(stock_movements=movements)).collect(),
        [
            ("B1", 1, at(12, 23, 20), at(13, 0, 20), 4, 10, 0, -3, 1, 4.0),
            ("B1", 2, *[at(13, 0, 50).replace(second=1)] * 2, 1, 0, 10, 0, 0, None),
        ],
    )


def test_affinity_counts_baskets_and_not_lines(
    spark: SparkSession, tables: TablesFactory
) -> None:
    prep_skus = [
        (prep, sku)
        for prep, skus in enumerate(["aab", "abc", "a", "c"])
        for sku in skus
    ]
    lines = [
        line(line_no, prep, sku=sku) for line_no, (prep, sku) in enumerate(prep_skus)
    ]
    lines += [line(98, 3, sku="a", ordered_qty=0), line(99, 9, sku=None)]
    affinity_df = sku_order_affinity(spark, tables(prep_lines=lines))
    assert_same_rows(
        affinity_df.collect(), [("001", "100", "a", "b", 2, 3, 2, 2 / 3, 1.0, 4 / 3)]
    )


def test_affinity_fully_counts_large_basket_without_generating_all_pairs(
    spark: SparkSession, tables: TablesFactory, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr("dockmart.plans.items.affinity.SLICE_SKUS", 3)
    catalogue = [f"{i:05}" for i in range(60_000)]
    rng = Random(2)
    baskets = [
        sorted(rng.sample([*catalogue[:30], "x", "y"], rng.randint(1, 9)))
        for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pair_counts.update([pair for pair in pair_counts if pair[1].isdigit()])
    prep_skus = [
        (prep, sku)
        for prep, basket in enumerate([catalogue, *baskets])
        for sku in basket
    ]
    source = tables(
        prep_lines=[
            line(line_no, prep, sku=sku)
            for line_no, (prep, sku) in enumerate(prep_skus)
        ]
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count > 1]
    assert_rows(sku_order_affinity(spark, source), "sku_a sku_b together", *expected)
