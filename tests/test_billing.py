"""Tests for the billing rules, using hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from dockmart import ChangeWindow
from dockmart.plans.billing.fact import billing_rows, vas_billing_window
from dockmart.plans.billing.families import prep_billing_mother, split_family_roots
from dockmart.plans.billing.legacy import (
    LEGACY_LOAD,
    vas_billing_legacy,
    vas_billing_migration_diff,
)
from dockmart.plans.billing.reports import vas_monthly_statement, vas_unbilled_services
from dockmart.plans.billing.services import vas_service_lines
from dockmart.storage.control import ControlTable, LoadState
from tests.support import TablesFactory, assert_rows
from tests.warehouse import (
    at,
    code_list_entry,
    header,
    item,
    line,
    order_line,
    shipment,
)

ONE_BILLED_PREP = {
    "prep_headers": [header(2)],
    "prep_lines": [line(1, 2)],
    "order_lines": [order_line()],
    "shipments": [shipment(1, 2)],
    "item_master": [item()],
    "code_lists": [code_list_entry("VAS", "LBL0001   ", "label (#LABELS)")],
}


def test_billing_row_has_expected_values(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(**ONE_BILLED_PREP | {"order_lines": [order_line(change_ts=at(15))]})
    assert [row.asDict() for row in billing_rows(spark, source).collect()] == [
        {
            "depot": "001",
            "activity": "100",
            "prep_year": 25,
            "prep_no": 2,
            "vas_code": "LBL0001",
            "brand": "GG",
            "owner": "GUG",
            "grade": "1ST",
            "version": "1.0",
            "quantity_pre": 5,
            "quantity_fix": 3,
            "activity_date": date(2025, 8, 12),
            "preparation_child": "25/000000002",
            "preparation_mother": "25/000000001",
            "order_ref": "O1",
            "vas_cluster": "LABELS",
            "updated_ts": at(15),
        }
    ]


def test_billed_quantity_is_capped_at_picked_quantity(
    spark: SparkSession, tables: TablesFactory
) -> None:
    order_lines = [
        order_line(vas01="MORE", qty=9),
        order_line(vas01="LESS", qty=2),
        order_line(vas01="UNKNOWN", qty=None),
    ]
    prep_lines = [line(1, 2), line(2, 2, picked_qty=1), line(3, 2, picked_qty=-4)]
    source = tables(
        **ONE_BILLED_PREP | {"order_lines": order_lines, "prep_lines": prep_lines}
    )
    expected = [("MORE", 6, 6), ("LESS", 6, 2), ("UNKNOWN", 6, None)]
    assert_rows(
        billing_rows(spark, source), "vas_code quantity_pre quantity_fix", *expected
    )
    assert_rows(
        vas_unbilled_services(spark, source),
        "vas_code billed_qty unbilled_qty",
        ("MORE", 6, 3),
    )


def test_billing_excludes_ineligible_preps_and_null_flags(
    spark: SparkSession, tables: TablesFactory
) -> None:
    headers = [
        header(2, total_qty=0),
        header(3, closed_flag="1"),
        header(4, closed_flag=None),
        header(5, mother_no=None),
        *map(header, range(6, 10)),
    ]
    resent_shipments = [
        shipment(16, 6, packed_flag=0),
        shipment(17, 7, hallmark_flag=1),
        shipment(18, 8, hallmark_flag=None),
    ]
    source = tables(
        prep_headers=headers,
        prep_lines=[line(prep_no, prep_no) for prep_no in range(2, 10)],
        order_lines=[order_line(), order_line(prep_no=5)],
        shipments=[shipment(prep_no, prep_no) for prep_no in range(2, 10)]
        + resent_shipments,
    )
    assert_rows(billing_rows(spark, source), "prep_no", (9,))


def test_service_slots_are_summed_without_code_list_fan_out(
    spark: SparkSession, tables: TablesFactory
) -> None:
    multi_slot_line = order_line(
        vas01=" BOX   free text",
        vas02="",
        vas03="       text only",
        vas04="box",
        vas25="BOX",
    )
    labels = [
        code_list_entry("VAS", "BOX ", "a (#ONE)"),
        code_list_entry("VAS", " BOX", "b (#TW)O#rest)"),
        code_list_entry("DOCK", "box", "(#NO)"),
    ]
    services_df = vas_service_lines(
        spark,
        tables(
            order_lines=[multi_slot_line, order_line(launch_status=" ")],
            code_lists=labels,
        ),
    )
    assert_rows(
        services_df,
        "vas_code launched_qty vas_cluster",
        ("BOX", 6, "TWO"),
        ("box", 3, None),
    )


def test_billing_uses_direct_parent_and_family_uses_root(
    spark: SparkSession, tables: TablesFactory
) -> None:
    mother_by_prep = {1: None, 2: 1, 3: 2, 4: None, 5: 5, 6: 99}
    source = tables(
        prep_headers=[
            header(prep_no, mother_no=mother_no)
            for prep_no, mother_no in mother_by_prep.items()
        ]
    )
    assert_rows(
        prep_billing_mother(spark, source),
        "prep_no prep_type billing_no",
        *[
            (1, "MOTHER", 1),
            (2, "CHILD", 1),
            (3, "CHILD", 2),
            (4, "UNSPLIT", None),
            (5, "CHILD", 5),
            (6, "CHILD", 99),
        ],
    )
    assert_rows(
        split_family_roots(spark, source),
        "prep_no root_no depth family_size",
        *[
            (1, 1, 0, 3),
            (2, 1, 1, 3),
            (3, 1, 2, 3),
            (4, 4, 0, 1),
            (5, 5, 0, 1),
            (6, None, None, None),
        ],
    )


def test_change_window_returns_partial_sums_unless_disabled(
    spark: SparkSession, tables: TablesFactory
) -> None:
    prep_lines = [line(1, 2), line(2, 2, picked_qty=1, change_ts=at(20))]
    source = tables(
        **ONE_BILLED_PREP
        | {"prep_lines": prep_lines, "order_lines": [order_line(change_ts=at(20))]}
    )
    assert_rows(
        vas_billing_window(spark, source, window=ChangeWindow(at(20), at(21))),
        "quantity_pre",
        (1,),
    )
    disabled_window = ChangeWindow(at(20), at(21), enabled=False)
    assert_rows(
        vas_billing_window(spark, source, window=disabled_window), "quantity_pre", (6,)
    )


def test_legacy_view_looks_back_one_day_from_watermark(
    spark: SparkSession, tables: TablesFactory, tmp_path: Path
) -> None:
    source = tables(**ONE_BILLED_PREP)
    mart = str(tmp_path)
    for watermark, expected_count in {at(13, 12): 1, at(13, 12, 1): 0}.items():
        ControlTable(spark, mart).record(LEGACY_LOAD, LoadState(watermark))
        assert vas_billing_legacy(spark, source, mart=mart).count() == expected_count


def test_migration_diff_reports_mismatch_for_soft_deleted_line(
    spark: SparkSession, tables: TablesFactory
) -> None:
    assert vas_billing_migration_diff(spark, tables(**ONE_BILLED_PREP)).isEmpty()
    source = tables(
        **ONE_BILLED_PREP | {"prep_lines": [line(1, 2), line(2, 2, deleted_ts=at(13))]}
    )
    assert_rows(
        vas_billing_migration_diff(spark, source),
        "finding old_pre new_pre",
        ("QUANTITY", 5, 10),
    )


def test_subtotals_sum_pieces_and_count_distinct_preps(
    spark: SparkSession, tables: TablesFactory
) -> None:
    source = tables(**ONE_BILLED_PREP | {"order_lines": [order_line(vas02="OTHER")]})
    assert_rows(
        vas_monthly_statement(spark, source),
        "level brand vas_cluster preps billed_pieces",
        ("CLUSTER", "GG", "LABELS", 1, 3),
        ("CLUSTER", "GG", None, 1, 3),
        ("BRAND", "GG", None, 1, 6),
        ("MONTH", None, None, 1, 6),
    )
