"""Allocation of available stock to prep lines that have not been picked yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, lit, struct, when

from dockmart.domain import BLANK, PREP_KEY, SITE_KEY
from dockmart.functions.choices import null_as_false
from dockmart.functions.split_time import SplitTime
from dockmart.operators.allocation import allocate_in_order
from dockmart.operators.joins import lookup_join, semi_join
from dockmart.plans.entities import is_cancelled
from dockmart.plans.outbound.shipments import first_valid_timestamp, with_shipments
from dockmart.plans.stock.places import is_unreserved, filter_on_hand
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import staged

_ALLOCATION_KEY = [*SITE_KEY, "sku", "owner", "quality"]


def open_line_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate unreserved, unblocked stock in FIFO order to open lines, earliest packing deadline first.

    Each line gets one 'ALLOCATED' row per stock unit allocated to it, and a 'SHORT' row for any shortfall.
    """
    replica = Replica.of(spark, source)
    is_unblocked = coalesce("block_code", lit(BLANK)) == BLANK
    units = filter_on_hand(replica["stock_units"]).filter(
        is_unreserved() & is_unblocked & (col("qty") > 0)
    )
    units = units.select(
        *_ALLOCATION_KEY,
        "qty",
        col("stock_id").alias("supply"),
        SplitTime("created_").day().alias("since"),
    )
    with staged(_get_open_lines(replica)) as lines:
        allocations = allocate_in_order(
            lines,
            semi_join(units, lines, _ALLOCATION_KEY),
            _ALLOCATION_KEY,
            demand_order=[asc_nulls_last("demand.deadline"), asc("demand.line_no")],
            supply_order=[asc_nulls_last("since"), asc("supply")],
        )
    return allocations.select(
        "demand.line_no",
        col("supply").alias("stock_id"),
        *(f"demand.{name}" for name in (*PREP_KEY, "sku", "deadline")),
        when(col("supply").isNull(), "SHORT").otherwise("ALLOCATED").alias("status"),
        "pieces",
    )


def _get_open_lines(replica: Replica) -> DataFrame:
    headers = replica["prep_headers"].filter(
        ~null_as_false(is_cancelled()) & ~col("exit_flag").eqNullSafe("1")
    )
    preps = with_shipments(headers, replica["shipments"]).select(
        *PREP_KEY, first_valid_timestamp("latest_pack_ts").alias("deadline")
    )
    lines = replica["prep_lines"].filter(
        (col("pick_done") == "0") & (col("ordered_qty") > 0)
    )
    demand = struct("line_no", *PREP_KEY, "sku", "deadline").alias("demand")
    return lookup_join(lines, preps, PREP_KEY, "inner").select(
        *_ALLOCATION_KEY, col("ordered_qty").alias("qty"), demand
    )
