"""Ordered allocation of supply to demand, without iteration or a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, greatest, least, lit

from dockmart.functions.measures import null_as_zero
from dockmart.operators.joins import lookup_join
from dockmart.operators.reshape import union_by_name
from dockmart.operators.running import running_totals
from dockmart.storage.workspace import materialize


def allocate_in_order(
    demands: DataFrame,
    supplies: DataFrame,
    key: Sequence[str],
    demand_order: Sequence[Column],
    supply_order: Sequence[Column],
) -> DataFrame:
    """Allocate supplies to demands within each key, consuming both in their given sort order.

    Both inputs need the key columns, a positive ``qty`` and a row ID column named ``demand`` or ``supply``. Each
    ordering must be unique within a key. Returns ``demand``, ``supply`` and ``pieces``, with a null supply for
    unmet demand. Keys containing a null never match.

    Cumulative quantities map each row to an interval of pieces. A new allocation segment begins at every demand
    or supply start offset, and the running count of starts identifies the demand and supply it belongs to.
    """
    demand_queue = _build_allocation_queue(demands, key, demand_order, "demand")
    supply_queue = _build_allocation_queue(
        supplies.dropna(subset=list(key)), key, supply_order, "supply"
    )
    grouped_starts = union_by_name(
        [demand_queue.dropna(subset=list(key)), supply_queue]
    ).groupBy(*key, "start")
    start_counts = grouped_starts.agg(
        *(count(f"{side}_turn").alias(side) for side in ("demand", "supply"))
    )
    positions = running_totals(
        start_counts,
        key,
        [asc("start")],
        {side: col(side) for side in ("demand", "supply")},
    )
    segments = positions.selectExpr(
        *key, "start", "running_demand AS demand_turn", "running_supply AS supply_turn"
    )
    segments = lookup_join(
        segments, demand_queue.drop("start"), [*key, "demand_turn"], "inner"
    )
    segments = lookup_join(
        segments, supply_queue.drop("start"), [*key, "supply_turn"], "inner"
    )
    allocations = segments.select(
        "demand",
        "supply",
        (least("demand_end", "supply_end") - col("start")).alias("pieces"),
    )

    supply_totals = supply_queue.groupBy(*key).agg(
        F.max("supply_end").alias("available")
    )
    shortfall_qty = col("demand_end") - greatest("start", null_as_zero("available"))
    shortfalls = lookup_join(demand_queue, supply_totals, key).select(
        "demand", shortfall_qty.alias("pieces")
    )
    return union_by_name([allocations, shortfalls]).filter(col("pieces") > 0)


def _build_allocation_queue(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], side: str
) -> DataFrame:
    cumulative = running_totals(df, key, order_by, {"qty": col("qty"), "turn": lit(1)})
    position_exprs = [
        "running_qty - qty AS start",
        f"running_qty AS {side}_end",
        f"running_turn AS {side}_turn",
    ]
    return materialize(
        cumulative.selectExpr(*key, side, *position_exprs), f"{side}-queue"
    )
