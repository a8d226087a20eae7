"""Audits of the data lost when inputs are filtered by change time before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from dockmart.defaults import MONTH_WINDOW, RECOMPUTE_WINDOW
from dockmart.domain import PREP_KEY
from dockmart.functions.measures import sum_if
from dockmart.functions.periods import ChangeWindow
from dockmart.operators.joins import lookup_join, semi_join
from dockmart.operators.reshape import union_by_name
from dockmart.plans.entities import filter_child_shipments, is_in_parcel
from dockmart.sources.replica import Replica, Source


def changed_preps_recompute(
    spark: SparkSession, source: Source, *, window: ChangeWindow = RECOMPUTE_WINDOW
) -> DataFrame:
    """Recompute full totals for preps changed in ``window``, alongside the partial sums of their changed lines.

    The window only selects keys; all lines of those preps are then summed. This keeps loads incremental
    without overwriting full totals with partial sums.
    """
    replica = Replica.of(spark, source)
    is_changed = window.holds("change_ts")
    inputs = [
        replica["prep_headers"],
        replica["prep_lines"],
        filter_child_shipments(replica["shipments"]),
    ]
    changed_keys = union_by_name(
        df.filter(is_changed).select(*PREP_KEY) for df in inputs
    ).distinct()
    totals = (
        union_by_name(
            [changed_keys, semi_join(replica["prep_lines"], changed_keys, PREP_KEY)]
        )
        .groupBy(*PREP_KEY)
        .agg(
            count("line_no").alias("lines"),
            sum_if("ordered_qty").alias("ordered_qty"),
            sum_if("picked_qty").alias("picked_qty"),
            count_if(col("line_no").isNotNull() & is_changed).alias("window_lines"),
            sum_if("picked_qty", is_changed).alias("window_picked_qty"),
        )
    )
    return totals.withColumn("partial", col("window_lines") < col("lines"))


def change_window_any_all(
    spark: SparkSession, source: Source, *, window: ChangeWindow = MONTH_WINDOW
) -> DataFrame:
    """Compare packed stock per prep where either the unit or its line changed in ``window`` with where both did.

    The difference is what gets dropped when the change filter is applied to every joined table.
    """
    replica = Replica.of(spark, source)
    units = (
        replica["stock_units"]
        .filter(is_in_parcel())
        .select("line_no", "parcel", "qty", "change_ts")
    )
    lines = replica["prep_lines"].select(
        "line_no", *PREP_KEY, col("change_ts").alias("line_change")
    )
    change_ts_cols = ["change_ts", "line_change"]
    both_changed = window.holds_all(*change_ts_cols)
    parcels = (
        lookup_join(units, lines, ["line_no"], "inner")
        .filter(window.holds_any(*change_ts_cols))
        .groupBy(*PREP_KEY, "parcel")
        .agg(
            sum_if("qty").alias("any_qty"),
            sum_if("qty", both_changed).alias("all_qty"),
            F.max(both_changed).alias("all_changed"),
            F.max(coalesce(*change_ts_cols)).alias("last_change"),
        )
    )
    return parcels.groupBy(*PREP_KEY).agg(
        sum_if("any_qty").alias("any_qty"),
        sum_if("all_qty").alias("all_qty"),
        count("*").alias("any_parcels"),
        count_if("all_changed").alias("all_parcels"),
        F.max("last_change").alias("last_change"),
    )
