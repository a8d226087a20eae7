"""Stock balances reconstructed from the signed quantities in the movement journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, when

from dockmart.domain import SHIPPED, SITE_KEY
from dockmart.functions.choices import classify, all_not_null
from dockmart.functions.measures import null_as_zero, signed_quantity, sum_if
from dockmart.plans.entities import MOVEMENT_TIME, deduplicate_movements
from dockmart.sources.replica import Replica, Source


def stock_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock units whose quantity differs from their net movements, treating a missing side as zero.

    A shipped unit is no longer in stock, so it should net to zero regardless of its recorded quantity.
    """
    replica = Replica.of(spark, source)
    movements = replica["stock_movements"].filter(col("stock_id").isNotNull())
    journal_totals = (
        deduplicate_movements(movements, "stock_id", signed_quantity().alias("net"))
        .groupBy("stock_id")
        .agg(sum_if("net").alias("journal_qty"), count("*").alias("movements"))
    )
    stock_qty = when(col("stock_type") == SHIPPED, 0).otherwise(null_as_zero("qty"))
    units = replica["stock_units"].select("stock_id", stock_qty.alias("stock_qty"))

    unmatched_rules = {
        "NO_UNIT": col("stock_qty").isNull(),
        "NO_MOVEMENT": col("movements").isNull(),
    }
    reconciliation = journal_totals.join(units, "stock_id", "full").select(
        "stock_id",
        null_as_zero("journal_qty").alias("journal_qty"),
        null_as_zero("stock_qty").alias("stock_qty"),
        (null_as_zero("stock_qty") - null_as_zero("journal_qty")).alias("difference"),
        null_as_zero("movements").alias("movements"),
        classify(unmatched_rules, otherwise="QUANTITY").alias("finding"),
    )
    return reconciliation.filter(col("difference") != 0)


def daily_stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's inflow, outflow and closing balance per site, for each day with movements.

    The running balance is computed over daily totals, so even a high-volume SKU adds just one row per day to the window.
    """
    site_sku_key = [*SITE_KEY, "sku"]
    movements = MOVEMENT_TIME.dated(
        Replica.of(spark, source)["stock_movements"].filter(
            all_not_null(["sku", "qty"])
        )
    )
    is_incoming = col("sign").eqNullSafe("+").alias("incoming")
    daily_totals = (
        deduplicate_movements(movements, *site_sku_key, "day", is_incoming, "qty")
        .groupBy(*site_sku_key, "day")
        .agg(
            sum_if("qty", col("incoming")).alias("qty_in"),
            sum_if("qty", ~col("incoming")).alias("qty_out"),
        )
    )
    sku_window = Window.partitionBy("sku", *SITE_KEY).orderBy("day")
    return daily_totals.withColumns(
        {
            "closing_qty": F.sum(col("qty_in") - col("qty_out")).over(sku_window),
            "next_day": lead("day").over(sku_window),
        }
    )
