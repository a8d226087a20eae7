"""Expose the fact tables as temporary views for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockmart.loading.incremental import IncrementalLoad
from dockmart.loading.specs import LOADS
from dockmart.plans.billing.fact import billing_rows
from dockmart.plans.inbound.fact import inbound_rows
from dockmart.plans.items.fact import item_rows
from dockmart.plans.outbound.fact import outbound_rows
from dockmart.plans.stock.fact import stock_rows
from dockmart.plans.yard.timeline import yard_timeline
from dockmart.sources.replica import Replica, Source
from dockmart.storage.control import ControlTable, RunLog

LIVE_VIEWS = {
    "billing": billing_rows,
    "inbound": inbound_rows,
    "outbound": outbound_rows,
    "stock": stock_rows,
    "items": item_rows,
    "yard": yard_timeline,
}


def create_live_views(spark: SparkSession, source: Source) -> None:
    """Register the ``LIVE_VIEWS``. Nothing is materialized: queries compute only what they need from ``source``."""
    replica = Replica.of(spark, source)
    for name, build_view in LIVE_VIEWS.items():
        build_view(spark, replica).createOrReplaceTempView(name)


def create_mart_views(spark: SparkSession, mart: str) -> None:
    """Register temporary views over the current snapshot of ``mart``.

    The views are ``control``, ``runs``, ``<load>``, ``<load>_conflicts`` and ``<load>_rejects``.
    """
    ControlTable(spark, mart).table.read().createOrReplaceTempView("control")
    RunLog(spark, mart).table.read().createOrReplaceTempView("runs")
    for name, spec in LOADS.items():
        load = IncrementalLoad(spark, spec, mart)
        for suffix, table in {
            "": load.fact,
            "_conflicts": load.conflicts,
            "_rejects": load.rejects,
        }.items():
            table.read().createOrReplaceTempView(name + suffix)
