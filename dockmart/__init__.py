"""Fact tables, incremental loads, streams and audits for a warehouse-logistics data mart on Spark."""

from dockmart.domain import Site, Yard
from dockmart.functions.periods import ChangeWindow, DayRange
from dockmart.session import get_session
from dockmart.sources.replica import Replica
from dockmart.storage.table import Table

__all__ = [
    "ChangeWindow",
    "DayRange",
    "Replica",
    "Site",
    "Table",
    "Yard",
    "get_session",
]
