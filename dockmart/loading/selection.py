"""Filters that select the fact rows to reload by brand, order, prep or service."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dockmart.domain import PREP_KEY
from dockmart.functions.text import format_document_number
from dockmart.operators.joins import semi_join
from dockmart.operators.reshape import union_by_name
from dockmart.plans.billing.fact import billing_rows_of, invoice_brand
from dockmart.plans.billing.services import unpivot_service_slots
from dockmart.plans.entities import (
    filter_child_shipments,
    get_distinct_prep_keys,
    with_item_columns,
)
from dockmart.plans.outbound.fact import outbound_rows_of
from dockmart.sources.replica import Replica
from dockmart.storage.layout import Field, Layout
from dockmart.storage.workspace import Stage

# The values that a filter accepts: a list or a single-column DataFrame.
FilterValues = Sequence[str] | DataFrame

# Filters a DataFrame to the rows where an expression has an accepted value.
ValueMatcher = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class FactFilter:
    """A filter on a fact ``column``. ``candidates`` returns source rows for every prep that may match it."""

    column: str
    candidates: Callable[[Replica, ValueMatcher], DataFrame]


@dataclass(frozen=True)
class SelectionSpec:
    """A fact's named ``filters`` and the function that builds its rows for a subset of preps."""

    filters: Mapping[str, FactFilter]
    rows_of: Callable[[Replica, DataFrame, Stage], DataFrame]

    def rows(
        self, replica: Replica, selection: Mapping[str, FilterValues], stage: Stage
    ) -> DataFrame:
        """Return the fact rows matching every filter in ``selection``, or no rows if it is empty. Nulls never match."""
        if unknown := sorted(selection.keys() - self.filters.keys()):
            raise ValueError(
                f"unknown filters {unknown}; choose from {sorted(self.filters)}"
            )
        headers_df = replica["prep_headers"]
        active_filters = [
            (self.filters[name], _build_matcher(headers_df.sparkSession, values))
            for name, values in selection.items()
        ]
        candidate_dfs = [
            get_distinct_prep_keys(fact_filter.candidates(replica, matcher))
            for fact_filter, matcher in active_filters
        ]
        prep_keys_df = reduce(
            DataFrame.intersect,
            candidate_dfs or [get_distinct_prep_keys(headers_df.limit(0))],
        )
        fact_df = self.rows_of(replica, stage(prep_keys_df), stage)
        for fact_filter, matcher in active_filters:
            fact_df = matcher(fact_df, col(fact_filter.column))
        return fact_df


def _build_matcher(spark: SparkSession, values: FilterValues) -> ValueMatcher:
    if not isinstance(values, DataFrame):
        values = Layout((Field("value"),)).rows(
            spark, [(value,) for value in values if value is not None]
        )
    values_df = values.toDF("_chosen")
    return lambda df, expr: semi_join(
        df.withColumn("_chosen", expr), values_df, ["_chosen"]
    ).drop("_chosen")


def _candidates_by_prep_number(replica: Replica, accepted: ValueMatcher) -> DataFrame:
    return accepted(
        replica["prep_headers"], format_document_number("prep_year", "prep_no")
    )


def _candidates_by_shipment_column(
    col_name: str,
) -> Callable[[Replica, ValueMatcher], DataFrame]:
    """Build a candidate lookup that matches ``col_name`` in both prep headers and child shipments.

    The fact takes this column from the order's shipment, where it equals the header's value, and falls back to
    the prep's own shipment.
    """

    def find_candidates(replica: Replica, accepted: ValueMatcher) -> DataFrame:
        source_dfs = (
            df.select(*PREP_KEY, col_name)
            for df in (
                replica["prep_headers"],
                filter_child_shipments(replica["shipments"]),
            )
        )
        return accepted(union_by_name(source_dfs), col(col_name))

    return find_candidates


def _candidates_by_order(replica: Replica, accepted: ValueMatcher) -> DataFrame:
    return accepted(replica["prep_headers"], col("order_ref"))


def _candidates_by_brand(replica: Replica, accepted: ValueMatcher) -> DataFrame:
    return with_item_columns(
        replica["prep_lines"],
        accepted(replica["item_master"], invoice_brand()),
        how="left_semi",
    )


def _candidates_by_service(replica: Replica, accepted: ValueMatcher) -> DataFrame:
    slots_df = accepted(unpivot_service_slots(replica["order_lines"]), col("vas_code"))
    return semi_join(replica["prep_headers"], slots_df, ["order_ref"])


OUTBOUND_SELECTION_SPEC = SelectionSpec(
    {
        "brands": FactFilter("brand", _candidates_by_shipment_column("principal")),
        "orders": FactFilter("erp_order", _candidates_by_shipment_column("order_ref")),
        "preps": FactFilter("preparation_number", _candidates_by_prep_number),
    },
    outbound_rows_of,
)

BILLING_SELECTION_SPEC = SelectionSpec(
    {
        "brands": FactFilter("brand", _candidates_by_brand),
        "orders": FactFilter("order_ref", _candidates_by_order),
        "preps": FactFilter("preparation_child", _candidates_by_prep_number),
        "services": FactFilter("vas_code", _candidates_by_service),
    },
    billing_rows_of,
)
