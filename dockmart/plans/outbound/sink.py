"""Conform outbound rows to the reporting table, which has length-limited columns and stores dates as strings."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from dockmart.domain import PREP_NUMBER
from dockmart.functions.times import format_datetime
from dockmart.operators.quality import violations
from dockmart.plans.outbound.fact import OUTBOUND_LAYOUT, outbound_rows
from dockmart.sources.replica import Source
from dockmart.storage.layout import Field, Layout, columns
from dockmart.storage.table import publish_table

log = logging.getLogger(__name__)

REPORTING_LAYOUT = Layout(
    (
        Field("pk_fact_outbound", required=True),
        *columns(
            "string", "integration_date", "integration_time", "building", "waving_date"
        ),
        *columns(
            "string",
            "customer_code",
            "preparation_number",
            "delivery_date",
            "load_date",
        ),
        *columns("string", "truck_departure", "packed_date", "shipped_date"),
        *columns("string", "truck_gate_arrival", "truck_bay_arrival"),
        *columns("bigint", "quantity_ordered", "cartons"),
        *columns("string", "pickup_time", "flag_packaging", "creation_order_date"),
        Field("updated_date", "timestamp_ntz"),
    )
)

# Fact-to-reporting column name mappings. The time columns are stored as strings with minute precision.
_COLUMN_RENAMES = {
    "fact_key": "pk_fact_outbound",
    "customer": "customer_code",
    "packaging_flag": "flag_packaging",
    "updated_ts": "updated_date",
}
_TIME_COLUMN_RENAMES = {
    "packed_at": "packed_date",
    "shipped_at": "shipped_date",
    "gate_in": "truck_gate_arrival",
    "bay_in": "truck_bay_arrival",
}
_ALL_RENAMES = _COLUMN_RENAMES | _TIME_COLUMN_RENAMES


def _build_full_reporting_layout() -> Layout:
    fact_fields = {
        _ALL_RENAMES.get(field.name, field.name): field
        for field in OUTBOUND_LAYOUT.fields
    }
    reporting_fields = [
        replace(field, width=fact_fields.pop(field.name, field).width)
        for field in REPORTING_LAYOUT.fields
    ]
    extra_fields = [
        Field(name) if field.type in ("date", "timestamp_ntz") else field
        for name, field in fact_fields.items()
    ]
    return Layout((*reporting_fields, *extra_fields))


# The reporting columns followed by the remaining fact columns, using the fact table's width limits.
FULL_REPORTING_LAYOUT = _build_full_reporting_layout()


def to_reporting_format(df: DataFrame) -> DataFrame:
    """Apply the reporting column names and format all timestamps except ``updated_ts`` as strings."""
    timestamp_columns = [
        field.name for field in OUTBOUND_LAYOUT.fields if field.type == "timestamp_ntz"
    ]
    formatted_columns = {
        name: format_datetime(col(name))
        for name in timestamp_columns
        if name != "updated_ts"
    }
    return df.withColumns(
        formatted_columns | {"pickup_time": lit("00:00")}
    ).withColumnsRenamed(_ALL_RENAMES)


def prepare_report_load(df: DataFrame) -> DataFrame:
    """Conform outbound rows for loading into the reporting table. The load never writes ``comments``."""
    conformed = FULL_REPORTING_LAYOUT.conform(to_reporting_format(df).drop("comments"))
    return conformed.withColumn("updated_ts", col("updated_date"))


def outbound_sink_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outbound values that violate a width or required-key constraint, as a pre-load check."""
    return outbound_rows(spark, source).select(
        *PREP_NUMBER, inline(violations(OUTBOUND_LAYOUT))
    )


def outbound_sink_conform(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Conform outbound rows with a non-null key to the reporting layout and publish them to ``target``.

    Logs the columns that are dropped and the target columns that are left null.
    """
    report_rows = to_reporting_format(
        outbound_rows(spark, source).filter(col("fact_key").isNotNull())
    )
    schema_diff = REPORTING_LAYOUT.gaps(report_rows)
    log.warning(
        "the reporting table has no column for: %s", ", ".join(schema_diff.dropped)
    )
    log.warning(
        "the reporting table gets no values for: %s", ", ".join(schema_diff.unfilled)
    )
    return publish_table(
        REPORTING_LAYOUT.conform(report_rows),
        REPORTING_LAYOUT,
        target,
        "outbound-reporting",
    )
