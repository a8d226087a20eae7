"""Carrier, truck and shipping request details for each prep's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from dockmart.defaults import MAIN_SITE, OWN_YARD
from dockmart.domain import BLANK, PREP_NUMBER, Site, Yard
from dockmart.functions.measures import null_as_zero
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import is_digits
from dockmart.operators.joins import lookup_join, salted_lookup_join
from dockmart.plans.entities import get_code_list
from dockmart.plans.yard.timeline import WALK_IN, yard_timeline
from dockmart.sources.replica import Replica, Source

LOAD_DATE = SplitTime("load_")
TRUCK_TIME_COLUMNS = ["gate_in", "bay_in", "gate_out"]

# Load codes are reused, so the load key combines the code and the date.
_LOAD_DATE_COLUMNS = ["load_cc", "load_yy", "load_mm", "load_dd"]
LOAD_KEY = ["load_code", *_LOAD_DATE_COLUMNS]


def with_transport(headers: DataFrame, replica: Replica, yard: Yard) -> DataFrame:
    """Add ``load_date``, ``carrier_name`` and the truck's ``plate`` and timestamps to ``headers``."""
    carriers = get_code_list(replica["code_lists"], "CARRIER").groupBy(
        col("code").alias("carrier")
    )
    trucks = yard_timeline(headers.sparkSession, replica, yard=yard).select(
        "appointment", "plate", *TRUCK_TIME_COLUMNS
    )
    preps = salted_lookup_join(
        headers, trucks, ["appointment"], PREP_NUMBER, col("appointment") == WALK_IN
    )
    preps_with_carrier = lookup_join(
        preps, carriers.agg(F.min("label").alias("carrier_name")), ["carrier"]
    )
    return preps_with_carrier.withColumn("load_date", LOAD_DATE.day())


def parse_shipping_requests(shipments: DataFrame) -> DataFrame:
    """Parse the load key from each shipment's request ID and return it with ``change_ts``.

    A request ID is either ``<code>CCYYMMDD`` or ``CCYYMMDD_<code>``, with a six-character load code.
    Null, free-text and truncated IDs do not identify a load.
    """
    request_id = col("request_id")
    is_date_first = request_id.substr(9, 1) == "_"
    requests = shipments.filter(request_id.isNotNull()).select(
        when(is_date_first, request_id.substr(10, 6))
        .otherwise(request_id.substr(1, 6))
        .alias("load_code"),
        when(is_date_first, request_id.substr(1, 8))
        .otherwise(request_id.substr(7, 8))
        .alias("digits"),
        "change_ts",
    )
    digits = col("digits")
    date_parts = [
        digits.substr(1 + 2 * i, 2).try_cast("int").alias(name)
        for i, name in enumerate(_LOAD_DATE_COLUMNS)
    ]
    return requests.filter(is_digits(digits) & (length(digits) == 8)).select(
        "load_code", *date_parts, "change_ts"
    )


def with_shipping_request(headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each load's request status, count and latest request time, aggregated across all its preps."""
    requests_by_load = requests.groupBy(*LOAD_KEY).agg(
        count("*").alias("requests"), F.max("change_ts").alias("last_request")
    )
    return salted_lookup_join(
        headers, requests_by_load, LOAD_KEY, PREP_NUMBER, col("load_code") == BLANK
    ).withColumns(
        {
            "shipping_request": when(col("requests") > 0, "DONE"),
            "requests": null_as_zero("requests"),
        }
    )


def load_transport(
    spark: SparkSession,
    source: Source,
    *,
    site: Site = MAIN_SITE,
    yard: Yard = OWN_YARD,
) -> DataFrame:
    """Return each prep's load and carrier, with the truck's gate and bay timestamps."""
    replica = Replica.of(spark, source)
    preps = with_transport(site.rows(replica["prep_headers"]), replica, yard)
    return preps.select(
        *PREP_NUMBER,
        "load_code",
        "load_date",
        "carrier",
        "carrier_name",
        *TRUCK_TIME_COLUMNS,
    )


def shipping_request_status(
    spark: SparkSession, source: Source, *, site: Site = MAIN_SITE
) -> DataFrame:
    """Return the shipping request status, request count and latest request time for each prep's load."""
    replica = Replica.of(spark, source)
    requests = parse_shipping_requests(site.rows(replica["shipments"]))
    preps = with_shipping_request(site.rows(replica["prep_headers"]), requests)
    return preps.select(*PREP_NUMBER, "shipping_request", "requests", "last_request")
