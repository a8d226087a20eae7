"""Audits of source data quality issues that the fact tables would otherwise hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from dockmart.domain import ITEM_KEY, PREP_KEY, RECEIPT_KEY, RECEIVED, SITE_KEY
from dockmart.functions.choices import all_not_null
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import concat_columns
from dockmart.operators.joins import flag_matching_keys
from dockmart.operators.quality import fanout_profile, text_profile
from dockmart.operators.reshape import union_with_labels
from dockmart.plans.billing.families import mother_prep_key
from dockmart.plans.entities import (
    ERP_ORDER_KEY,
    filter_child_shipments,
    get_code_list,
    deduplicate_movements,
    filter_mother_shipments,
)
from dockmart.sources.replica import Replica, Source

SPLIT_TIMES = [
    ("stock_movements", "moved"),
    ("receipts", "planned"),
    ("receipts", "validated"),
    ("item_barcodes", "created"),
    ("item_master", "info"),
]

SHIPMENT_TEXT_COLUMNS = (
    "depot",
    "principal",
    "order_ref",
    "country",
    "erp_carrier",
    "channel",
    "route",
    "delivery_block",
    "external_id",
    "invoice_code",
    "request_id",
)


def join_fanout_check(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the fan-out each fact table lookup would cause if its join keys were not deduplicated first."""
    replica = Replica.of(spark, source)
    headers = replica["prep_headers"]
    shipments = replica["shipments"]
    carriers = get_code_list(replica["code_lists"], "CARRIER").withColumnRenamed(
        "code", "carrier"
    )
    receipt_movements = replica["stock_movements"].filter(col("move_type") == RECEIVED)
    interface_entries = replica["receipts"].select(*RECEIPT_KEY, inline("interface"))
    profiles = {
        "child_shipment": fanout_profile(
            headers, filter_child_shipments(shipments), PREP_KEY
        ),
        "mother_shipment": fanout_profile(
            headers, filter_mother_shipments(shipments), ERP_ORDER_KEY
        ),
        "carrier": fanout_profile(headers, carriers, ["carrier"]),
        "item_by_sku": fanout_profile(
            replica["stock_units"], replica["item_master"], ["sku"]
        ),
        "receipt_interface": fanout_profile(
            receipt_movements, interface_entries, [*RECEIPT_KEY, "support"]
        ),
    }
    return union_with_labels(profiles, "lookup")


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys that reference missing preps, items or receipts. Inner joins drop these orphan rows."""
    replica = Replica.of(spark, source)
    headers = replica["prep_headers"]
    lines = replica["prep_lines"]
    items = replica["item_master"]
    receipt_movements = replica["stock_movements"].filter(col("move_type") == RECEIVED)
    receipt_movements = deduplicate_movements(
        receipt_movements, *RECEIPT_KEY, "landed_ts"
    )
    orphan_counts = {
        "line_header": _count_orphans(lines, headers, PREP_KEY),
        "line_item": _count_orphans(lines, items, ITEM_KEY),
        "unit_item": _count_orphans(replica["stock_units"], items, ITEM_KEY),
        "movement_receipt": _count_orphans(
            receipt_movements, replica["receipts"], RECEIPT_KEY
        ),
        "header_mother": _count_orphans(
            headers.select(*mother_prep_key(), "landed_ts"), headers, PREP_KEY
        ),
    }
    return union_with_labels(orphan_counts, "link")


def split_time_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid, missing and invalid values for each timestamp stored as separate numeric columns."""
    replica = Replica.of(spark, source)

    def count_by_status(table: str, field: str) -> DataFrame:
        split_time = SplitTime(f"{field}_")
        return (
            replica[table]
            .select(
                split_time.status().alias("status"), split_time.time().alias("time")
            )
            .groupBy("status")
            .agg(
                count("*").alias("row_count"),
                F.min("time").alias("earliest"),
                F.max("time").alias("latest"),
            )
        )

    return union_with_labels(
        {
            f"{table}.{field}": count_by_status(table, field)
            for table, field in SPLIT_TIMES
        },
        "field",
    )


def source_column_profile(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "shipments",
    columns: Sequence[str] = SHIPMENT_TEXT_COLUMNS,
) -> DataFrame:
    """Profile nulls, blanks, lengths and numeric strings in a source table's text columns, to size fact columns."""
    return text_profile(Replica.of(spark, source)[table], columns)


def _count_orphans(
    df: DataFrame, referenced_df: DataFrame, key: list[str]
) -> DataFrame:
    """Count orphan rows per site and key, aggregating before the join so each missing key is looked up once."""
    id_cols = [name for name in key if name not in SITE_KEY]
    key_counts = (
        df.filter(all_not_null(key))
        .groupBy(*SITE_KEY, *id_cols)
        .agg(count("*").alias("orphan_rows"), F.min("landed_ts").alias("first_landed"))
    )
    orphans = flag_matching_keys(key_counts, referenced_df, key, "found").filter(
        ~col("found")
    )
    return orphans.select(
        *SITE_KEY,
        concat_columns(id_cols, "/").alias("missing_key"),
        "orphan_rows",
        "first_landed",
    )
