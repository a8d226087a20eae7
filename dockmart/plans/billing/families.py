"""Split prep hierarchies. After a split, order lines stay on the mother prep and picks are recorded on its children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dockmart.domain import BLANK, PREP_KEY, PREP_GROUPING, SITE_KEY
from dockmart.functions.choices import classify, all_not_null
from dockmart.functions.measures import null_as_zero
from dockmart.functions.text import format_document_number
from dockmart.operators.graph import trace_roots
from dockmart.operators.joins import lookup_join, semi_join
from dockmart.operators.quality import count_rows_per_key
from dockmart.sources.replica import Replica, Source

BILLING_PREP_KEY = [*SITE_KEY, "billing_year", "billing_no"]


def has_mother_prep() -> Column:
    """Return whether a header references a mother prep that it was split from."""
    return all_not_null(["mother_year", "mother_no"])


def mother_prep_key() -> list[Column | str]:
    """Return the mother prep's key columns, aliased to the prep key column names."""
    return [
        *SITE_KEY,
        col("mother_year").alias("prep_year"),
        col("mother_no").alias("prep_no"),
    ]


def rename_to_billing_prep_key(order_lines: DataFrame) -> DataFrame:
    """Rename the prep key columns of raw or aggregated order lines to match the billing prep key."""
    return order_lines.withColumnsRenamed(
        {"prep_year": "billing_year", "prep_no": "billing_no"}
    )


def get_child_headers(headers: DataFrame, all_headers: DataFrame) -> DataFrame:
    """Filter ``all_headers`` to the children of ``headers``, the only rows :func:`with_billing_prep` needs."""
    mother_keys = headers.select(
        *SITE_KEY,
        col("prep_year").alias("mother_year"),
        col("prep_no").alias("mother_no"),
    )
    return semi_join(all_headers, mother_keys, mother_keys.columns)


def with_billing_prep(headers: DataFrame, all_headers: DataFrame) -> DataFrame:
    """Add each header's billing prep and its number of ``children`` in ``all_headers``.

    The billing prep is the direct mother, or else the prep itself if it has children. It is null for unsplit preps.
    """
    child_counts = count_rows_per_key(
        all_headers.filter(has_mother_prep()).select(*mother_prep_key()),
        PREP_GROUPING,
        "children",
    )

    def resolve_billing_column(mother_column: str, prep_column: str) -> Column:
        return when(has_mother_prep(), col(mother_column)).when(
            col("children") > 0, col(prep_column)
        )

    return headers.join(child_counts, PREP_KEY, "left").withColumns(
        {
            "children": null_as_zero("children"),
            "billing_year": resolve_billing_column("mother_year", "prep_year"),
            "billing_no": resolve_billing_column("mother_no", "prep_no"),
        }
    )


def formatted_prep_numbers() -> dict[str, Column]:
    """Return the document numbers of a prep and its billing prep, formatted for invoices."""
    return {
        "preparation_child": format_document_number("prep_year", "prep_no"),
        "preparation_mother": coalesce(
            format_document_number("billing_year", "billing_no"), lit(BLANK)
        ),
    }


def prep_billing_mother(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each prep as child, mother or unsplit, and resolve the prep whose order lines it is billed against."""
    headers = Replica.of(spark, source)["prep_headers"]
    prep_type = classify(
        {"CHILD": has_mother_prep(), "MOTHER": col("children") > 0}, otherwise="UNSPLIT"
    )
    return (
        with_billing_prep(headers, headers)
        .select(
            *PREP_KEY,
            prep_type.alias("prep_type"),
            "children",
            "billing_year",
            "billing_no",
        )
        .withColumns(formatted_prep_numbers())
    )


def split_family_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each prep's root prep across any number of splits, flagging cycles and missing mother preps."""
    prep_key = struct(*PREP_KEY)
    mother_key = struct(*mother_prep_key())
    edges = Replica.of(spark, source)["prep_headers"].select(
        prep_key.alias("node"),
        when(has_mother_prep() & (mother_key != prep_key), mother_key).alias("parent"),
    )
    node_roots = trace_roots(edges)
    family_sizes = count_rows_per_key(
        node_roots.filter(col("root").isNotNull()), ["root"], "family_size"
    )
    return lookup_join(node_roots, family_sizes, ["root"]).select(
        "node.*",
        "status",
        col("root.prep_year").alias("root_year"),
        col("root.prep_no").alias("root_no"),
        col("depth").cast("int"),
        "family_size",
    )
