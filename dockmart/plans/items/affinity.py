"""Market basket analysis: items that are repeatedly ordered together and so are worth storing side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence, struct

from dockmart.domain import PREP_NUMBER, SITE_KEY
from dockmart.functions.choices import null_as_false
from dockmart.operators.joins import lookup_join
from dockmart.operators.quality import count_rows_per_key
from dockmart.sources.replica import Replica, Source
from dockmart.storage.workspace import materialize

_SKU_KEY = [*SITE_KEY, "sku"]

# Large baskets are salted into slices of about this many SKUs to spread the self-join across tasks.
SLICE_SKUS = 1000


def sku_order_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SKU pairs that co-occur in at least two baskets per site, with their confidence and lift.

    A basket is the set of SKUs ordered in one prep. If a pair shares two baskets, at least one is not the largest
    basket of either SKU. Candidate pairs therefore exclude each SKU's largest basket, and those two baskets are
    checked afterwards. Counts are exact, and a prep that orders the whole catalogue generates no candidate pairs.
    """
    lines = Replica.of(spark, source)["prep_lines"].filter(
        col("sku").isNotNull() & (col("ordered_qty") > 0)
    )
    basket_items = materialize(
        lines.select(*_SKU_KEY, struct(*PREP_NUMBER).alias("basket")).distinct(),
        "baskets",
    )
    basket_sizes = count_rows_per_key(basket_items, [*SITE_KEY, "basket"], "size")
    items_with_basket_size = lookup_join(
        basket_items, basket_sizes, [*SITE_KEY, "basket"], "inner"
    )
    largest_basket = F.max(struct("size", "basket"))["basket"].alias("largest")
    sku_stats = materialize(
        items_with_basket_size.groupBy(*_SKU_KEY).agg(
            count("*").alias("baskets"), largest_basket
        ),
        "basket-counts",
    )

    pairs = _count_sku_pairs(
        lookup_join(items_with_basket_size, sku_stats, _SKU_KEY, "inner").filter(
            col("basket") != col("largest")
        )
    )
    for side, other_side in ("ab", "ba"):
        pairs = lookup_join(
            pairs,
            sku_stats.toDF(
                *SITE_KEY, f"sku_{side}", f"baskets_{side}", f"largest_{side}"
            ),
            [*SITE_KEY, f"sku_{side}"],
        )
        membership = basket_items.toDF(
            *SITE_KEY, f"sku_{other_side}", f"largest_{side}"
        )
        pairs = lookup_join(
            pairs,
            membership.withColumn(f"in_largest_{side}", lit(True)),
            membership.columns,
        )
    largest_basket_flags = [
        col("in_largest_a"),
        col("in_largest_b") & (col("largest_a") != col("largest_b")),
    ]
    pair_counts = pairs.withColumn(
        "together",
        col("elsewhere")
        + sum(null_as_false(flag).cast("int") for flag in largest_basket_flags),
    )

    cooccurrences, baskets_a, baskets_b = (
        col(name) for name in ("together", "baskets_a", "baskets_b")
    )
    return lookup_join(
        pair_counts.filter(cooccurrences >= 2),
        count_rows_per_key(basket_sizes, SITE_KEY, "all_baskets"),
        SITE_KEY,
    ).select(
        *SITE_KEY,
        *("sku_a", "sku_b", cooccurrences, baskets_a, baskets_b),
        (cooccurrences / baskets_a).alias("confidence_a"),
        (cooccurrences / baskets_b).alias("confidence_b"),
        (
            cooccurrences.cast("double")
            * col("all_baskets")
            / (baskets_a.cast("double") * baskets_b)
        ).alias("lift"),
    )


def _count_sku_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the baskets shared by each SKU pair in ``basket_items`` as ``elsewhere``, using a salted self-join."""
    num_slices = ceil(col("size") / SLICE_SKUS).cast("int")
    left = basket_items.select(
        *SITE_KEY,
        "basket",
        col("sku").alias("sku_a"),
        pmod(F.hash("sku"), num_slices).alias("slice"),
    )
    all_slices = explode(sequence(lit(0), num_slices - 1)).alias("slice")
    right = basket_items.select(
        *SITE_KEY, "basket", col("sku").alias("sku_b"), all_slices
    )
    pairs = left.join(right, [*SITE_KEY, "basket", "slice"]).filter(
        col("sku_a") < col("sku_b")
    )
    return count_rows_per_key(pairs, [*SITE_KEY, "sku_a", "sku_b"], "elsewhere")
