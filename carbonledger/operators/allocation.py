"""Allocation: give each usage row its share of the SKU's billed CO2."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.functions import round_half_away
from carbonledger.operators.skew import ROWS_PER_PART, join_frequent

ALLOCATION_COLUMNS = [
    "project_id",
    "region",
    "geographic_zone",
    "timezone",
    "is_admin_project",
    "provider",
    "sku_description",
    "usage_category",
    "is_uncategorized",
    "product_category_variants",
    "co2_allocated_kgco2",
]


def allocation_pairs(staged_usage: DataFrame, staged_bills: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Every (usage row, bill row) pair with equal provider and SKU.

    An inner equi-join: NULL keys never match and usage without a bill drops
    out. A SKU billed under two usage categories pairs each usage row twice.
    The bill side grows with the data, so it is broadcast only when it is expected to be
    under the threshold. Otherwise the few SKUs that hold much of the usage are split by their measured size.
    """
    bills = staged_bills.select(
        "provider",
        "sku_description",
        "usage_category",
        "is_uncategorized",
        "product_category_variants",
        F.col("total_emissions_kgco2").alias("_sku_total"),
    )
    spread_by = ["project_id", "region", "usage_pct_of_total"]
    pairs = join_frequent(staged_usage, bills, ["provider", "sku_description"], spread_by, rows_per_part)
    return pairs.withColumn(
        "co2_allocated_kgco2",
        round_half_away(F.col("_sku_total") * F.col("usage_pct_of_total"), 6),
    )


def allocate_co2(staged_usage: DataFrame, staged_bills: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Allocated CO2 per usage row and bill row.

    ``co2_allocated_kgco2`` is the SKU's total times the row's share of *total*
    emissions, rounded to 6 places. The shares add up to one over the whole
    usage table, not per SKU, so the allocated total is not the billed total;
    the model deliberately does not renormalise.
    """
    return allocation_pairs(staged_usage, staged_bills, rows_per_part).select(*ALLOCATION_COLUMNS)
