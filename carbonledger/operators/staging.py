"""Staging: turn the raw bill and usage exports into clean relations.

Relations are bags throughout: repeated export lines are kept and each is
counted, exactly as the exports deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import clean_region, default_label, exact_sum, in_values, to_double
from carbonledger.functions.numeric import BILL_SCALE

BILL_KEYS = ["provider", "sku_description", "usage_category"]

STAGED_BILL_COLUMNS = [
    "provider",
    "sku_description",
    "usage_category",
    "total_emissions_kgco2",
    "is_uncategorized",
    "product_category_variants",
]

STAGED_USAGE_COLUMNS = [
    "provider",
    "sku_description",
    "project_id",
    "region",
    "geographic_zone",
    "timezone",
    "usage_pct_of_total",
    "is_admin_project",
]


def stage_sku_bills(raw_bills: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """One CO2 total per (provider, SKU, usage category).

    Lines without an amount are dropped first; zero and negative amounts
    (credits) stay. Product-category variants of a SKU merge into one row:
    the amounts add up exactly, ``is_uncategorized`` says whether any variant
    is uncategorized (NULL when no variant has a category) and
    ``product_category_variants`` counts the lines, repeats included.
    The grouping is a partial (map-side) aggregation, so hot SKUs are
    combined before the shuffle.
    """
    flag = F.col("product_category") == F.lit(params.uncategorized_label)
    return (
        raw_bills.where(F.col("total_emissions_kgco2").isNotNull())
        .groupBy(*BILL_KEYS)
        .agg(
            to_double(exact_sum("total_emissions_kgco2", BILL_SCALE)).alias("total_emissions_kgco2"),
            F.bool_or(flag).alias("is_uncategorized"),
            F.count(F.lit(1)).alias("product_category_variants"),
        )
        .select(*STAGED_BILL_COLUMNS)
    )


def complete_usage(raw_usage: DataFrame) -> DataFrame:
    """Usage lines that carry both a project and a share."""
    return raw_usage.where(F.col("product").isNotNull() & F.col("emissions_pct_of_total").isNotNull())


def stage_project_usage(
    raw_usage: DataFrame,
    lookup: DataFrame,
    params: Parameters = DEFAULT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Clean usage lines and enrich them with the region's zone and time zone.

    The region loses every occurrence of the domain suffix and is left-joined
    to the lookup on the cleaned id: a line matching two lookup rows yields
    two rows, an unmatched line one row labelled ``Unknown``. The provider
    comes from usage, never from the lookup. The admin flag tests the *raw*
    region. The lookup is a small static table; the planner broadcasts it
    after checking its size, and the large side is never shuffled here.
    ``carry`` names raw columns passed through unchanged after the staged ones.
    """
    regions = lookup.select(
        F.col("region_id").alias("_region_id"),
        F.col("geographic_zone").alias("_zone"),
        F.col("timezone").alias("_tz"),
    )
    usage = complete_usage(raw_usage).select(
        "provider",
        "sku_description",
        F.col("product").alias("project_id"),
        clean_region("region", params.region_suffix).alias("region"),
        F.col("emissions_pct_of_total"),
        in_values("region", params.admin_raw_regions).alias("is_admin_project"),
        *carry,
    )
    return usage.join(regions, usage["region"] == regions["_region_id"], "left").select(
        "provider",
        "sku_description",
        "project_id",
        "region",
        default_label("_zone", params.unknown_label).alias("geographic_zone"),
        default_label("_tz", params.unknown_label).alias("timezone"),
        (F.col("emissions_pct_of_total") / F.lit(100.0)).alias("usage_pct_of_total"),
        "is_admin_project",
        *carry,
    )


def quarantine_incomplete_usage(raw_usage: DataFrame) -> DataFrame:
    """Raw usage lines that staging drops, with the reason."""
    no_product = F.col("product").isNull()
    no_share = F.col("emissions_pct_of_total").isNull()
    reason = (
        F.when(no_product & no_share, F.lit("missing_both"))
        .when(no_product, F.lit("missing_product"))
        .otherwise(F.lit("missing_share"))
    )
    return raw_usage.where(no_product | no_share).select(*raw_usage.columns, reason.alias("reason"))


def quarantine_null_emission_bills(raw_bills: DataFrame) -> DataFrame:
    """Bill lines without an amount, flagged when their whole group vanishes.

    ``sku_lost`` is true when no line of the same (provider, SKU, category)
    has an amount, so the group is missing from the staged bills. The groups
    that survive are aggregated first (one row per key) and joined back with
    NULL-safe keys, so a hot SKU never builds one large group in a task.
    """
    survivors = (
        raw_bills.where(F.col("total_emissions_kgco2").isNotNull())
        .groupBy(*[F.col(k).alias(f"_s_{k}") for k in BILL_KEYS])
        .agg(F.lit(True).alias("_kept"))
    )
    missing = raw_bills.where(F.col("total_emissions_kgco2").isNull())
    cond = [missing[k].eqNullSafe(survivors[f"_s_{k}"]) for k in BILL_KEYS]
    return missing.join(survivors, cond, "left").select(
        *[missing[c] for c in raw_bills.columns],
        F.col("_kept").isNull().alias("sku_lost"),
    )
