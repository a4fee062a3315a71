"""Analyses on top of the staged, allocated and mart relations.

They answer the model's business questions (what drives emissions, which
regions are greener, what the growth target is) and expose the places where
the allocation loses or multiplies data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import (
    clean_region,
    exact_sum,
    in_values,
    micro_sum,
    micros,
    micros_to_double,
    round_decimal,
    round_half_away,
    round_micros,
)
from carbonledger.functions.numeric import BILL_SCALE
from carbonledger.operators.allocation import allocation_pairs
from carbonledger.operators.marts import CO2
from carbonledger.operators.ranking import top_k_per_group
from carbonledger.operators.skew import deal_groups
from carbonledger.operators.staging import BILL_KEYS, complete_usage

# --- business questions -------------------------------------------------------


def co2_by_usage_category(allocated: DataFrame, total_micros: Column | None = None) -> DataFrame:
    """Each usage category's allocated CO2 and share of the grand total.

    ``total_micros`` sums the CO2 of other rows than the allocation's, such as its stored summary.

    The grand total is the exact sum of the per-category exact sums, taken
    with a window over the grouped result -- one row per category, a domain
    of a handful of values -- so the allocation is read once.
    """
    total = micro_sum(CO2) if total_micros is None else total_micros
    grouped = allocated.groupBy("usage_category").agg(total.alias("_sum"))
    grand = micros_to_double(F.sum("_sum").over(Window.partitionBy()))
    return grouped.select(
        "usage_category",
        round_micros(F.col("_sum"), 4).alias("total_co2_kg"),
        round_half_away(micros_to_double(F.col("_sum")) / grand * F.lit(100), 4).alias("pct_of_total_co2"),
    )


def region_intensity_gap(region_mart: DataFrame) -> DataFrame:
    """Greenest and least green region and the ratio of their intensities.

    One row even for an empty mart; NULL intensities are ignored and the
    ratio is NULL when the smallest intensity is 0.
    """
    x = F.col("co2_per_project_kg")
    agg = region_mart.where(x.isNotNull()).agg(
        F.min_by("region", x).alias("greenest_region"),
        F.min(x).alias("greenest_kg_per_project"),
        F.max_by("region", x).alias("least_green_region"),
        F.max(x).alias("least_green_kg_per_project"),
    )
    lo, hi = F.col("greenest_kg_per_project"), F.col("least_green_kg_per_project")
    return agg.select(
        "greenest_region",
        "greenest_kg_per_project",
        "least_green_region",
        "least_green_kg_per_project",
        F.when(lo == F.lit(0.0), F.lit(None).cast("double")).otherwise(hi / lo).alias("intensity_ratio"),
    )


def business_questions_summary(categories: DataFrame, gap: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row answering the three business questions.

    Each input contributes at most one row, taken as a single struct-valued
    scalar subquery, so no join is needed to put the answers side by side.
    """
    compute = categories.where(F.col("usage_category") == F.lit("Compute")).select("pct_of_total_co2").scalar()
    g = gap.select(F.struct("*")).scalar()
    f = forecast.select(F.struct("*")).scalar()
    return gap.sparkSession.range(1).select(
        compute.alias("compute_share_pct"),
        g["greenest_region"].alias("greenest_region"),
        g["greenest_kg_per_project"].alias("greenest_kg_per_project"),
        g["least_green_region"].alias("least_green_region"),
        g["least_green_kg_per_project"].alias("least_green_kg_per_project"),
        g["intensity_ratio"].alias("intensity_ratio"),
        f["current_projects"].alias("current_projects"),
        f["current_total_co2_kg"].alias("baseline_co2_kg"),
        f["projected_co2_kg"].alias("linear_target_kg"),
        f["optimistic_co2_target_kg"].alias("optimistic_target_kg"),
        f["co2_savings_green_routing_kg"].alias("savings_kg"),
    )


def green_routing_forecast(
    region_mart: DataFrame,
    forecast: DataFrame,
    max_region_growth: float = 1.0,
    growth: float = DEFAULT.growth,
) -> DataFrame:
    """Place the forecast's new projects in the greenest regions first.

    Regions are filled in greenness order (lowest CO2 per project first);
    each can take at most ``max_region_growth`` times its current project
    count. Every placed project adds its region's intensity instead of the
    constant efficiency factor of the plain forecast. Projects that find no
    room are priced at the current average. As in the linear target, ``growth``
    times the current projects are placed, which need not be a whole number.
    One row per region with its placement, plus the scenario totals on every
    row; without any region, one row with the totals alone.
    """
    mart = region_mart.where(F.col("co2_per_project_kg").isNotNull())
    order = Window.orderBy(F.col("co2_per_project_kg").asc(), F.col("region").asc(), F.col("provider").asc())
    f = forecast.select(F.struct("*")).scalar()
    new_total = F.coalesce(f["current_projects"] * F.lit(float(growth)), F.lit(0.0))
    capacity = F.floor(F.col("project_count") * F.lit(float(max_region_growth))).cast("double")
    # Region order is fixed by the (bounded) region mart, so plain windows suffice.
    cum_before = F.coalesce(F.sum(capacity).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = F.greatest(F.lit(0.0), F.least(capacity, new_total - cum_before))
    rows = mart.select(
        "region",
        "provider",
        "geographic_zone",
        "timezone",
        "co2_per_project_kg",
        "greenness_rank",
        capacity.alias("capacity_new_projects"),
        placed.alias("new_projects_placed"),
    ).withColumn("added_co2_kg", round_half_away(F.col("new_projects_placed") * F.col("co2_per_project_kg"), 4))
    # The region mart is bounded by the regions there are, and its list is one row even if it is empty.
    rows = rows.agg(F.collect_list(F.struct("*")).alias("_rows")).select(F.inline_outer("_rows"))
    everything = Window.partitionBy()
    unplaced = F.greatest(F.lit(0.0), new_total - F.coalesce(F.sum("new_projects_placed").over(everything), F.lit(0.0)))
    added = F.coalesce(F.sum("added_co2_kg").over(everything), F.lit(0.0))
    routed = round_half_away(
        f["current_total_co2_kg"] + added + unplaced * F.coalesce(f["avg_co2_per_project_kg"], F.lit(0.0)), 4
    )
    return rows.select(
        "*",
        new_total.alias("new_projects"),
        unplaced.alias("unplaced_new_projects"),
        f["current_total_co2_kg"].alias("baseline_co2_kg"),
        f["projected_co2_kg"].alias("linear_target_kg"),
        routed.alias("green_routed_target_kg"),
        round_half_away(f["projected_co2_kg"] - routed, 4).alias("savings_vs_linear_kg"),
    )


# --- where the allocation loses or multiplies data ----------------------------


def unallocated_usage_by_provider(staged_usage: DataFrame, staged_bills: DataFrame) -> DataFrame:
    """Usage rows with no bill of equal provider and SKU, per provider."""
    keys = staged_bills.select(F.col("provider").alias("_p"), F.col("sku_description").alias("_s"))
    unmatched = staged_usage.join(
        keys,
        (staged_usage["provider"] == keys["_p"]) & (staged_usage["sku_description"] == keys["_s"]),
        "left_anti",
    )
    return unmatched.groupBy("provider").agg(
        F.count(F.lit(1)).alias("unmatched_rows"),
        F.count_distinct("sku_description").alias("orphan_skus"),
        (F.sum("usage_pct_of_total") * F.lit(100)).alias("unmatched_pct"),
    )


def sku_allocation_reconciliation(staged_usage: DataFrame, staged_bills: DataFrame) -> DataFrame:
    """Billed CO2 per staged bill row next to what the allocation hands out.

    The allocation is aggregated per bill key first (one row per bill row)
    and joined back with NULL-safe keys, so unused bill rows show zeros.
    """
    per_bill = (
        allocation_pairs(staged_usage, staged_bills)
        .groupBy(*BILL_KEYS)
        .agg(
            F.count(F.lit(1)).alias("usage_rows"),
            micro_sum(CO2).alias("_alloc"),
            F.sum("usage_pct_of_total").alias("share_sum"),
        )
        .select(*[F.col(k).alias(f"_a_{k}") for k in BILL_KEYS], "usage_rows", "_alloc", "share_sum")
    )
    cond = [staged_bills[k].eqNullSafe(per_bill[f"_a_{k}"]) for k in BILL_KEYS]
    return staged_bills.join(per_bill, cond, "left").select(
        *[staged_bills[k] for k in BILL_KEYS],
        staged_bills["total_emissions_kgco2"].alias("billed_kg"),
        F.coalesce(F.col("usage_rows"), F.lit(0)).cast("long").alias("usage_rows"),
        F.coalesce(round_micros(F.col("_alloc"), 6), F.lit(0.0)).alias("allocated_kg"),
        F.coalesce(F.col("share_sum"), F.lit(0.0)).alias("share_sum"),
    )


def usage_category_fanout(staged_usage: DataFrame, staged_bills: DataFrame) -> DataFrame:
    """SKUs billed under several usage categories and the rows they add.

    Usage is counted per (provider, SKU) before the join, so a hot SKU is a
    single pre-aggregated row by the time it meets the bill.
    """
    multi = (
        staged_bills.where(F.col("provider").isNotNull() & F.col("sku_description").isNotNull())
        .groupBy("provider", "sku_description")
        .agg(F.count(F.lit(1)).alias("n_categories"))
        .where(F.col("n_categories") >= 2)
    )
    usage_counts = staged_usage.groupBy("provider", "sku_description").agg(F.count(F.lit(1)).alias("usage_rows"))
    joined = multi.join(usage_counts, ["provider", "sku_description"], "left")
    rows = F.coalesce(F.col("usage_rows"), F.lit(0)).cast("long")
    return joined.select(
        "provider",
        "sku_description",
        "n_categories",
        rows.alias("usage_rows"),
        (rows * (F.col("n_categories") - F.lit(1))).alias("extra_rows"),
    )


def multi_region_projects(staged_usage: DataFrame) -> DataFrame:
    """Projects whose staged usage spans two or more distinct regions.

    Distinct (project, region) pairs are formed first, so the region list of
    a project holds one entry per region however many rows it has.
    """
    pairs = staged_usage.where(F.col("region").isNotNull()).select("project_id", "region").distinct()
    return (
        pairs.groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("region_count"), F.array_sort(F.collect_list("region")).alias("regions"))
        .where(F.col("region_count") >= 2)
    )


def region_lookup_misses(raw_usage: DataFrame, lookup: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Cleaned usage regions with no lookup entry, with the usage they carry.

    A NULL region never matches and forms its own row.
    """
    usage = complete_usage(raw_usage).select(
        clean_region("region", params.region_suffix).alias("region"),
        F.col("product").alias("project_id"),
        (F.col("emissions_pct_of_total") / F.lit(100.0)).alias("usage_pct_of_total"),
    )
    ids = lookup.select(F.col("region_id").alias("_rid"))
    misses = usage.join(ids, usage["region"] == ids["_rid"], "left_anti")
    return misses.groupBy("region").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_distinct("project_id").alias("projects"),
        (F.sum("usage_pct_of_total") * F.lit(100)).alias("share_pct"),
    )


def clean_usage_regions(raw_usage: DataFrame, lookup: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """How each distinct raw region value is cleaned, flagged and matched."""
    raw = raw_usage.groupBy(F.col("region").alias("raw_region")).agg(F.count(F.lit(1)).alias("usage_lines"))
    ids = lookup.groupBy(F.col("region_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_n"))
    cleaned = raw.select(
        "raw_region",
        clean_region("raw_region", params.region_suffix).alias("region"),
        in_values("raw_region", params.admin_raw_regions).alias("is_admin_project"),
        "usage_lines",
    )
    return cleaned.join(ids, cleaned["region"] == ids["_rid"], "left").select(
        "raw_region",
        "region",
        "is_admin_project",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lookup_rows"),
        F.col("usage_lines").cast("long").alias("usage_lines"),
    )


def redelivered_usage_rows(raw_usage: DataFrame) -> DataFrame:
    """Usage lines delivered in two or more export files.

    Grouping treats NULLs as equal and compares text exactly. Nearly every line is a
    group of its own, so the lines are shuffled once, as they are.
    """
    line = ["provider", "product", "sku_description", "region", "emissions_pct_of_total"]
    return (
        deal_groups(raw_usage, line, raw_usage.count()).groupBy(
            "provider",
            "product",
            "sku_description",
            "region",
            F.col("emissions_pct_of_total").alias("pct"),
        )
        .agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("loaded_at").alias("firstloaded_at"),
            F.max("loaded_at").alias("lastloaded_at"),
        )
        .where(F.col("n_files") >= 2)
    )


# --- per-project and per-bill views -------------------------------------------


def top_projects_per_region(project_mart: DataFrame, k: int = 10, salts: int = 32) -> DataFrame:
    """The project rows ranked within the top ``k`` of their region by CO2.

    Ties at the cut keep every tied row. Salting spreads a region that holds
    a large share of all projects over many tasks.
    """
    top = top_k_per_group(
        project_mart,
        ["region"],
        "total_co2_kg",
        k,
        salt_cols=["project_id", "is_admin_project", "provider"],
        out="region_rank",
        salts=salts,
    )
    return top.select("region", "project_id", "is_admin_project", "provider", "total_co2_kg", "region_rank")


def project_uncategorized_exposure(allocated: DataFrame) -> DataFrame:
    """Per project: total CO2 and the parts from uncategorized or unflagged SKUs."""
    flag = F.col("is_uncategorized")
    zero = F.lit(0)
    return (
        allocated.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            round_micros(micro_sum(CO2), 4).alias("total_co2_kg"),
            round_micros(F.sum(F.when(flag, micros(CO2)).otherwise(zero)), 4).alias("uncategorized_co2_kg"),
            round_micros(F.sum(F.when(flag.isNull(), micros(CO2)).otherwise(zero)), 4).alias(
                "unknown_flag_co2_kg"
            ),
        )
    )


def billed_emissions_by_category(staged_bills: DataFrame) -> DataFrame:
    """Billed CO2 per provider and usage category, before any allocation."""
    return staged_bills.groupBy("provider", "usage_category").agg(
        round_decimal(exact_sum("total_emissions_kgco2", BILL_SCALE), 4).alias("billed_kg"),
        F.count_distinct("sku_description").alias("skus"),
        F.sum("product_category_variants").cast("long").alias("variant_lines"),
    )


def project_emission_quantiles(
    project_mart: DataFrame,
    quantiles: tuple[float, ...] = (0.10, 0.25, 0.50, 0.75, 0.90, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of project totals (rank error at most n / accuracy).

    Uses Spark's mergeable quantile summaries: one pass, fixed memory per
    task, no sort of the whole column. No rows for an empty input.
    """
    est = project_mart.agg(F.percentile_approx("total_co2_kg", list(quantiles), accuracy).alias("_q"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        est.where(F.col("_q").isNotNull())
        .select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("total_co2_kg"))).alias("_z"))
        .select(F.col("_z.quantile").alias("quantile"), F.col("_z.total_co2_kg").alias("total_co2_kg"))
    )


# --- data problems that shift emissions between labels ------------------------


def region_spelling_variants(raw_usage: DataFrame, lookup: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Cleaned usage regions that miss the lookup only through their spelling.

    A region counts when it equals no ``region_id`` exactly, but its
    normalised form -- lower case, the suffix removed in any case, outer
    blanks trimmed -- equals the normalised form of a lookup id. These rows
    are labelled ``Unknown`` although their region is known. One row per
    cleaned region with the usage it carries; staging rules apply (lines
    without project or share are left out).
    """

    def norm(c):
        return F.trim(F.replace(F.lower(c), F.lit(params.region_suffix.lower()), F.lit("")))

    usage = complete_usage(raw_usage).select(
        clean_region("region", params.region_suffix).alias("region"),
        norm(F.col("region")).alias("normalized_region"),
        F.col("product").alias("project_id"),
        (F.col("emissions_pct_of_total") / F.lit(100.0)).alias("usage_pct_of_total"),
    )
    exact = lookup.select(F.col("region_id").alias("_rid"))
    normalized = lookup.groupBy(norm(F.col("region_id")).alias("_nid")).agg(F.count(F.lit(1)).alias("_n"))
    misses = usage.join(exact, usage["region"] == exact["_rid"], "left_anti")
    fixable = misses.join(normalized, misses["normalized_region"] == normalized["_nid"], "left_semi")
    return fixable.groupBy("region", "normalized_region").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_distinct("project_id").alias("projects"),
        (F.sum("usage_pct_of_total") * F.lit(100)).alias("share_pct"),
    )


def duplicate_usage_lines(raw_usage: DataFrame) -> DataFrame:
    """Usage lines that occur more than once inside the same export file.

    All seven columns are compared (NULLs equal). ``extra_pct`` is the
    percent the repeats add on top of one copy -- shares the bag semantics
    count again. Cross-file redeliveries are ``redelivered_usage_rows``.
    """
    return (
        raw_usage.groupBy(*raw_usage.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(
            "provider",
            "product",
            "sku_description",
            "region",
            F.col("emissions_pct_of_total").alias("pct"),
            "source_file",
            "loaded_at",
            "copies",
            (F.col("emissions_pct_of_total") * (F.col("copies") - F.lit(1))).alias("extra_pct"),
        )
    )


def regional_exclusions(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Allocated CO2 that the regional views leave out, by reason.

    The project mart counts every allocation row; the region mart and the
    zone view drop admin rows (``admin_project``), the internal region
    (``excluded_region``) and rows without a region (``null_region``), so
    their totals are smaller. The forecast drops only admin rows.
    """
    reason = (
        F.when(F.col("is_admin_project"), F.lit("admin_project"))
        .when(F.col("region").isNull(), F.lit("null_region"))
        .when(F.col("region") == F.lit(params.excluded_region), F.lit("excluded_region"))
    )
    return (
        allocated.select(reason.alias("reason"), "project_id", CO2)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("allocated_rows"),
            F.count_distinct("project_id").alias("projects"),
            round_micros(micro_sum(CO2), 6).alias("co2_kg"),
        )
    )
