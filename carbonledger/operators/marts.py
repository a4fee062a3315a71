"""The three marts: project footprint, regional intensity, growth forecast.

All three read the allocation. Sums are exact (whole micro-kg in a long) and
rounded values feed later steps in a fixed order (rows at 6 places, project
totals at 4, region totals at 2, then shares and ranks), so results do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import micro_sum, micros, micros_to_double, round_half_away, round_micros
from carbonledger.operators.ranking import global_rank, share_of_total, share_within, small_rank
from carbonledger.operators.skew import ROWS_PER_GROUPING, deal_groups, frequent_keys
from carbonledger.sources.sinks import Scratch

CO2 = "co2_allocated_kgco2"

PROJECT_KEYS = ["project_id", "region", "is_admin_project", "provider"]
REGION_KEYS = ["region", "provider", "geographic_zone", "timezone"]


def _category_column(category: str) -> str:
    return "co2_" + category.lower().replace(" ", "_") + "_kg"


def category_sum(category: str, places: int, amount: Column | None = None) -> Column:
    """Exact sum of the CO2 of rows in one usage category; 0 when none. ``amount`` is in micro-kg."""
    amount = micros(CO2) if amount is None else amount
    return round_micros(_category_micros(category, amount), places).alias(_category_column(category))


def _category_micros(category: str, amount: Column) -> Column:
    return F.sum(F.when(F.col("usage_category") == F.lit(category), amount).otherwise(F.lit(0)))


def non_admin_regional(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Rows that count towards regional intensity: no admin rows, no NULL or
    excluded region."""
    return allocated.where(
        (~F.col("is_admin_project")) & (F.col("region") != F.lit(params.excluded_region))
    )


def project_totals(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """The grouped part of the project footprint, without share and rank."""
    return project_totals_from_state(allocation_state(allocated), params)


def project_footprint(
    allocated: DataFrame,
    params: Parameters = DEFAULT,
    distributed_rank: bool = True,
    rank_buckets: int | None = None,
) -> DataFrame:
    """Per (project, region, admin flag, provider): totals, split, share, rank.

    Admin rows are included. The share's denominator is the sum of the
    rounded totals of all output rows; the rank is SQL ``rank()`` by total,
    descending.
    """
    return footprint_from_totals(project_totals(allocated, params), distributed_rank, rank_buckets)


def footprint_from_totals(
    totals: DataFrame,
    distributed_rank: bool = True,
    rank_buckets: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Share and rank over already grouped project totals.

    ``distributed_rank`` ranks through range partitioning and takes the share's
    denominator from a scalar aggregate, so no step holds all rows in one
    task. Without it, one window computes both, which suits totals known to be few.
    """
    if distributed_rank:
        with_share = totals.withColumn("pct_of_total_co2", share_of_total(totals, "total_co2_kg", 4))
        ranked = global_rank(
            with_share, "total_co2_kg", out="co2_rank", descending=True, buckets=rank_buckets, scratch=scratch
        )
    else:
        ranked = totals.select(
            "*",
            share_within("total_co2_kg", 4).alias("pct_of_total_co2"),
            small_rank("total_co2_kg", descending=True).alias("co2_rank"),
        )
    return ranked.select(*totals.columns, "pct_of_total_co2", "co2_rank")


def greenness_label(rank: Column, params: Parameters = DEFAULT) -> Column:
    label = None
    for upper, name in params.greenness_bands:
        cond = rank <= F.lit(upper)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(params.greenness_rest))


def region_intensity(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Per (region, provider, zone, time zone): CO2 per project and greenness.

    Admin rows, NULL regions and the excluded internal region are left out.
    Intensity divides the *unrounded* exact sum by the distinct project
    count. The result has one row per region key -- bounded by the region
    domain, not by the data -- so its share and rank are plain windows.
    """
    split = [c for c in params.categories if c != "Other"]
    grouped = non_admin_regional(allocated, params).groupBy(*REGION_KEYS).agg(
        micro_sum(CO2).alias("_sum"),
        F.count_distinct("project_id").alias("project_count"),
        F.count_distinct("sku_description").alias("sku_count"),
        *[category_sum(c, 2) for c in split],
    )
    return _ranked_regions(grouped, split, params)


def _ranked_regions(grouped: DataFrame, split: list[str], params: Parameters) -> DataFrame:
    """The region mart from its grouped sums and counts."""
    stats = grouped.select(
        *REGION_KEYS,
        round_micros(F.col("_sum"), 2).alias("total_co2_kg"),
        "project_count",
        "sku_count",
        round_half_away(micros_to_double(F.col("_sum")) / F.col("project_count"), 4).alias("co2_per_project_kg"),
        *[_category_column(c) for c in split],
    )
    return stats.select(
        "*",
        share_within("total_co2_kg", 4).alias("pct_of_total_co2"),
        small_rank("co2_per_project_kg", descending=False).alias("greenness_rank"),
    ).withColumn("greenness", greenness_label(F.col("greenness_rank"), params))


def zone_intensity(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """CO2 per project by geographic zone; a project in two zones counts in both."""
    grouped = non_admin_regional(allocated, params).groupBy("geographic_zone").agg(
        micro_sum(CO2).alias("_sum"),
        F.count_distinct("project_id").alias("project_count"),
    )
    return grouped.select(
        "geographic_zone",
        round_micros(F.col("_sum"), 2).alias("total_co2_kg"),
        "project_count",
        round_half_away(micros_to_double(F.col("_sum")) / F.col("project_count"), 4).alias("co2_per_project_kg"),
    )


def approx_region_intensity(allocated: DataFrame, params: Parameters = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Region intensity with HyperLogLog++ project counts for dashboards.

    The groups and totals are exact; only the distinct-project count is an
    estimate (relative standard deviation ``rsd``), which needs a fixed-size
    sketch per group instead of a shuffle of every (group, project) pair.
    """
    grouped = non_admin_regional(allocated, params).groupBy(*REGION_KEYS).agg(
        round_micros(micro_sum(CO2), 2).alias("total_co2_kg"),
        F.approx_count_distinct("project_id", rsd).cast("double").alias("approx_project_count"),
    )
    return grouped.select(
        *REGION_KEYS,
        "total_co2_kg",
        "approx_project_count",
        F.try_divide(F.col("total_co2_kg"), F.col("approx_project_count")).alias("approx_co2_per_project_kg"),
    )


def forecast_baseline(allocated: DataFrame) -> DataFrame:
    """One row: distinct non-admin projects, rounded total and average.

    An ungrouped aggregate, so empty input still gives one row (0 projects,
    NULL emissions).
    """
    return _baseline(allocated, micro_sum(CO2))


def _baseline(rows: DataFrame, total_micros: Column) -> DataFrame:
    base = rows.where(~F.col("is_admin_project")).agg(
        F.count_distinct("project_id").alias("current_projects"), total_micros.alias("_sum")
    )
    return base.select(
        "current_projects",
        round_micros(F.col("_sum"), 4).alias("current_total_co2_kg"),
        round_half_away(F.try_divide(micros_to_double(F.col("_sum")), F.col("current_projects")), 4).alias(
            "avg_co2_per_project_kg"
        ),
    )


def forecast_columns(growth: Column | float, efficiency: Column | float) -> dict[str, Column]:
    """The growth formulas over baseline columns.

    The new-project count ``n * g`` enters unrounded, multiplied by the
    *rounded* average; the operand order is fixed because float products do
    not reassociate.
    """
    g = growth if isinstance(growth, Column) else F.lit(float(growth))
    e = efficiency if isinstance(efficiency, Column) else F.lit(float(efficiency))
    n = F.col("current_projects")
    total = F.col("current_total_co2_kg")
    avg = F.col("avg_co2_per_project_kg")
    increase = n * g * avg
    projected = round_half_away(total + increase, 4)
    optimistic = round_half_away(total + n * g * avg * e, 4)
    return {
        "projected_projects": round_half_away(n * (F.lit(1.0) + g), 0),
        "new_projects": round_half_away(n * g, 0),
        "projected_co2_kg": projected,
        "co2_increase_kg": round_half_away(increase, 4),
        "growth_pct": round_half_away(g * F.lit(100.0), 2),
        "optimistic_co2_target_kg": optimistic,
        "co2_savings_green_routing_kg": round_half_away(projected - optimistic, 1),
    }


def growth_forecast(allocated: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Exactly one row: baseline, linear growth target and optimistic target."""
    return _forecast(forecast_baseline(allocated), params)


def _forecast(baseline: DataFrame, params: Parameters) -> DataFrame:
    cols = forecast_columns(params.growth, params.efficiency)
    return baseline.select(
        "current_projects",
        "current_total_co2_kg",
        "avg_co2_per_project_kg",
        cols["projected_projects"].alias("projected_projects_20pct_growth"),
        cols["new_projects"].alias("new_projects"),
        cols["projected_co2_kg"].alias("projected_co2_kg"),
        cols["co2_increase_kg"].alias("co2_increase_kg"),
        cols["growth_pct"].alias("growth_pct"),
        cols["optimistic_co2_target_kg"].alias("optimistic_co2_target_kg"),
        cols["co2_savings_green_routing_kg"].alias("co2_savings_green_routing_kg"),
    )


def forecast_scenarios(
    allocated: DataFrame,
    growths: tuple[float, ...] = (0.10, 0.20, 0.30),
    efficiencies: tuple[float, ...] = (0.50, 0.70, 0.90),
) -> DataFrame:
    """The forecast for every (growth, efficiency) pair of a grid.

    The baseline is one row; the grid is attached by exploding a literal
    array of scenarios on that row, so no join is needed.
    """
    grid = F.array(
        *[
            F.struct(F.lit(float(g)).alias("growth"), F.lit(float(e)).alias("efficiency"))
            for g in growths
            for e in efficiencies
        ]
    )
    scen = forecast_baseline(allocated).select("*", F.explode(grid).alias("_s")).select(
        F.col("_s.growth").alias("growth"), F.col("_s.efficiency").alias("efficiency"), "*"
    )
    cols = forecast_columns(F.col("growth"), F.col("efficiency"))
    return scen.select(
        "growth",
        "efficiency",
        "current_projects",
        "current_total_co2_kg",
        "avg_co2_per_project_kg",
        cols["new_projects"].alias("new_projects"),
        cols["projected_co2_kg"].alias("projected_co2_kg"),
        cols["optimistic_co2_target_kg"].alias("optimistic_co2_target_kg"),
        cols["co2_savings_green_routing_kg"].alias("co2_savings_green_routing_kg"),
    )


# --- marts from an additive allocation state ----------------------------------
#
# A build stores the allocation state once and derives all three marts from
# it. One-off region marts and forecasts use the direct functions above.

# Grain of the allocation state: fine enough to derive every mart exactly.
STATE_KEYS = [
    "project_id",
    "region",
    "is_admin_project",
    "provider",
    "geographic_zone",
    "timezone",
    "sku",
    "usage_category",
]


def sku_number(staged_bills: DataFrame) -> Column:
    """A number for ``sku_description`` that differs between all SKUs of the bill.

    It takes the place of the long texts where SKUs are only counted. The same SKUs get the same
    numbers in every run. Should two SKUs share a hash, the next one is taken.
    """
    attempt = 0
    while True:
        number = F.xxhash64(F.lit(attempt), F.col("sku_description"))
        skus = staged_bills.select("sku_description").where("sku_description IS NOT NULL").distinct()
        repeated = skus.groupBy(number.alias("number")).count().where("count > 1")
        if repeated.isEmpty():
            return F.when(F.col("sku_description").isNotNull(), number)
        attempt += 1


def allocation_state(allocated: DataFrame, sku: Column | None = None) -> DataFrame:
    """What the marts need of the allocation, exact and additive.

    The amount in micro-kg, the uncategorized flag, and how many rows there are, with and without
    an amount. ``sku`` tells SKUs apart: their description, or its :func:`sku_number`. States of
    disjoint rows are added by a union, so new usage can be folded in without re-reading
    old usage. Few allocation rows share a key, so they are grouped only when
    states are merged (:func:`merge_states`).
    """
    return allocated.withColumn("sku", F.col("sku_description") if sku is None else sku).select(
        *STATE_KEYS,
        micros(CO2).alias("co2_micros"),
        "is_uncategorized",
        F.lit(1).cast("long").alias("allocated_rows"),
        F.col(CO2).isNull().cast("long").alias("rows_without_co2"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Collapse a union of states into one row per state key."""
    return states.groupBy(*STATE_KEYS).agg(
        F.sum("co2_micros").alias("co2_micros"),
        F.bool_or("is_uncategorized").alias("is_uncategorized"),
        F.sum("allocated_rows").alias("allocated_rows"),
        F.sum("rows_without_co2").alias("rows_without_co2"),
    )


def project_totals_from_state(state: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """:func:`project_totals`, computed from an allocation state.

    The rows of a project meet in one task. Projects with too many rows for that are
    split by SKU, so that sums and SKU counts of the parts add up.
    """
    frequent = frequent_keys(state, ["project_id"], ROWS_PER_GROUPING)
    part = F.pmod(F.xxhash64("sku"), F.coalesce("_parts", F.lit(1)))
    split = state.join(F.broadcast(frequent), "project_id", "left").withColumn("_part", part)
    keys = [*PROJECT_KEYS, "_part"]
    parts = deal_groups(split.drop("_parts"), keys, state.count()).groupBy(*keys).agg(
        F.sum("co2_micros").alias("_sum"),
        *[_category_micros(c, F.col("co2_micros")).alias(_category_column(c)) for c in params.categories],
        F.count_distinct("sku").alias("sku_count"),
        F.bool_or("is_uncategorized").alias("has_uncategorized_skus"),
    )
    return parts.groupBy(*PROJECT_KEYS).agg(
        round_micros(F.sum("_sum"), 4).alias("total_co2_kg"),
        *[round_micros(F.sum(name), 4).alias(name) for name in map(_category_column, params.categories)],
        F.sum("sku_count").alias("sku_count"),
        F.bool_or("has_uncategorized_skus").alias("has_uncategorized_skus"),
    )


def region_intensity_from_state(state: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """:func:`region_intensity`, computed from an allocation state."""
    split = [c for c in params.categories if c != "Other"]
    grouped = non_admin_regional(state, params).groupBy(*REGION_KEYS).agg(
        F.sum("co2_micros").alias("_sum"),
        F.count_distinct("project_id").alias("project_count"),
        F.count_distinct("sku").alias("sku_count"),
        *[category_sum(c, 2, F.col("co2_micros")) for c in split],
    )
    return _ranked_regions(grouped, split, params)


def growth_forecast_from_state(state: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """:func:`growth_forecast`, computed from an allocation state."""
    return _forecast(_baseline(state, F.sum("co2_micros")), params)
