"""What each project answers for: billed CO2, changes since a report, gains from moving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import clean_region, micro_sum, micros, micros_to_double, round_micros
from carbonledger.operators.allocation import allocation_pairs
from carbonledger.operators.marts import CO2, non_admin_regional
from carbonledger.operators.skew import join_frequent
from carbonledger.operators.staging import complete_usage, stage_project_usage, stage_sku_bills

SKU = ["provider", "sku_description"]


def distribute_billed_co2(raw_usage: DataFrame, staged_bills: DataFrame) -> DataFrame:
    """Billed CO2 per provider and project, split so that it adds up to the bill.

    Unlike the allocation, which multiplies by shares of *all* emissions, this
    divides a SKU's bill among its own usage lines in proportion to their
    percentages. Only lines above 0 percent take part. What was billed for a SKU
    that nobody used is on a row without a project, one per provider.

    Usage is summed per project before it meets the bill.
    """
    used = (
        complete_usage(raw_usage)
        .where(F.col("emissions_pct_of_total") > 0)
        .groupBy(*SKU, F.col("product").alias("project_id"))
        .agg(F.sum("emissions_pct_of_total").alias("_pct"))
    )
    billed = staged_bills.groupBy(*SKU).agg(F.sum("total_emissions_kgco2").alias("_billed"))
    priced = billed.join(used.groupBy(*SKU).agg(F.sum("_pct").alias("_sku_pct")), SKU, "left")
    parts = join_frequent(used, priced, SKU, ["project_id"]).select(
        "provider", "project_id", (F.col("_billed") * (F.col("_pct") / F.col("_sku_pct"))).alias("_kg")
    )
    unused = priced.where(F.col("_sku_pct").isNull()).select(
        "provider", F.lit(None).cast("string").alias("project_id"), F.col("_billed").alias("_kg")
    )
    return parts.unionByName(unused).groupBy("provider", "project_id").agg(F.sum("_kg").alias("co2_kg"))


def restate_project_footprint(
    staged_usage: DataFrame, staged_bills: DataFrame, bills_then: DataFrame, reported_at: Column
) -> DataFrame:
    """Each project's CO2 as reported at a past time and now, and what changed it.

    ``staged_usage`` carries ``loaded_at``; ``bills_then`` is the bill staged from
    the lines loaded by ``reported_at``. Late bill lines are priced on the usage
    known then, late usage lines on today's bill, so the two changes add up.
    """
    known = F.col("loaded_at") <= reported_at
    none = F.lit(0).cast("long")
    then = allocation_pairs(staged_usage.where(known), bills_then).select(
        "project_id", micros(CO2).alias("then"), none.alias("rebilled"), none.alias("now")
    )
    now = allocation_pairs(staged_usage, staged_bills).select(
        "project_id", none.alias("then"), F.when(known, micros(CO2)).otherwise(none).alias("rebilled"), micros(CO2).alias("now")
    )
    sums = then.unionByName(now).groupBy("project_id").agg(*[F.sum(c).alias(c) for c in ("then", "rebilled", "now")])
    return sums.select(
        "project_id",
        round_micros(F.col("then")).alias("reported_co2_kg"),
        round_micros(F.col("rebilled") - F.col("then")).alias("bill_change_kg"),
        round_micros(F.col("now") - F.col("rebilled")).alias("usage_change_kg"),
        round_micros(F.col("now")).alias("current_co2_kg"),
    )


def region_zones(lookup: DataFrame) -> DataFrame:
    """The lookup with one row per region that has a zone: the first zone by code point."""
    return (
        lookup.where(F.col("geographic_zone").isNotNull())
        .groupBy("region_id")
        .agg(F.min("geographic_zone").alias("geographic_zone"), F.min("timezone").alias("timezone"))
    )


def plan_region_migrations(allocated: DataFrame, zones: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """For projects outside their zone's greenest region, what moving there would save.

    ``zones`` comes from :func:`region_zones`, and the usage behind ``allocated``
    was staged with it, so that no line counts twice. A region's intensity is its
    CO2 per project; a move scales a project's CO2 by the ratio of the two
    intensities. Regions without emissions are no targets.
    """
    of_region = zones.select(F.col("region_id").alias("region"), "geographic_zone")
    projects = (
        non_admin_regional(allocated.drop("geographic_zone"), params)
        .groupBy("region", "project_id")
        .agg(micro_sum(CO2).alias("_sum"))
        .join(of_region, "region")
    )
    regions = projects.groupBy("geographic_zone", "region").agg(
        (micros_to_double(F.sum("_sum")) / F.count("project_id")).alias("_intensity")
    )
    greenest = (
        regions.where(F.col("_intensity") > 0)
        .groupBy("geographic_zone")
        .agg(F.min(F.struct("_intensity", "region")).alias("_target"))
    )
    moves = regions.join(greenest, "geographic_zone").where(F.col("_intensity") > F.col("_target._intensity"))
    ratios = moves.select(
        "region",
        F.col("_target.region").alias("target_region"),
        (F.col("_intensity") / F.col("_target._intensity")).alias("intensity_ratio"),
    )
    current = micros_to_double(F.col("_sum"))
    after = current / F.col("intensity_ratio")
    return projects.where(F.col("_sum") > 0).join(ratios, "region").select(
        "project_id",
        "region",
        "geographic_zone",
        "target_region",
        current.alias("current_co2_kg"),
        "intensity_ratio",
        after.alias("co2_after_move_kg"),
        (current - after).alias("savings_kg"),
    )


def _same_spelling(value: Column) -> Column:
    return F.lower(F.trim(value))


def _region_key(region: Column, params: Parameters) -> Column:
    return clean_region(_same_spelling(region), params.region_suffix)


def repair_project_footprint(
    raw_usage: DataFrame, raw_bills: DataFrame, lookup: DataFrame, params: Parameters = DEFAULT
) -> DataFrame:
    """Each project's CO2 as reported, and as it is when every export line counts once.

    Case and blanks at the ends don't tell providers, projects and regions apart, and
    lines that differ in file and load time only are one line. So delivering a line again
    changes nothing. The lookup can't multiply lines either: a region's zone isn't needed here.
    """
    keys = {"project_id": _same_spelling(F.col("product")), "region": _region_key(F.col("region"), params)}
    lines = raw_usage.select(
        _same_spelling(F.col("provider")).alias("provider"), "sku_description",
        *[value.alias(name) for name, value in keys.items()], "emissions_pct_of_total",
    )
    once = lines.groupBy(*lines.columns).agg((F.count("*") - 1).alias("repeats")).where(
        "project_id IS NOT NULL AND emissions_pct_of_total IS NOT NULL"
    )
    bills = raw_bills.withColumn("provider", _same_spelling(F.col("provider")))
    bills = bills.drop("source_file", "loaded_at").distinct()
    shares = once.withColumn("usage_pct_of_total", F.col("emissions_pct_of_total") / F.lit(100.0))

    delivered = raw_usage.select("*", *[value.alias(f"row_{name}") for name, value in keys.items()])
    reported = allocation_pairs(
        stage_project_usage(delivered, lookup, params, carry=("row_project_id", "row_region")), stage_sku_bills(raw_bills, params)
    )
    none = F.lit(0).cast("long")
    parts = [
        reported.select(F.col("row_project_id").alias("project_id"), F.col("row_region").alias("region"),
                        micros(CO2).alias("reported"), none.alias("repaired"), none.alias("repeats"), F.lit(True).alias("allocated")),
        allocation_pairs(shares, stage_sku_bills(bills, params)).select(
            "project_id", "region", none.alias("reported"), micros(CO2).alias("repaired"), none.alias("repeats"), F.lit(True).alias("allocated")),
        once.where("repeats > 0").select(
            "project_id", "region", none.alias("reported"), none.alias("repaired"), "repeats", F.lit(False).alias("allocated")),
    ]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("project_id", "region").agg(
        *[F.sum(name).alias(name) for name in ("reported", "repaired", "repeats")], F.bool_or("allocated").alias("allocated")
    )
    return sums.where("allocated").select(
        "project_id",
        "region",
        round_micros(F.col("reported")).alias("reported_co2_kg"),
        round_micros(F.col("repaired")).alias("repaired_co2_kg"),
        F.col("repeats").alias("repeated_lines"),
    )
