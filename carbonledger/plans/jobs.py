"""Runnable jobs: each reads the raw tables from a data folder and runs one step.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. The data
folder holds ``sku_bill_export``, ``project_usage_export`` and
``region_lookup`` as Parquet. Jobs that store a table write it under the
warehouse root (see :mod:`carbonledger.sources.sinks`) and return the stored
rows; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.config import from_conf
from carbonledger.operators import insights, marts, projects, quality, staging, unbilled
from carbonledger.operators.allocation import allocate_co2
from carbonledger.plans import bill_history, file_allocation, inputs
from carbonledger.plans import build as builds
from carbonledger.sources import (
    Warehouse,
    load_region_lookup as read_lookup,
    materialize,
    publish_view,
    read_export,
    read_raw,
    scratch_space,
    table_path,
)
from carbonledger.sources import schemas

# Session setting that pins the as-of time of the freshness check.
AS_OF_CONF = "spark.carbonledger.freshness.asOf"
# The past report that current figures are compared with.
REPORTED_AT = "2026-04-30 00:00:00+00:00"

# --- sources -------------------------------------------------------------------


def ingest_bill_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bill export under its declared schema into ``raw_sku_bills``."""
    df = read_export(spark, table_path(data_dir, schemas.BILLS_TABLE), schemas.SKU_BILL_EXPORT)
    return Warehouse(spark).write(df, "raw_sku_bills")


def ingest_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usage export under its declared schema into ``raw_project_usage``."""
    df = read_export(spark, table_path(data_dir, schemas.USAGE_TABLE), schemas.PROJECT_USAGE_EXPORT)
    return Warehouse(spark).write(df, "raw_project_usage")


def load_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region lookup as four strings, published as ``dim_regions``."""
    return publish_view(read_lookup(spark, table_path(data_dir, schemas.LOOKUP_TABLE)), "dim_regions")


# --- staging and allocation ----------------------------------------------------


def _staged(spark: SparkSession, data_dir: str):
    raw, params = read_raw(spark, data_dir), from_conf(spark)
    return raw, staging.stage_sku_bills(raw.bills, params), staging.stage_project_usage(raw.usage, raw.lookup, params)


def _allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored allocation if it was made from these inputs, or else a plan that computes it."""
    raw, bills, usage = _staged(spark, data_dir)
    stored = file_allocation.published_allocation(raw, Warehouse(spark), from_conf(spark))
    return allocate_co2(usage, bills) if stored is None else stored


def _allocation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """What project totals need of the allocation. They read it several times, so it is to be stored first."""
    _, bills, _ = _staged(spark, data_dir)
    return marts.allocation_state(_allocated(spark, data_dir), marts.sku_number(bills))


def _project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    state = materialize(spark, _allocation_state(spark, data_dir), "allocation_state")
    return marts.project_totals_from_state(state, from_conf(spark))


def stage_sku_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CO2 total per (provider, SKU, usage category), published as ``stg_sku_bills``."""
    raw = read_raw(spark, data_dir)
    return publish_view(staging.stage_sku_bills(raw.bills, from_conf(spark)), "stg_sku_bills")


def stage_project_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and enriched usage lines, published as ``stg_project_usage``."""
    raw = read_raw(spark, data_dir)
    return publish_view(staging.stage_project_usage(raw.usage, raw.lookup, from_conf(spark)), "stg_project_usage")


def allocate_co2_to_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the allocation, by new usage files only where possible, and publish it as
    ``int_co2_allocated``. Marts and analyses of the same inputs read the stored rows."""
    wh = Warehouse(spark)
    stored = file_allocation.allocate_new_files(read_raw(spark, data_dir), wh, from_conf(spark))
    return publish_view(file_allocation.stored_rows(wh, stored), "int_co2_allocated")


# --- marts ---------------------------------------------------------------------


def build_project_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the project mart (``mart_co2_by_project``), highest total first."""
    wh = Warehouse(spark)
    with scratch_space(spark) as scratch:
        state = scratch.keep(_allocation_state(spark, data_dir), "allocation_state")
        totals = marts.project_totals_from_state(state, from_conf(spark))
        return spark.read.parquet(builds.store_project_mart(wh, scratch, totals))


def build_region_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the region mart (``mart_co2_by_region``), greenest first."""
    wh = Warehouse(spark)
    mart = marts.region_intensity(_allocated(spark, data_dir), from_conf(spark))
    return spark.read.parquet(builds.store_region_mart(wh, mart))


def build_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the one-row growth forecast (``mart_co2_forecast``)."""
    wh = Warehouse(spark)
    forecast = marts.growth_forecast(_allocated(spark, data_dir), from_conf(spark))
    return spark.read.parquet(builds.store_forecast(wh, forecast))


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all three marts; row count per stored mart."""
    return builds.full_build(spark, read_raw(spark, data_dir), Warehouse(spark), from_conf(spark))


def refresh_marts_after_new_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored marts up to date with newly loaded export files."""
    return builds.refresh(spark, read_raw(spark, data_dir), Warehouse(spark), from_conf(spark))


def incremental_allocation_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new usage files to the stored allocation; lines and CO2 per file."""
    wh = Warehouse(spark)
    return file_allocation.allocation_per_file(
        wh, file_allocation.allocate_new_files(read_raw(spark, data_dir), wh, from_conf(spark))
    )


def zone_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 per project by geographic zone."""
    return marts.zone_intensity(_allocated(spark, data_dir), from_conf(spark))


def approx_projects_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region intensity with approximate (HyperLogLog++) project counts."""
    return marts.approx_region_intensity(_allocated(spark, data_dir), from_conf(spark))


def forecast_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth forecast for a grid of growth and efficiency assumptions."""
    return marts.forecast_scenarios(_allocated(spark, data_dir))


# --- data checks ---------------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 36 checks on the stored marts and store the graded report as
    ``data_quality_report``.

    The marts are first brought up to date with the inputs (rebuilt only if
    an export file changed since they were built).
    """
    wh = Warehouse(spark)
    raw = read_raw(spark, data_dir)
    params = from_conf(spark)
    record = builds.refreshed(spark, raw, wh, params)
    stored = record.marts
    bills = staging.stage_sku_bills(raw.bills, params)
    usage = staging.stage_project_usage(raw.usage, raw.lookup, params)
    rel = quality.Relations(
        stg_sku_bills=bills,
        stg_project_usage=usage,
        int_co2_allocated=spark.read.parquet(*record.state),
        mart_co2_by_project=spark.read.parquet(stored[builds.PROJECT_MART]),
        mart_co2_by_region=spark.read.parquet(stored[builds.REGION_MART]),
        mart_co2_forecast=spark.read.parquet(stored[builds.FORECAST_MART]),
    )
    return wh.write(quality.quality_report(rel, params).coalesce(1), "data_quality_report")


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of both exports as of now, or as of the UTC time in the
    session setting ``spark.carbonledger.freshness.asOf`` when it is set.

    Load times of files that a build has read come from its manifest, one row a file."""
    raw, record = read_raw(spark, data_dir), builds.last_record(Warehouse(spark))
    pinned = spark.conf.get(AS_OF_CONF, None)
    # The offset makes the setting mean the same moment in every session time zone.
    as_of = F.to_timestamp(F.lit(f"{pinned}+00:00")) if pinned else F.current_timestamp()
    loads = inputs.latest_loads(raw, spark.read.parquet(record.inputs) if record else None)
    return quality.source_freshness(loads, as_of)


def check_bill_sku_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU descriptions on more than one staged bill row."""
    _, bills, _ = _staged(spark, data_dir)
    return quality.duplicated_values(bills, "sku_description")


def check_bill_provider_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bill providers outside the accepted set."""
    _, bills, _ = _staged(spark, data_dir)
    return quality.unaccepted_values(bills, "provider", from_conf(spark).providers)


def check_bill_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bill usage categories outside the accepted set."""
    _, bills, _ = _staged(spark, data_dir)
    return quality.unaccepted_values(bills, "usage_category", from_conf(spark).categories)


def check_usage_sku_has_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage rows whose SKU has no staged bill row (SKU alone)."""
    _, bills, usage = _staged(spark, data_dir)
    return quality.missing_parent(usage, "sku_description", bills, "sku_description").select(
        *staging.STAGED_USAGE_COLUMNS
    )


def check_usage_shares_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when the usage shares miss 100% beyond the tolerance."""
    _, _, usage = _staged(spark, data_dir)
    return quality.shares_off_total(usage, from_conf(spark))


def check_staged_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the checked staged and allocated columns."""
    _, bills, usage = _staged(spark, data_dir)
    parts = [
        quality.null_counts(bills, "stg_sku_bills", quality.NOT_NULL["stg_sku_bills"]),
        quality.null_counts(usage, "stg_project_usage", quality.NOT_NULL["stg_project_usage"]),
        quality.null_counts(allocate_co2(usage, bills), "int_co2_allocated", quality.NOT_NULL["int_co2_allocated"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ids and regions on more than one row of their stored mart."""
    built = _built_marts(spark, data_dir)
    return quality.mart_key_duplicates(built[builds.PROJECT_MART], built[builds.REGION_MART])


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and null counts of every raw column."""
    raw = read_raw(spark, data_dir)
    return quality.null_profile(
        {"sku_bill_export": raw.bills, "project_usage_export": raw.usage, "region_lookup": raw.lookup}
    )


def quarantine_incomplete_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the usage lines staging drops, with the reason."""
    raw = read_raw(spark, data_dir)
    return Warehouse(spark).write(staging.quarantine_incomplete_usage(raw.usage), "quarantine_incomplete_usage")


def quarantine_null_emission_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bill lines without an amount, flagging lost SKU groups."""
    raw = read_raw(spark, data_dir)
    return Warehouse(spark).write(staging.quarantine_null_emission_bills(raw.bills), "quarantine_null_emission_bills")


# --- analyses ------------------------------------------------------------------


def co2_by_usage_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated CO2 and its share per usage category."""
    return insights.co2_by_usage_category(_allocated(spark, data_dir))


def region_intensity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenest and least green region and the ratio of their intensities."""
    return insights.region_intensity_gap(marts.region_intensity(_allocated(spark, data_dir), from_conf(spark)))


def _built(spark: SparkSession, data_dir: str) -> builds.Record:
    """The last build, brought up to date with the inputs first."""
    return builds.refreshed(spark, read_raw(spark, data_dir), Warehouse(spark), from_conf(spark))


def _built_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in _built(spark, data_dir).marts.items()}


def business_questions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row from the stored region and forecast marts and the stored allocation state."""
    built = _built(spark, data_dir)
    return insights.business_questions_summary(
        insights.co2_by_usage_category(spark.read.parquet(*built.state), F.sum("co2_micros")),
        insights.region_intensity_gap(spark.read.parquet(built.marts[builds.REGION_MART])),
        spark.read.parquet(built.marts[builds.FORECAST_MART]),
    )


def green_routing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth forecast with new projects placed in the greenest regions first."""
    built = _built_marts(spark, data_dir)
    return insights.green_routing_forecast(
        built[builds.REGION_MART], built[builds.FORECAST_MART], growth=from_conf(spark).growth
    )


def unallocated_usage_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage the allocation drops for want of a bill, per provider."""
    _, bills, usage = _staged(spark, data_dir)
    return insights.unallocated_usage_by_provider(usage, bills)


def sku_allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed CO2 per staged bill row next to what the allocation hands out."""
    _, bills, usage = _staged(spark, data_dir)
    return insights.sku_allocation_reconciliation(usage, bills)


def usage_category_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs billed under several usage categories and the rows they add."""
    _, bills, usage = _staged(spark, data_dir)
    return insights.usage_category_fanout(usage, bills)


def multi_region_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects whose staged usage spans two or more regions."""
    _, _, usage = _staged(spark, data_dir)
    return insights.multi_region_projects(usage)


def region_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned usage regions with no lookup entry and the usage they carry."""
    raw = read_raw(spark, data_dir)
    return insights.region_lookup_misses(raw.usage, raw.lookup, from_conf(spark))


def clean_usage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw usage region is cleaned, flagged and matched."""
    raw = read_raw(spark, data_dir)
    return insights.clean_usage_regions(raw.usage, raw.lookup, from_conf(spark))


def redelivered_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines delivered in more than one export file."""
    return insights.redelivered_usage_rows(read_raw(spark, data_dir).usage)


def top_projects_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-emitting project rows per region, ties kept."""
    return insights.top_projects_per_region(_project_totals(spark, data_dir))


def project_uncategorized_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, CO2 from uncategorized and unflagged SKUs."""
    return insights.project_uncategorized_exposure(_allocated(spark, data_dir))


def billed_emissions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed CO2 per provider and usage category, before allocation."""
    _, bills, _ = _staged(spark, data_dir)
    return insights.billed_emissions_by_category(bills)


def distribute_billed_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billed kilogram, given to the projects that used the SKU."""
    raw = read_raw(spark, data_dir)
    return projects.distribute_billed_co2(raw.usage, staging.stage_sku_bills(raw.bills, from_conf(spark)))


def restate_project_footprint(spark: SparkSession, data_dir: str, reported_at: str = REPORTED_AT) -> DataFrame:
    """Project CO2 as reported at a past time and now, split by what arrived late."""
    raw, params = read_raw(spark, data_dir), from_conf(spark)
    then = F.to_timestamp(F.lit(reported_at))
    return projects.restate_project_footprint(
        staging.stage_project_usage(raw.usage, raw.lookup, params, carry=("loaded_at",)),
        staging.stage_sku_bills(raw.bills, params),
        staging.stage_sku_bills(raw.bills.where(F.col("loaded_at") <= then), params),
        then,
    )


def plan_region_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 that projects would save in the greenest region of their zone."""
    raw, params = read_raw(spark, data_dir), from_conf(spark)
    zones = projects.region_zones(raw.lookup)
    usage = staging.stage_project_usage(raw.usage, zones, params)
    return projects.plan_region_migrations(
        allocate_co2(usage, staging.stage_sku_bills(raw.bills, params)), zones, params
    )


def repair_project_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project CO2 as reported, and with every export line counted once."""
    raw = read_raw(spark, data_dir)
    return projects.repair_project_footprint(raw.usage, raw.bills, raw.lookup, from_conf(spark))


def estimate_unbilled_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 of usage without a bill, estimated from similar SKUs."""
    _, bills, usage = _staged(spark, data_dir)
    return unbilled.estimate_unbilled_co2(usage, bills)


def record_bill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new bill lines to the stored history of the staged bill; every version and when it was valid."""
    wh = Warehouse(spark)
    return bill_history.bill_history(
        wh, bill_history.record_bill_history(read_raw(spark, data_dir).bills, wh, from_conf(spark))
    )


def project_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of project totals."""
    return insights.project_emission_quantiles(_project_totals(spark, data_dir))


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage regions labelled Unknown only because of their spelling."""
    raw = read_raw(spark, data_dir)
    return insights.region_spelling_variants(raw.usage, raw.lookup, from_conf(spark))


def duplicate_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines repeated inside one export file."""
    return insights.duplicate_usage_lines(read_raw(spark, data_dir).usage)


def regional_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated CO2 left out of the regional views, by reason."""
    return insights.regional_exclusions(_allocated(spark, data_dir), from_conf(spark))
