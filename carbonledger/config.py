"""Business parameters of the allocation model.

Every value has the default the model was designed with; callers override
them per run (another domain suffix, another growth scenario, ...).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Parameters:
    # Domain suffix appended to every region id in the usage export.
    region_suffix: str = ".cloud.example"
    # Raw usage regions (suffix included) that mark admin / internal projects.
    admin_raw_regions: tuple[str, ...] = (
        "admin.cloud.example",
        "vpn.internal.cloud.example",
    )
    # Cleaned region left out of the regional intensity mart.
    excluded_region: str = "vpn.internal"
    # Label for a usage row whose region has no zone or time zone.
    unknown_label: str = "Unknown"
    # Product category that marks a bill line as uncategorized.
    uncategorized_label: str = "Uncategorized"
    # Usage categories split out in the marts, in column order.
    categories: tuple[str, ...] = ("Compute", "Storage", "Data Transfer", "Other")
    # Accepted bill providers.
    providers: tuple[str, ...] = ("AWS", "GCP", "Azure")
    # Greenness bands: (highest rank in band, label), then the label for the rest.
    greenness_bands: tuple[tuple[int, str], ...] = (
        (1, "Lowest Carbon"),
        (2, "Very Low Carbon"),
        (4, "Low Carbon"),
        (6, "Medium Carbon"),
        (8, "High Carbon"),
    )
    greenness_rest: str = "Very High Carbon"
    # Growth scenario: share of new projects and their relative emissions.
    growth: float = 0.20
    efficiency: float = 0.70
    # Allowed deviation of the usage shares from 1.0 (a fraction, not percent).
    share_tolerance: float = 0.00001
    # Source freshness thresholds in days.
    freshness_warn_days: float = 30.0
    freshness_error_days: float = 90.0


DEFAULT = Parameters()


# Session settings that override the defaults for the runnable jobs.
CONF_PREFIX = "spark.carbonledger."


def from_conf(spark) -> Parameters:
    """The defaults, overridden by any ``spark.carbonledger.*`` session settings:
    ``regionSuffix``, ``adminRegions`` (comma-separated), ``excludedRegion``,
    ``growth`` and ``efficiency``."""

    def get(key: str):
        return spark.conf.get(CONF_PREFIX + key, None)

    changes = {}
    if get("regionSuffix"):
        changes["region_suffix"] = get("regionSuffix")
    if get("adminRegions"):
        changes["admin_raw_regions"] = tuple(r.strip() for r in get("adminRegions").split(",") if r.strip())
    if get("excludedRegion"):
        changes["excluded_region"] = get("excludedRegion")
    if get("growth"):
        changes["growth"] = float(get("growth"))
    if get("efficiency"):
        changes["efficiency"] = float(get("efficiency"))
    return replace(DEFAULT, **changes)
