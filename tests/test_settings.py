"""Jobs follow parameter overrides given as session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.config import CONF_PREFIX, Parameters, from_conf
from carbonledger.operators import marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.plans import jobs

SETTINGS = {
    "regionSuffix": ".other.test",
    "adminRegions": "admin.other.test, vpn.internal.other.test",
    "growth": "0.3",
}


@pytest.fixture()
def other_domain(spark, tmp_path):
    raw = fx.raw(spark)
    # the same made-up usage under another domain suffix
    usage = raw.usage.withColumn("region", F.replace("region", F.lit(".cloud.example"), F.lit(".other.test")))
    folder = fx.write_raw(fx.raw(spark, raw_usage=usage), str(tmp_path / "data"))
    for key, value in SETTINGS.items():
        spark.conf.set(CONF_PREFIX + key, value)
    yield folder, fx.raw(spark, raw_usage=usage)
    for key in SETTINGS:
        spark.conf.unset(CONF_PREFIX + key)


def test_settings_become_parameters(spark, other_domain):
    params = from_conf(spark)
    assert params.region_suffix == ".other.test"
    assert params.admin_raw_regions == ("admin.other.test", "vpn.internal.other.test")
    assert params.growth == 0.3 and params.efficiency == Parameters().efficiency


def test_jobs_use_the_settings(spark, other_domain):
    folder, raw = other_domain
    params = Parameters(
        region_suffix=".other.test", admin_raw_regions=("admin.other.test", "vpn.internal.other.test"), growth=0.3
    )
    allocated = allocate_co2(
        staging.stage_project_usage(raw.usage, raw.lookup, params), staging.stage_sku_bills(raw.bills, params)
    )
    want_regions = sorted(map(tuple, marts.region_intensity(allocated, params).collect()), key=repr)
    got_regions = sorted(map(tuple, jobs.build_region_intensity(spark, folder).collect()), key=repr)
    assert got_regions == want_regions
    assert {r[0] for r in got_regions} == {"north", "west", "nowhere"}
    (forecast,) = jobs.build_growth_forecast(spark, folder).collect()
    assert forecast.growth_pct == 30.0
    assert tuple(forecast) == tuple(marts.growth_forecast(allocated, params).first())
