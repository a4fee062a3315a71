"""Declared-schema ingestion, the region lookup and the table sink."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.sources import SchemaMismatchError, load_region_lookup, read_export, schemas
from carbonledger.sources.sinks import require_local


def test_parquet_export_loads_unchanged(spark, tmp_path):
    src = fx.bills_df(spark)
    src.write.parquet(str(tmp_path / "bills"))
    got = read_export(spark, str(tmp_path / "bills"), schemas.SKU_BILL_EXPORT)
    assert got.schema == schemas.SKU_BILL_EXPORT
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.drop("product_category"),
        lambda df: df.withColumnRenamed("provider", "vendor"),
        lambda df: df.withColumn("total_emissions_kgco2", F.col("total_emissions_kgco2").cast("string")),
    ],
    ids=["reordered", "missing", "renamed", "mistyped"],
)
def test_parquet_export_rejects_other_schemas(spark, tmp_path, change):
    change(fx.bills_df(spark)).write.parquet(str(tmp_path / "bills"))
    with pytest.raises((SchemaMismatchError, PySparkException)):
        read_export(spark, str(tmp_path / "bills"), schemas.SKU_BILL_EXPORT)


def test_one_bad_file_among_good_ones_fails(spark, tmp_path):
    fx.bills_df(spark).write.parquet(str(tmp_path / "bills"))
    fx.bills_df(spark).withColumn("extra", F.lit(1)).write.mode("append").parquet(str(tmp_path / "bills"))
    with pytest.raises((SchemaMismatchError, PySparkException)):
        read_export(spark, str(tmp_path / "bills"), schemas.SKU_BILL_EXPORT)


def _csv(tmp_path, header, lines):
    """Write a small export file; its lines are made up for the tests."""
    path = tmp_path / "export.csv"
    path.write_text("\n".join([header, *lines]) + "\n")
    return str(path)


GOOD_HEADER = "provider,sku_description,usage_category,product_category,total_emissions_kgco2,source_file,loaded_at"


def test_csv_export_loads(spark, tmp_path):
    path = _csv(tmp_path, GOOD_HEADER, ["AWS,vm,Compute,grid,1.5,f.csv,2026-03-01 00:00:00"])
    (row,) = read_export(spark, path, schemas.SKU_BILL_EXPORT, fmt="csv").collect()
    assert row.total_emissions_kgco2 == 1.5 and row.provider == "AWS"


def test_csv_reordered_header_fails(spark, tmp_path):
    header = "sku_description,provider,usage_category,product_category,total_emissions_kgco2,source_file,loaded_at"
    path = _csv(tmp_path, header, ["vm,AWS,Compute,grid,1.5,f.csv,2026-03-01 00:00:00"])
    with pytest.raises((PySparkException, Py4JJavaError), match="header does not conform"):
        read_export(spark, path, schemas.SKU_BILL_EXPORT, fmt="csv").collect()


def test_csv_mistyped_value_fails(spark, tmp_path):
    path = _csv(tmp_path, GOOD_HEADER, ["AWS,vm,Compute,grid,lots,f.csv,2026-03-01 00:00:00"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_export(spark, path, schemas.SKU_BILL_EXPORT, fmt="csv").collect()


def test_lookup_keeps_rows_as_they_are(spark, tmp_path):
    rows = fx.LOOKUP + [("west", "Google", "North America", "America/Boise"), ("north ", "AWS", None, None)]
    fx.lookup_df(spark, rows).write.parquet(str(tmp_path / "lookup"))
    got = load_region_lookup(spark, str(tmp_path / "lookup"))
    assert got.columns == ["region_id", "provider", "geographic_zone", "timezone"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_table_write_replaces_contents(spark, warehouse):
    warehouse.write(spark.range(5), "t")
    warehouse.write(spark.range(2), "t")
    assert warehouse.read("t").count() == 2
    assert warehouse.exists("t") and not warehouse.exists("missing")


def test_file_missing_a_column_among_good_ones_fails(spark, tmp_path):
    fx.bills_df(spark).write.parquet(str(tmp_path / "bills"))
    fx.bills_df(spark).drop("product_category").write.mode("append").parquet(str(tmp_path / "bills"))
    with pytest.raises(SchemaMismatchError):
        read_export(spark, str(tmp_path / "bills"), schemas.SKU_BILL_EXPORT)


def test_bad_file_among_more_than_a_thousand_fails(spark, tmp_path):
    fx.bills_df(spark).coalesce(1).write.parquet(str(tmp_path / "good"))
    fx.bills_df(spark).drop("product_category").coalesce(1).write.parquet(str(tmp_path / "bad"))
    (good,), (bad,) = (list((tmp_path / kind).glob("part-*.parquet")) for kind in ("good", "bad"))
    many = tmp_path / "bills"
    many.mkdir()
    for i in range(1001):
        (many / f"part-{i:05d}.parquet").symlink_to(good)
    (many / "part-00500-late.parquet").symlink_to(bad)
    with pytest.raises(SchemaMismatchError):
        read_export(spark, str(many), schemas.SKU_BILL_EXPORT)


def test_scratch_space_on_a_cluster_needs_a_shared_folder():
    require_local("local[8]")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_local(master)
