"""Declared schemas of the raw inputs, in export column order."""

from __future__ import annotations

from pyspark.sql import types as T

SKU_BILL_EXPORT = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("usage_category", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("total_emissions_kgco2", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PROJECT_USAGE_EXPORT = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("emissions_pct_of_total", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REGION_LOOKUP = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("geographic_zone", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

# Table names under which the raw inputs are stored in a data folder.
BILLS_TABLE = "sku_bill_export"
USAGE_TABLE = "project_usage_export"
LOOKUP_TABLE = "region_lookup"

SCHEMAS = {
    BILLS_TABLE: SKU_BILL_EXPORT,
    USAGE_TABLE: PROJECT_USAGE_EXPORT,
    LOOKUP_TABLE: REGION_LOOKUP,
}

# Column headers of the provider's original export files, mapped to the
# snake-case names used here. The header texts must match the exports exactly.
BILL_EXPORT_HEADERS = {
    "provider": "provider",
    "SKU Description": "sku_description",
    "Usage category": "usage_category",
    "Product category": "product_category",
    "Total emissions kgCO2": "total_emissions_kgco2",
}
USAGE_EXPORT_HEADERS = {
    "provider": "provider",
    "Product": "product",
    "SKU Description": "sku_description",
    "Region": "region",
    "Emissions kgCO2 % of total emissions": "emissions_pct_of_total",
}
