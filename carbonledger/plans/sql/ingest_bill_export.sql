SELECT provider, sku_description, usage_category, product_category, total_emissions_kgco2, source_file,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM sku_bill_export
