SELECT provider, product, sku_description, region, emissions_pct_of_total, source_file,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM project_usage_export
