SELECT provider, product, sku_description, region, emissions_pct_of_total, source_file,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       CASE WHEN product IS NULL AND emissions_pct_of_total IS NULL THEN 'missing_both'
            WHEN product IS NULL THEN 'missing_product'
            ELSE 'missing_share' END AS reason
FROM project_usage_export
WHERE product IS NULL OR emissions_pct_of_total IS NULL
