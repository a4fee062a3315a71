SELECT provider, product, sku_description, region, emissions_pct_of_total AS pct, source_file,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       count(*) AS copies,
       emissions_pct_of_total * (count(*) - 1) AS extra_pct
FROM project_usage_export
GROUP BY provider, product, sku_description, region, emissions_pct_of_total, source_file, loaded_at
HAVING count(*) >= 2
