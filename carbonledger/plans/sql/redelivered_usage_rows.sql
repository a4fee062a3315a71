SELECT provider, product, sku_description, region, emissions_pct_of_total AS pct,
       count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       min(loaded_at) AT TIME ZONE 'UTC' AS firstloaded_at,
       max(loaded_at) AT TIME ZONE 'UTC' AS lastloaded_at
FROM project_usage_export
GROUP BY provider, product, sku_description, region, emissions_pct_of_total
HAVING count(DISTINCT source_file) >= 2
