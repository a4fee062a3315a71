SELECT 'sku_bill_export' AS table_name, 'provider' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'sku_description' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sku_description IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'usage_category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE usage_category IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'product_category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_category IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'total_emissions_kgco2' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE total_emissions_kgco2 IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'source_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'sku_bill_export' AS table_name, 'loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows FROM sku_bill_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'provider' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'product' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'sku_description' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sku_description IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'region' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE region IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'emissions_pct_of_total' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE emissions_pct_of_total IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'source_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'project_usage_export' AS table_name, 'loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows FROM project_usage_export
UNION ALL SELECT 'region_lookup' AS table_name, 'region_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE region_id IS NULL) AS null_rows FROM region_lookup
UNION ALL SELECT 'region_lookup' AS table_name, 'provider' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider IS NULL) AS null_rows FROM region_lookup
UNION ALL SELECT 'region_lookup' AS table_name, 'geographic_zone' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE geographic_zone IS NULL) AS null_rows FROM region_lookup
UNION ALL SELECT 'region_lookup' AS table_name, 'timezone' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE timezone IS NULL) AS null_rows FROM region_lookup
