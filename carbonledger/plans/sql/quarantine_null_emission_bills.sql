SELECT b.provider, b.sku_description, b.usage_category, b.product_category, b.total_emissions_kgco2, b.source_file,
       b.loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       NOT EXISTS (
           SELECT 1 FROM sku_bill_export k
           WHERE k.total_emissions_kgco2 IS NOT NULL
             AND k.provider IS NOT DISTINCT FROM b.provider
             AND k.sku_description IS NOT DISTINCT FROM b.sku_description
             AND k.usage_category IS NOT DISTINCT FROM b.usage_category
       ) AS sku_lost
FROM sku_bill_export b
WHERE b.total_emissions_kgco2 IS NULL
