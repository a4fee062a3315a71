WITH stg_sku_bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
),
lines AS (
    SELECT provider, sku_description, product, emissions_pct_of_total AS pct,
           sum(emissions_pct_of_total) OVER (PARTITION BY provider, sku_description) AS sku_pct
    FROM project_usage_export
    WHERE product IS NOT NULL AND emissions_pct_of_total > 0
)
SELECT b.provider, l.product AS project_id,
       sum(CASE WHEN l.product IS NULL THEN b.total_emissions_kgco2 ELSE b.total_emissions_kgco2 * l.pct / l.sku_pct END) AS co2_kg
FROM stg_sku_bills b
LEFT JOIN lines l ON l.provider = b.provider AND l.sku_description = b.sku_description
GROUP BY b.provider, l.product
