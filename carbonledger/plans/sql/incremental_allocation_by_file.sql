WITH stg_sku_bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
),
pairs AS (
    SELECT u.source_file, b.total_emissions_kgco2 * (u.emissions_pct_of_total / 100.0) AS kg
    FROM project_usage_export u
    LEFT JOIN region_lookup r ON replace(u.region, '.cloud.example', '') = r.region_id
    JOIN stg_sku_bills b ON u.provider = b.provider AND u.sku_description = b.sku_description
    WHERE u.product IS NOT NULL AND u.emissions_pct_of_total IS NOT NULL
),
allocated AS (
    SELECT source_file, count(*) AS allocated_rows,
           CAST(sum(CAST(sign(kg) * floor(abs(kg) * 1e6 + 0.5) / 1e6 AS DECIMAL(28,6))) AS DOUBLE) AS allocated_co2_kg
    FROM pairs
    GROUP BY source_file
)
SELECT f.source_file, f.usage_lines, coalesce(a.allocated_rows, 0) AS allocated_rows,
       coalesce(a.allocated_co2_kg, 0) AS allocated_co2_kg
FROM (SELECT source_file, count(*) AS usage_lines FROM project_usage_export GROUP BY source_file) f
LEFT JOIN allocated a ON a.source_file = f.source_file
