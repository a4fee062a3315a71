WITH stg_sku_bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
),
stg_project_usage AS (
    SELECT u.provider,
           u.sku_description,
           u.product AS project_id,
           replace(u.region, '.cloud.example', '') AS region,
           coalesce(r.geographic_zone, 'Unknown') AS geographic_zone,
           coalesce(r.timezone, 'Unknown') AS timezone,
           u.emissions_pct_of_total / 100.0 AS usage_pct_of_total,
           CASE WHEN u.region IN ('admin.cloud.example', 'vpn.internal.cloud.example') THEN true ELSE false END
               AS is_admin_project
    FROM project_usage_export u
    LEFT JOIN region_lookup r ON replace(u.region, '.cloud.example', '') = r.region_id
    WHERE u.product IS NOT NULL AND u.emissions_pct_of_total IS NOT NULL
)
, multi AS (
    SELECT provider, sku_description, count(*) AS n_categories
    FROM stg_sku_bills
    WHERE provider IS NOT NULL AND sku_description IS NOT NULL
    GROUP BY provider, sku_description HAVING count(*) >= 2
),
used AS (
    SELECT provider, sku_description, count(*) AS usage_rows
    FROM stg_project_usage GROUP BY provider, sku_description
)
SELECT m.provider, m.sku_description, m.n_categories,
       coalesce(u.usage_rows, 0) AS usage_rows,
       coalesce(u.usage_rows, 0) * (m.n_categories - 1) AS extra_rows
FROM multi m LEFT JOIN used u ON m.provider = u.provider AND m.sku_description = u.sku_description
