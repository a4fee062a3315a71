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
),
pairs AS (
    SELECT u.project_id, u.region, u.geographic_zone, u.timezone, u.is_admin_project, u.provider,
           u.sku_description, b.usage_category, b.is_uncategorized, b.product_category_variants,
           u.usage_pct_of_total,
           sign(b.total_emissions_kgco2 * u.usage_pct_of_total)
               * floor(abs(b.total_emissions_kgco2 * u.usage_pct_of_total) * 1e6 + 0.5) / 1e6 AS co2_allocated_kgco2
    FROM stg_project_usage u
    JOIN stg_sku_bills b ON u.provider = b.provider AND u.sku_description = b.sku_description
),
int_co2_allocated AS (
    SELECT project_id, region, geographic_zone, timezone, is_admin_project, provider, sku_description,
           usage_category, is_uncategorized, product_category_variants, co2_allocated_kgco2
    FROM pairs
)
SELECT * FROM int_co2_allocated
