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
),
reg AS (
    SELECT region, provider, geographic_zone, timezone,
           sum(CAST(co2_allocated_kgco2 AS DECIMAL(28,6))) AS s,
           count(DISTINCT project_id) AS project_count,
           count(DISTINCT sku_description) AS sku_count,
           CAST(round(sum(CASE WHEN usage_category = 'Compute' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 2) AS DOUBLE) AS co2_compute_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Storage' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 2) AS DOUBLE) AS co2_storage_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Data Transfer' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 2) AS DOUBLE) AS co2_data_transfer_kg
    FROM int_co2_allocated
    WHERE NOT is_admin_project AND region <> 'vpn.internal'
    GROUP BY region, provider, geographic_zone, timezone
),
reg_stats AS (
    SELECT region, provider, geographic_zone, timezone,
           CAST(round(s, 2) AS DOUBLE) AS total_co2_kg,
           project_count, sku_count,
           sign((CAST(s AS DOUBLE) / project_count)) * floor(abs((CAST(s AS DOUBLE) / project_count)) * 1e4 + 0.5) / 1e4 AS co2_per_project_kg,
           co2_compute_kg, co2_storage_kg, co2_data_transfer_kg
    FROM reg
),
ranked_regions AS (
    SELECT *,
           sign(total_co2_kg / (SELECT CAST(sum(CAST(total_co2_kg AS DECIMAL(28,2))) AS DOUBLE) FROM reg_stats) * 100) * floor(abs(total_co2_kg / (SELECT CAST(sum(CAST(total_co2_kg AS DECIMAL(28,2))) AS DOUBLE) FROM reg_stats) * 100) * 1e4 + 0.5) / 1e4
               AS pct_of_total_co2,
           rank() OVER (ORDER BY co2_per_project_kg ASC NULLS FIRST) AS greenness_rank
    FROM reg_stats
),
mart_co2_by_region AS (
    SELECT region, provider, geographic_zone, timezone, total_co2_kg, project_count, sku_count,
           co2_per_project_kg, co2_compute_kg, co2_storage_kg, co2_data_transfer_kg, pct_of_total_co2,
           greenness_rank,
           CASE WHEN greenness_rank <= 1 THEN 'Lowest Carbon'
                WHEN greenness_rank <= 2 THEN 'Very Low Carbon'
                WHEN greenness_rank <= 4 THEN 'Low Carbon'
                WHEN greenness_rank <= 6 THEN 'Medium Carbon'
                WHEN greenness_rank <= 8 THEN 'High Carbon'
                ELSE 'Very High Carbon' END AS greenness
    FROM ranked_regions
)
SELECT * FROM mart_co2_by_region ORDER BY co2_per_project_kg ASC
