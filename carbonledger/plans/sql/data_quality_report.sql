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
proj AS (
    SELECT project_id, region, is_admin_project, provider,
           CAST(round(sum(CAST(co2_allocated_kgco2 AS DECIMAL(28,6))), 4) AS DOUBLE) AS total_co2_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Compute' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 4) AS DOUBLE) AS co2_compute_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Storage' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 4) AS DOUBLE) AS co2_storage_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Data Transfer' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 4) AS DOUBLE) AS co2_data_transfer_kg,
           CAST(round(sum(CASE WHEN usage_category = 'Other' THEN CAST(co2_allocated_kgco2 AS DECIMAL(28,6)) ELSE 0 END), 4) AS DOUBLE) AS co2_other_kg,
           count(DISTINCT sku_description) AS sku_count,
           bool_or(is_uncategorized) AS has_uncategorized_skus
    FROM int_co2_allocated
    GROUP BY project_id, region, is_admin_project, provider
),
mart_co2_by_project AS (
    SELECT *,
           sign(total_co2_kg / (SELECT CAST(sum(CAST(total_co2_kg AS DECIMAL(28,4))) AS DOUBLE) FROM proj) * 100) * floor(abs(total_co2_kg / (SELECT CAST(sum(CAST(total_co2_kg AS DECIMAL(28,4))) AS DOUBLE) FROM proj) * 100) * 1e4 + 0.5) / 1e4
               AS pct_of_total_co2,
           rank() OVER (ORDER BY total_co2_kg DESC NULLS LAST) AS co2_rank
    FROM proj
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
),
base AS (
    SELECT count(DISTINCT project_id) AS current_projects,
           sum(CAST(co2_allocated_kgco2 AS DECIMAL(28,6))) AS s
    FROM int_co2_allocated
    WHERE NOT is_admin_project
),
baseline AS (
    SELECT current_projects,
           CAST(round(s, 4) AS DOUBLE) AS current_total_co2_kg,
           sign((CAST(s AS DOUBLE) / nullif(current_projects, 0))) * floor(abs((CAST(s AS DOUBLE) / nullif(current_projects, 0))) * 1e4 + 0.5) / 1e4 AS avg_co2_per_project_kg
    FROM base
),
mart_co2_forecast AS (
    SELECT current_projects, current_total_co2_kg, avg_co2_per_project_kg,
           sign((current_projects * (1.0::DOUBLE + 0.2::DOUBLE))) * floor(abs((current_projects * (1.0::DOUBLE + 0.2::DOUBLE))) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS projected_projects_20pct_growth,
           sign((current_projects * 0.2::DOUBLE)) * floor(abs((current_projects * 0.2::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
           sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
           sign((current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS co2_increase_kg,
           sign((0.2::DOUBLE * 100.0::DOUBLE)) * floor(abs((0.2::DOUBLE * 100.0::DOUBLE)) * 1e2 + 0.5) / 1e2 AS growth_pct,
           sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
           sign((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
    FROM baseline
)
, checks AS (
SELECT 'stg_sku_bills' AS table_name, 'not_null' AS check_name, 'sku_description' AS column_name, count(*) FILTER (WHERE sku_description IS NULL) AS failures, 'error' AS severity FROM stg_sku_bills
UNION ALL SELECT 'stg_sku_bills' AS table_name, 'not_null' AS check_name, 'provider' AS column_name, count(*) FILTER (WHERE provider IS NULL) AS failures, 'error' AS severity FROM stg_sku_bills
UNION ALL SELECT 'stg_sku_bills' AS table_name, 'not_null' AS check_name, 'total_emissions_kgco2' AS column_name, count(*) FILTER (WHERE total_emissions_kgco2 IS NULL) AS failures, 'error' AS severity FROM stg_sku_bills
UNION ALL SELECT 'stg_sku_bills' AS table_name, 'not_null' AS check_name, 'usage_category' AS column_name, count(*) FILTER (WHERE usage_category IS NULL) AS failures, 'error' AS severity FROM stg_sku_bills
UNION ALL SELECT 'stg_sku_bills' AS table_name, 'not_null' AS check_name, 'is_uncategorized' AS column_name, count(*) FILTER (WHERE is_uncategorized IS NULL) AS failures, 'error' AS severity FROM stg_sku_bills
UNION ALL SELECT 'stg_project_usage' AS table_name, 'not_null' AS check_name, 'project_id' AS column_name, count(*) FILTER (WHERE project_id IS NULL) AS failures, 'error' AS severity FROM stg_project_usage
UNION ALL SELECT 'stg_project_usage' AS table_name, 'not_null' AS check_name, 'sku_description' AS column_name, count(*) FILTER (WHERE sku_description IS NULL) AS failures, 'error' AS severity FROM stg_project_usage
UNION ALL SELECT 'stg_project_usage' AS table_name, 'not_null' AS check_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS failures, 'error' AS severity FROM stg_project_usage
UNION ALL SELECT 'stg_project_usage' AS table_name, 'not_null' AS check_name, 'usage_pct_of_total' AS column_name, count(*) FILTER (WHERE usage_pct_of_total IS NULL) AS failures, 'error' AS severity FROM stg_project_usage
UNION ALL SELECT 'stg_project_usage' AS table_name, 'not_null' AS check_name, 'is_admin_project' AS column_name, count(*) FILTER (WHERE is_admin_project IS NULL) AS failures, 'error' AS severity FROM stg_project_usage
UNION ALL SELECT 'int_co2_allocated' AS table_name, 'not_null' AS check_name, 'project_id' AS column_name, count(*) FILTER (WHERE project_id IS NULL) AS failures, 'error' AS severity FROM int_co2_allocated
UNION ALL SELECT 'int_co2_allocated' AS table_name, 'not_null' AS check_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS failures, 'error' AS severity FROM int_co2_allocated
UNION ALL SELECT 'int_co2_allocated' AS table_name, 'not_null' AS check_name, 'sku_description' AS column_name, count(*) FILTER (WHERE sku_description IS NULL) AS failures, 'error' AS severity FROM int_co2_allocated
UNION ALL SELECT 'int_co2_allocated' AS table_name, 'not_null' AS check_name, 'usage_category' AS column_name, count(*) FILTER (WHERE usage_category IS NULL) AS failures, 'error' AS severity FROM int_co2_allocated
UNION ALL SELECT 'int_co2_allocated' AS table_name, 'not_null' AS check_name, 'co2_allocated_kgco2' AS column_name, count(*) FILTER (WHERE co2_allocated_kgco2 IS NULL) AS failures, 'error' AS severity FROM int_co2_allocated
UNION ALL SELECT 'mart_co2_by_project' AS table_name, 'not_null' AS check_name, 'project_id' AS column_name, count(*) FILTER (WHERE project_id IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_project
UNION ALL SELECT 'mart_co2_by_project' AS table_name, 'not_null' AS check_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_project
UNION ALL SELECT 'mart_co2_by_project' AS table_name, 'not_null' AS check_name, 'total_co2_kg' AS column_name, count(*) FILTER (WHERE total_co2_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_project
UNION ALL SELECT 'mart_co2_by_project' AS table_name, 'not_null' AS check_name, 'pct_of_total_co2' AS column_name, count(*) FILTER (WHERE pct_of_total_co2 IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_project
UNION ALL SELECT 'mart_co2_by_project' AS table_name, 'not_null' AS check_name, 'co2_rank' AS column_name, count(*) FILTER (WHERE co2_rank IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_project
UNION ALL SELECT 'mart_co2_by_region' AS table_name, 'not_null' AS check_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_region
UNION ALL SELECT 'mart_co2_by_region' AS table_name, 'not_null' AS check_name, 'total_co2_kg' AS column_name, count(*) FILTER (WHERE total_co2_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_region
UNION ALL SELECT 'mart_co2_by_region' AS table_name, 'not_null' AS check_name, 'project_count' AS column_name, count(*) FILTER (WHERE project_count IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_region
UNION ALL SELECT 'mart_co2_by_region' AS table_name, 'not_null' AS check_name, 'co2_per_project_kg' AS column_name, count(*) FILTER (WHERE co2_per_project_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_region
UNION ALL SELECT 'mart_co2_by_region' AS table_name, 'not_null' AS check_name, 'greenness_rank' AS column_name, count(*) FILTER (WHERE greenness_rank IS NULL) AS failures, 'error' AS severity FROM mart_co2_by_region
UNION ALL SELECT 'mart_co2_forecast' AS table_name, 'not_null' AS check_name, 'current_projects' AS column_name, count(*) FILTER (WHERE current_projects IS NULL) AS failures, 'error' AS severity FROM mart_co2_forecast
UNION ALL SELECT 'mart_co2_forecast' AS table_name, 'not_null' AS check_name, 'current_total_co2_kg' AS column_name, count(*) FILTER (WHERE current_total_co2_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_forecast
UNION ALL SELECT 'mart_co2_forecast' AS table_name, 'not_null' AS check_name, 'projected_co2_kg' AS column_name, count(*) FILTER (WHERE projected_co2_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_forecast
UNION ALL SELECT 'mart_co2_forecast' AS table_name, 'not_null' AS check_name, 'optimistic_co2_target_kg' AS column_name, count(*) FILTER (WHERE optimistic_co2_target_kg IS NULL) AS failures, 'error' AS severity FROM mart_co2_forecast
UNION ALL SELECT 'stg_sku_bills', 'unique', 'sku_description',
       (SELECT count(*) FROM (SELECT sku_description FROM stg_sku_bills WHERE sku_description IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)), 'warn'
UNION ALL SELECT 'mart_co2_by_project', 'unique', 'project_id',
       (SELECT count(*) FROM (SELECT project_id FROM mart_co2_by_project WHERE project_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)), 'error'
UNION ALL SELECT 'mart_co2_by_region', 'unique', 'region',
       (SELECT count(*) FROM (SELECT region FROM mart_co2_by_region WHERE region IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)), 'error'
UNION ALL SELECT 'stg_sku_bills', 'accepted_values', 'provider',
       (SELECT count(DISTINCT provider) FROM stg_sku_bills WHERE provider NOT IN ('AWS', 'GCP', 'Azure')), 'error'
UNION ALL SELECT 'stg_sku_bills', 'accepted_values', 'usage_category',
       (SELECT count(DISTINCT usage_category) FROM stg_sku_bills
        WHERE usage_category NOT IN ('Compute', 'Storage', 'Data Transfer', 'Other')), 'error'
UNION ALL SELECT 'stg_project_usage', 'relationships', 'sku_description',
       (SELECT count(*) FROM stg_project_usage u WHERE u.sku_description IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_sku_bills b WHERE b.sku_description = u.sku_description)), 'warn'
UNION ALL SELECT 'stg_project_usage', 'shares_total', 'usage_pct_of_total',
       (SELECT count(*) FROM (SELECT sum(usage_pct_of_total) AS s FROM stg_project_usage) WHERE abs(s - 1.0) > 0.00001), 'warn'
)
SELECT table_name, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
