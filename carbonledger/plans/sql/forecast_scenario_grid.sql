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
)
SELECT 0.1::DOUBLE AS growth, 0.5::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.1::DOUBLE)) * floor(abs((current_projects * 0.1::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.1::DOUBLE AS growth, 0.7::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.1::DOUBLE)) * floor(abs((current_projects * 0.1::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.1::DOUBLE AS growth, 0.9::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.1::DOUBLE)) * floor(abs((current_projects * 0.1::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.1::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.2::DOUBLE AS growth, 0.5::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.2::DOUBLE)) * floor(abs((current_projects * 0.2::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.2::DOUBLE AS growth, 0.7::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.2::DOUBLE)) * floor(abs((current_projects * 0.2::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.2::DOUBLE AS growth, 0.9::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.2::DOUBLE)) * floor(abs((current_projects * 0.2::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.2::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.3::DOUBLE AS growth, 0.5::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.3::DOUBLE)) * floor(abs((current_projects * 0.3::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.5::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.3::DOUBLE AS growth, 0.7::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.3::DOUBLE)) * floor(abs((current_projects * 0.3::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.7::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
UNION ALL
SELECT 0.3::DOUBLE AS growth, 0.9::DOUBLE AS efficiency, current_projects, current_total_co2_kg, avg_co2_per_project_kg,
       sign((current_projects * 0.3::DOUBLE)) * floor(abs((current_projects * 0.3::DOUBLE)) * 1.0::DOUBLE + 0.5) / 1.0::DOUBLE AS new_projects,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 AS projected_co2_kg,
       sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4 AS optimistic_co2_target_kg,
       sign((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * floor(abs((sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg)) * 1e4 + 0.5) / 1e4 - sign((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * floor(abs((current_total_co2_kg + current_projects * 0.3::DOUBLE * avg_co2_per_project_kg * 0.9::DOUBLE)) * 1e4 + 0.5) / 1e4)) * 1e1 + 0.5) / 1e1 AS co2_savings_green_routing_kg
FROM baseline
