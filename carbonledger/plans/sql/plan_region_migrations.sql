WITH stg_sku_bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
),
zones AS (
    SELECT region_id AS region, min(geographic_zone) AS geographic_zone
    FROM region_lookup
    WHERE geographic_zone IS NOT NULL
    GROUP BY region_id
),
pairs AS (
    SELECT u.product AS project_id, z.region, z.geographic_zone,
           b.total_emissions_kgco2 * (u.emissions_pct_of_total / 100.0) AS kg
    FROM project_usage_export u
    JOIN zones z ON replace(u.region, '.cloud.example', '') = z.region
    JOIN stg_sku_bills b ON u.provider = b.provider AND u.sku_description = b.sku_description
    WHERE u.product IS NOT NULL AND u.emissions_pct_of_total IS NOT NULL
      AND u.region NOT IN ('admin.cloud.example', 'vpn.internal.cloud.example')
      AND z.region <> 'vpn.internal'
),
projects AS (
    SELECT project_id, region, geographic_zone,
           CAST(sum(CAST(sign(kg) * floor(abs(kg) * 1e6 + 0.5) / 1e6 AS DECIMAL(28,6))) AS DOUBLE) AS kg
    FROM pairs
    GROUP BY ALL
),
regions AS (
    SELECT geographic_zone, region, CAST(sum(CAST(kg AS DECIMAL(28,6))) AS DOUBLE) / count(*) AS intensity
    FROM projects
    GROUP BY ALL
),
targets AS (
    SELECT geographic_zone, region AS target_region, intensity AS target_intensity
    FROM regions
    WHERE intensity > 0
    QUALIFY row_number() OVER (PARTITION BY geographic_zone ORDER BY intensity, region) = 1
)
SELECT p.project_id, p.region, p.geographic_zone, t.target_region, p.kg AS current_co2_kg,
       r.intensity / t.target_intensity AS intensity_ratio,
       p.kg / (r.intensity / t.target_intensity) AS co2_after_move_kg,
       p.kg - p.kg / (r.intensity / t.target_intensity) AS savings_kg
FROM projects p
JOIN regions r USING (region, geographic_zone)
JOIN targets t USING (geographic_zone)
WHERE p.kg > 0 AND r.intensity > t.target_intensity
