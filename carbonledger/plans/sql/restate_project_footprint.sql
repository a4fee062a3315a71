WITH bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS kg_now,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9)))
                FILTER (WHERE loaded_at <= TIMESTAMPTZ '2026-04-30 00:00:00+00') AS DOUBLE) AS kg_then
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
),
pairs AS (
    SELECT u.product AS project_id,
           u.loaded_at <= TIMESTAMPTZ '2026-04-30 00:00:00+00' AS known,
           b.kg_now * (u.emissions_pct_of_total / 100.0) AS now,
           coalesce(b.kg_then, 0) * (u.emissions_pct_of_total / 100.0) AS before
    FROM project_usage_export u
    LEFT JOIN region_lookup r ON replace(u.region, '.cloud.example', '') = r.region_id
    JOIN bills b ON u.provider = b.provider AND u.sku_description = b.sku_description
    WHERE u.product IS NOT NULL AND u.emissions_pct_of_total IS NOT NULL
),
rounded AS (
    SELECT project_id, known,
           CAST(sign(now) * floor(abs(now) * 1e6 + 0.5) / 1e6 AS DECIMAL(28,6)) AS now,
           CAST(sign(before) * floor(abs(before) * 1e6 + 0.5) / 1e6 AS DECIMAL(28,6)) AS before
    FROM pairs
),
totals AS (
    SELECT project_id,
           sum(CASE WHEN known THEN before ELSE 0 END) AS reported,
           sum(CASE WHEN known THEN now ELSE 0 END) AS rebilled,
           sum(now) AS now
    FROM rounded
    GROUP BY project_id
)
SELECT project_id,
       CAST(reported AS DOUBLE) AS reported_co2_kg,
       CAST(rebilled - reported AS DOUBLE) AS bill_change_kg,
       CAST(now - rebilled AS DOUBLE) AS usage_change_kg,
       CAST(now AS DOUBLE) AS current_co2_kg
FROM totals
