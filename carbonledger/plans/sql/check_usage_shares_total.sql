WITH stg_project_usage AS (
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
, total AS (SELECT sum(usage_pct_of_total) AS s FROM stg_project_usage)
SELECT sign((s * 100)) * floor(abs((s * 100)) * 1e6 + 0.5) / 1e6 AS total_pct, abs(s - 1.0) AS deviation_from_100pct
FROM total WHERE abs(s - 1.0) > 0.00001
