WITH usage AS (
    SELECT replace(region, '.cloud.example', '') AS region, product AS project_id,
           emissions_pct_of_total / 100.0 AS usage_pct_of_total
    FROM project_usage_export
    WHERE product IS NOT NULL AND emissions_pct_of_total IS NOT NULL
)
SELECT region, count(*) AS usage_rows, count(DISTINCT project_id) AS projects,
       sum(usage_pct_of_total) * 100 AS share_pct
FROM usage u
WHERE NOT EXISTS (SELECT 1 FROM region_lookup r WHERE r.region_id = u.region)
GROUP BY region
