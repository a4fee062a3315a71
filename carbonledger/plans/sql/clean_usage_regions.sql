WITH raw AS (
    SELECT region AS raw_region, count(*) AS usage_lines FROM project_usage_export GROUP BY region
),
ids AS (SELECT region_id, count(*) AS n FROM region_lookup GROUP BY region_id)
SELECT raw_region,
       replace(raw_region, '.cloud.example', '') AS region,
       CASE WHEN raw_region IN ('admin.cloud.example', 'vpn.internal.cloud.example') THEN true ELSE false END
           AS is_admin_project,
       coalesce(ids.n, 0) AS lookup_rows,
       usage_lines
FROM raw LEFT JOIN ids ON replace(raw_region, '.cloud.example', '') = ids.region_id
