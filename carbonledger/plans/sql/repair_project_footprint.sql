WITH usage AS (
    SELECT *, lower(trim(product, ' ')) AS row_project, replace(lower(trim(region, ' ')), '.cloud.example', '') AS row_region
    FROM project_usage_export
),
once AS (
    SELECT lower(trim(provider, ' ')) AS provider, sku_description, row_project, row_region, emissions_pct_of_total AS pct,
           count(*) - 1 AS repeats
    FROM usage
    GROUP BY ALL
),
reported_bills AS (
    SELECT provider, sku_description, usage_category, CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total
    FROM sku_bill_export WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY ALL
),
repaired_bills AS (
    SELECT provider, sku_description, usage_category, CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total
    FROM (
        SELECT DISTINCT lower(trim(provider, ' ')) AS provider, sku_description, usage_category, product_category, total_emissions_kgco2
        FROM sku_bill_export WHERE total_emissions_kgco2 IS NOT NULL
    )
    GROUP BY ALL
),
amounts AS (
    SELECT row_project, row_region, total * (emissions_pct_of_total / 100) AS reported, 0 AS repaired
    FROM usage u
    LEFT JOIN region_lookup r ON r.region_id = replace(u.region, '.cloud.example', '')
    JOIN reported_bills b ON b.provider = u.provider AND b.sku_description = u.sku_description
    WHERE product IS NOT NULL AND emissions_pct_of_total IS NOT NULL
    UNION ALL
    SELECT row_project, row_region, 0, total * (pct / 100)
    FROM once o
    JOIN repaired_bills b ON b.provider = o.provider AND b.sku_description = o.sku_description
    WHERE row_project IS NOT NULL AND pct IS NOT NULL
),
sums AS (
    SELECT row_project, row_region,
           sum(CAST(sign(reported) * floor(abs(reported) * 1e6 + 0.5) AS HUGEINT)) / 1e6 AS reported_co2_kg,
           sum(CAST(sign(repaired) * floor(abs(repaired) * 1e6 + 0.5) AS HUGEINT)) / 1e6 AS repaired_co2_kg
    FROM amounts
    GROUP BY ALL
)
SELECT s.row_project AS project_id, s.row_region AS region, s.reported_co2_kg, s.repaired_co2_kg,
       CAST(coalesce((SELECT sum(repeats) FROM once o
                      WHERE o.pct IS NOT NULL AND o.row_project = s.row_project AND o.row_region IS NOT DISTINCT FROM s.row_region), 0) AS BIGINT)
           AS repeated_lines
FROM sums s
