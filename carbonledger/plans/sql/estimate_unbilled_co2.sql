WITH billed AS (
    SELECT provider, sku_description, sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS total
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL AND provider IS NOT NULL AND sku_description IS NOT NULL
    GROUP BY ALL
),
staged AS (
    SELECT u.provider, u.sku_description, u.emissions_pct_of_total / 100 AS pct
    FROM project_usage_export u
    LEFT JOIN region_lookup r ON r.region_id = replace(u.region, '.cloud.example', '')
    WHERE u.product IS NOT NULL AND u.emissions_pct_of_total IS NOT NULL
),
unbilled AS (
    SELECT provider, sku_description, sum(pct) AS usage_pct_of_total
    FROM staged
    WHERE provider IS NOT NULL AND sku_description IS NOT NULL
    GROUP BY ALL
    HAVING (provider, sku_description) NOT IN (SELECT (provider, sku_description) FROM billed)
),
texts AS (
    SELECT DISTINCT sku_description,
           list_distinct(regexp_extract_all(lower(regexp_replace(sku_description, '\([^)]*\)', ' ', 'g')), '[\p{L}\p{N}]+')) AS words
    FROM (SELECT sku_description FROM billed UNION ALL SELECT sku_description FROM unbilled)
),
pairs AS (
    SELECT u.provider, u.sku_description, b.total,
           CASE WHEN b.sku_description = u.sku_description THEN 2
                ELSE len(list_intersect(tu.words, tb.words)) / len(list_distinct(list_concat(tu.words, tb.words))) END AS similarity
    FROM unbilled u JOIN texts tu ON tu.sku_description = u.sku_description,
         billed b JOIN texts tb ON tb.sku_description = b.sku_description
),
best AS (
    SELECT provider, sku_description, similarity, count(*) AS similar_skus, CAST(sum(total) AS DOUBLE) / count(*) AS mean
    FROM (SELECT *, max(similarity) OVER (PARTITION BY provider, sku_description) AS highest FROM pairs)
    WHERE similarity > 0 AND similarity = highest
    GROUP BY ALL
)
SELECT u.provider, u.sku_description, coalesce(least(b.similarity, 1), 0) AS similarity, coalesce(b.similar_skus, 0) AS similar_skus,
       b.mean AS estimated_sku_co2_kg, u.usage_pct_of_total, b.mean * u.usage_pct_of_total AS estimated_co2_kg
FROM unbilled u LEFT JOIN best b USING (provider, sku_description)
