WITH lines AS (
    SELECT * FROM sku_bill_export WHERE total_emissions_kgco2 IS NOT NULL
),
versions AS (
    SELECT v.provider, v.sku_description, v.usage_category, v.valid_from,
           CAST(sum(CAST(l.total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(l.product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM (SELECT DISTINCT provider, sku_description, usage_category, loaded_at AS valid_from FROM lines) v
    JOIN lines l ON l.provider IS NOT DISTINCT FROM v.provider
        AND l.sku_description IS NOT DISTINCT FROM v.sku_description
        AND l.usage_category IS NOT DISTINCT FROM v.usage_category
        AND l.loaded_at <= v.valid_from
    GROUP BY ALL
)
SELECT provider, sku_description, usage_category, valid_from,
       lead(valid_from) OVER (PARTITION BY provider, sku_description, usage_category ORDER BY valid_from) AS valid_to,
       total_emissions_kgco2, is_uncategorized, product_category_variants
FROM versions
