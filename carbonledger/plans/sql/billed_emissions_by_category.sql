WITH stg_sku_bills AS (
    SELECT provider, sku_description, usage_category,
           CAST(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))) AS DOUBLE) AS total_emissions_kgco2,
           bool_or(product_category = 'Uncategorized') AS is_uncategorized,
           count(*) AS product_category_variants
    FROM sku_bill_export
    WHERE total_emissions_kgco2 IS NOT NULL
    GROUP BY provider, sku_description, usage_category
)
SELECT provider, usage_category,
       CAST(round(sum(CAST(total_emissions_kgco2 AS DECIMAL(28,9))), 4) AS DOUBLE) AS billed_kg,
       count(DISTINCT sku_description) AS skus,
       CAST(sum(product_category_variants) AS BIGINT) AS variant_lines
FROM stg_sku_bills
GROUP BY provider, usage_category
