WITH
-- include: product_lines,
monthly AS (
    SELECT coalesce(nullif(lower(trim(category, ' ')), ''), 'unknown') AS category,
           coalesce(nullif(lower(trim(brand, ' ')), ''), 'unknown') AS brand,
           date_trunc('month', load_timestamp)::DATE AS load_month, round(sum(amount), 2) AS revenue
    FROM product_lines
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category, load_month), 0)::DOUBLE AS share
    FROM monthly
)
SELECT this.category, this.brand, this.load_month, this.revenue::DOUBLE AS revenue, this.share,
       earlier.share AS previous_share
FROM shares AS this
LEFT JOIN shares AS earlier
    ON earlier.category = this.category AND earlier.brand = this.brand
   AND earlier.load_month = this.load_month - INTERVAL 1 MONTH
