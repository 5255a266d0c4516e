-- Exact distinct coins per day and quote (the estimate must lie within 5% of it).
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
)
SELECT CAST(cmp_last_updated AT TIME ZONE 'UTC' AS DATE) AS day, cmp_quote, count(DISTINCT cmp_base) AS est_coins
FROM coin GROUP BY 1, 2
