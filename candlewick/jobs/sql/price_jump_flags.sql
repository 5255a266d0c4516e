-- Ticks whose price moved more than 5% from the coin's previous tick.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), series AS (
    SELECT cmp_base, cmp_quote, cmp_last_updated, max(cmp_price) AS cmp_price
    FROM coin GROUP BY cmp_base, cmp_quote, cmp_last_updated
), prev AS (
    SELECT *, lag(cmp_last_updated) OVER w AS prev_time, lag(cmp_price) OVER w AS prev_price
    FROM series WINDOW w AS (PARTITION BY cmp_base, cmp_quote ORDER BY cmp_last_updated)
)
SELECT cmp_base, cmp_quote, cmp_last_updated, cmp_price, prev_time, prev_price, cmp_price / prev_price - 1 AS jump
FROM prev WHERE prev_price > 0 AND abs(cmp_price / prev_price - 1) > 0.05
