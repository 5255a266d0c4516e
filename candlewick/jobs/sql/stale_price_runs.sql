-- Maximal runs of at least three consecutive ticks of a coin with exactly the same price.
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
), runs AS (
    SELECT *, sum(CASE WHEN prev_price IS NULL OR prev_price <> cmp_price THEN 1 ELSE 0 END)
              OVER (PARTITION BY cmp_base, cmp_quote ORDER BY cmp_last_updated) AS run_id
    FROM prev
)
SELECT cmp_base, cmp_quote, min(cmp_last_updated) AS run_start, max(cmp_last_updated) AS run_end,
       count(*) AS n_ticks, min(cmp_price) AS price
FROM runs GROUP BY cmp_base, cmp_quote, run_id HAVING count(*) >= 3
