-- Each coin's share of its window's total market cap, and its rank by cap.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), ranked AS (
    SELECT cmp_quote, cmp_base, cmp_market_cap,
           to_timestamp((epoch_us(cmp_last_updated) // 600000000) * 600) AS window_start,
           row_number() OVER (PARTITION BY cmp_quote, cmp_base, epoch_us(cmp_last_updated) // 600000000
                              ORDER BY cmp_last_updated DESC, cmp_market_cap DESC) AS rn
    FROM coin
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT cmp_quote, window_start, cmp_base, cmp_market_cap AS market_cap,
       CASE WHEN sum(cmp_market_cap) OVER w <> 0 THEN cmp_market_cap / sum(cmp_market_cap) OVER w END AS share,
       CAST(row_number() OVER (PARTITION BY cmp_quote, window_start
                               ORDER BY cmp_market_cap DESC, cmp_base) AS INTEGER) AS rank
FROM latest
WINDOW w AS (PARTITION BY cmp_quote, window_start)
