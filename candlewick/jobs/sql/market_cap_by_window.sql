-- Total market cap per quote and 10-minute window, each coin once at its latest value.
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
SELECT cmp_quote, window_start, sum(cmp_market_cap) AS total_market_cap, count(*) AS n_coins
FROM latest GROUP BY cmp_quote, window_start
