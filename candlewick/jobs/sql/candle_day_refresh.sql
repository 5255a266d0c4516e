-- Candles whose day lies in 2026-03-03 .. 2026-03-04.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), priced AS (
    SELECT coin.cmp_base AS base, fx.wallex_quote AS quote,
           fx.wallex_last_updated AS fx_time, coin.cmp_last_updated AS coin_time,
           coin.cmp_price * fx.wallex_price AS price,
           to_timestamp((epoch_us(fx.wallex_last_updated) // 600000000) * 600) AS window_start
    FROM coin JOIN fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
)
SELECT base, quote, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       first(price ORDER BY fx_time, coin_time, price) AS open_price,
       last(price ORDER BY fx_time, coin_time, price) AS close_price,
       max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price,
       CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS partition_key
FROM priced GROUP BY base, quote, window_start
HAVING CAST(window_start AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-03' AND DATE '2026-03-04'
