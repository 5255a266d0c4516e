-- First and last priced tick of each candle, ranked by FX time, coin time, price.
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY base, quote, window_start ORDER BY fx_time, coin_time, price) AS up,
              row_number() OVER (PARTITION BY base, quote, window_start
                                 ORDER BY fx_time DESC, coin_time DESC, price DESC) AS down
    FROM priced
)
SELECT f.base, f.quote, f.window_start, f.fx_time AS first_fx_time, f.coin_time AS first_coin_time,
       f.price AS first_price, l.fx_time AS last_fx_time, l.coin_time AS last_coin_time, l.price AS last_price
FROM ranked AS f JOIN ranked AS l USING (base, quote, window_start)
WHERE f.up = 1 AND l.down = 1
