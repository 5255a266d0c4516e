-- Every pair of raw coin and FX rows in the band: repeats multiply, null
-- prices pair, null keys or times never do.
WITH coin AS (SELECT * FROM coin_ticks), fx AS (SELECT * FROM fx_ticks)
SELECT coin.cmp_base, coin.cmp_quote, coin.cmp_price, coin.cmp_market_cap, coin.cmp_last_updated,
           fx.wallex_base, fx.wallex_quote, fx.wallex_price, fx.wallex_last_updated,
           coin.cmp_price * fx.wallex_price AS base_price_tmn,
           CAST(fx.wallex_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
    FROM coin JOIN fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
