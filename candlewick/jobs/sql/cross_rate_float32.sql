-- The literal pairs with prices, caps and the product held as 32-bit floats.
SELECT coin.cmp_base, coin.cmp_quote, CAST(coin.cmp_price AS FLOAT) AS cmp_price,
       CAST(coin.cmp_market_cap AS FLOAT) AS cmp_market_cap, coin.cmp_last_updated,
       fx.wallex_base, fx.wallex_quote, CAST(fx.wallex_price AS FLOAT) AS wallex_price, fx.wallex_last_updated,
       CAST(coin.cmp_price AS FLOAT) * CAST(fx.wallex_price AS FLOAT) AS base_price_tmn,
       CAST(fx.wallex_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
FROM coin_ticks AS coin JOIN fx_ticks AS fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
