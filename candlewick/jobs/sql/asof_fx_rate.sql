-- Each valid coin tick with the latest FX tick at or before it, per FX quote, at most 10 minutes back.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), cand AS (
    SELECT coin.*, fx.wallex_quote, fx.wallex_price, fx.wallex_last_updated,
           row_number() OVER (PARTITION BY coin.cmp_symbol, coin.cmp_base, coin.cmp_quote, coin.cmp_price,
                                           coin.cmp_market_cap, coin.cmp_last_updated, fx.wallex_quote
                              ORDER BY fx.wallex_last_updated DESC, fx.wallex_price DESC) AS rn
    FROM coin JOIN fx ON fx.wallex_base = coin.cmp_quote
     AND fx.wallex_last_updated <= coin.cmp_last_updated
     AND fx.wallex_last_updated >= coin.cmp_last_updated - INTERVAL 10 MINUTE
)
SELECT cmp_base, cmp_quote, cmp_price, cmp_market_cap, cmp_last_updated, wallex_quote, wallex_price,
       wallex_last_updated, cmp_price * wallex_price AS base_price,
       (epoch_us(cmp_last_updated) - epoch_us(wallex_last_updated)) / 1e6 AS lag_seconds
FROM cand WHERE rn = 1
