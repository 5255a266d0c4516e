-- Every pair of valid coin and FX ticks (no null column, exact repeats once)
-- within the half-open +-30 second band, priced in the FX quote currency.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
)
SELECT coin.cmp_base, coin.cmp_quote, coin.cmp_price, coin.cmp_market_cap, coin.cmp_last_updated,
           fx.wallex_base, fx.wallex_quote, fx.wallex_price, fx.wallex_last_updated,
           coin.cmp_price * fx.wallex_price AS base_price_tmn,
           CAST(fx.wallex_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
    FROM coin JOIN fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
