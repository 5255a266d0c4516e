-- Valid coin ticks that no valid FX tick prices within the band.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
)
SELECT * FROM coin WHERE NOT EXISTS (SELECT 1 FROM fx WHERE fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND)
