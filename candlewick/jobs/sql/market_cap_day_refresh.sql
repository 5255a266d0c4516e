-- Market-cap totals whose day lies in 2026-03-03 .. 2026-03-04.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), counted AS (
    SELECT cmp_base, cmp_quote, cmp_last_updated, max(cmp_market_cap) AS cap
    FROM coin WHERE EXISTS (SELECT 1 FROM fx WHERE fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND)
    GROUP BY cmp_base, cmp_quote, cmp_last_updated
), totals AS (
    SELECT cmp_last_updated, cmp_quote, sum(cap) AS total_market_cap,
           CAST(cmp_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
    FROM counted GROUP BY cmp_last_updated, cmp_quote
)
SELECT * FROM totals WHERE partition_key BETWEEN DATE '2026-03-03' AND DATE '2026-03-04'
