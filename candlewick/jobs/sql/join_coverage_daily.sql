-- Per day and coin: valid ticks, ticks priced at least once, and (tick, FX tick) pairs.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), per_tick AS (
    SELECT coin.*, (SELECT count(*) FROM fx WHERE fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND) AS pairs FROM coin
)
SELECT CAST(cmp_last_updated AT TIME ZONE 'UTC' AS DATE) AS day, cmp_base, cmp_quote, count(*) AS ticks,
       count(CASE WHEN pairs > 0 THEN 1 END) AS matched, CAST(sum(pairs) AS BIGINT) AS pairs
FROM per_tick GROUP BY 1, 2, 3
