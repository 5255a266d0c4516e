-- The market page as of 2026-03-08 00:00 UTC: the last priced tick of the 24 hours before, and the last one before them.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), priced AS (
    SELECT *, cmp_market_cap * wallex_price AS cap, wallex_last_updated >= TIMESTAMPTZ '2026-03-07 00:00:00+00' AS today FROM (
SELECT coin.cmp_base, coin.cmp_quote, coin.cmp_price, coin.cmp_market_cap, coin.cmp_last_updated,
           fx.wallex_base, fx.wallex_quote, fx.wallex_price, fx.wallex_last_updated,
           coin.cmp_price * fx.wallex_price AS base_price_tmn,
           CAST(fx.wallex_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
    FROM coin JOIN fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
    ) WHERE wallex_last_updated < TIMESTAMPTZ '2026-03-08 00:00:00+00'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cmp_base, wallex_quote, today
        ORDER BY wallex_last_updated DESC, cmp_last_updated DESC, base_price_tmn DESC, cap DESC) AS n FROM priced
), coins AS (
    SELECT cmp_base AS base, wallex_quote AS quote, max(base_price_tmn) FILTER (today AND n = 1) AS price,
           max(base_price_tmn) FILTER (NOT today AND n = 1) AS old, max(base_price_tmn) FILTER (today) AS high_24h,
           min(base_price_tmn) FILTER (today) AS low_24h, max(cap) FILTER (today AND n = 1) AS market_cap
    FROM ranked GROUP BY ALL HAVING bool_or(today)
), volume AS (
    SELECT trade_base, sum(trade_volume) AS volume FROM (SELECT DISTINCT * FROM coin_trades)
    WHERE trade_quote IS NOT NULL AND trade_price > 0 AND isfinite(trade_price) AND trade_volume > 0 AND isfinite(trade_volume)
      AND trade_time >= TIMESTAMPTZ '2026-03-07 00:00:00+00' AND trade_time < TIMESTAMPTZ '2026-03-08 00:00:00+00'
    GROUP BY ALL
)
SELECT base, quote, price, CASE WHEN old <> 0 THEN price / old - 1 END AS change_24h, high_24h, low_24h,
       coalesce(volume, 0) AS volume_24h, market_cap, rank() OVER (PARTITION BY quote ORDER BY market_cap DESC) AS cap_rank
FROM coins LEFT JOIN volume ON trade_base = base
