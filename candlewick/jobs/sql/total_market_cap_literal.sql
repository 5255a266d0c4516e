-- The unvalidated total: the cap of every joined row, per coin instant only.
SELECT coin.cmp_last_updated, sum(coin.cmp_market_cap) AS total_market_cap,
       CAST(coin.cmp_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
FROM coin_ticks AS coin JOIN fx_ticks AS fx ON fx.wallex_base = coin.cmp_quote
     AND coin.cmp_last_updated >= fx.wallex_last_updated - INTERVAL 30 SECOND
     AND coin.cmp_last_updated < fx.wallex_last_updated + INTERVAL 30 SECOND
GROUP BY coin.cmp_last_updated
