-- Traded volume, number of trades and median size per coin, quote and day; copies of a trade count once.
WITH trades AS (
  SELECT DISTINCT * FROM (SELECT * REPLACE (CAST(trade_time AS TIMESTAMP) AS trade_time) FROM coin_trades)
  WHERE trade_id IS NOT NULL AND trade_base IS NOT NULL AND trade_quote IS NOT NULL AND trade_time IS NOT NULL
    AND trade_price > 0 AND isfinite(trade_price) AND trade_volume > 0 AND isfinite(trade_volume)
)
SELECT trade_base AS base, trade_quote AS quote, CAST(trade_time AS DATE) AS day, sum(trade_volume) AS volume,
       count(*) AS n_trades, median(trade_volume) AS median_size
FROM trades GROUP BY ALL
