-- 10-minute candles of executed trades; copies of a trade count once.
WITH trades AS (
  SELECT DISTINCT trade_id, trade_base, trade_quote, trade_price, trade_volume, trade_time,
         time_bucket(INTERVAL 10 MINUTES, trade_time, TIMESTAMP '1970-01-01') AS window_start
  FROM (SELECT * REPLACE (CAST(trade_time AS TIMESTAMP) AS trade_time) FROM coin_trades)
  WHERE trade_id IS NOT NULL AND trade_base IS NOT NULL AND trade_quote IS NOT NULL AND trade_time IS NOT NULL
    AND trade_price > 0 AND isfinite(trade_price) AND trade_volume > 0 AND isfinite(trade_volume)
)
SELECT trade_base AS base, trade_quote AS quote, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       arg_min(trade_price, (trade_time, trade_id)) AS open_price, arg_max(trade_price, (trade_time, trade_id)) AS close_price,
       max(trade_price) AS max_price, min(trade_price) AS min_price, avg(trade_price) AS avg_price,
       sum(trade_price * trade_volume) / sum(trade_volume) AS vwap, sum(trade_volume) AS volume,
       count(*) AS n_trades, CAST(window_start AS DATE) AS partition_key
FROM trades GROUP BY ALL
