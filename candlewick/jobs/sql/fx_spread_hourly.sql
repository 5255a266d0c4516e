-- Spread of each FX market relative to its middle price, per hour of the fetch.
WITH bodies AS (
  SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at, json_extract(body, '$.result.symbols') AS symbols
  FROM fx_snapshots WHERE status = 200 AND json_valid(body)
), markets AS (
  SELECT fetched_at, json_extract(symbols, '$."' || k || '"') AS m
  FROM (SELECT fetched_at, symbols, unnest(json_keys(symbols)) AS k FROM bodies WHERE json_type(symbols) = 'OBJECT')
), quotes AS (
  SELECT m->>'$.symbol' AS wallex_symbol, date_trunc('hour', fetched_at) AS hour,
         TRY_CAST(m->>'$.stats.bidPrice' AS DOUBLE) AS bid, TRY_CAST(m->>'$.stats.askPrice' AS DOUBLE) AS ask
  FROM markets
)
SELECT wallex_symbol, hour, count(*) AS n_quotes, avg((ask - bid) / ((ask + bid) / 2)) AS avg_spread,
       max((ask - bid) / ((ask + bid) / 2)) AS max_spread
FROM quotes WHERE wallex_symbol IS NOT NULL AND bid > 0 AND ask > 0 GROUP BY ALL
