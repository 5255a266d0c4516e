-- Polling sessions of each FX pair, split by silences longer than 300 seconds.
WITH fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), times AS (
    SELECT DISTINCT wallex_symbol, wallex_last_updated AS t FROM fx
), prev AS (
    SELECT *, lag(t) OVER (PARTITION BY wallex_symbol ORDER BY t) AS p FROM times
), s AS (
    SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(t) - epoch_us(p) > 300000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY wallex_symbol ORDER BY t) AS sid
    FROM prev
)
SELECT wallex_symbol, min(t) AS session_start, max(t) AS session_end, count(*) AS n_ticks
FROM s GROUP BY wallex_symbol, sid
