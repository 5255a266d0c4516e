-- Gaps longer than 90 seconds between consecutive distinct FX tick times of each pair.
WITH fx AS (
    SELECT DISTINCT * FROM fx_ticks
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
), times AS (
    SELECT DISTINCT wallex_symbol, wallex_last_updated AS t FROM fx
), prev AS (
    SELECT *, lag(t) OVER (PARTITION BY wallex_symbol ORDER BY t) AS p FROM times
)
SELECT wallex_symbol, p AS gap_start, t AS gap_end, CAST((epoch_us(t) - epoch_us(p)) // 1000000 AS BIGINT) AS gap_seconds
FROM prev WHERE epoch_us(t) - epoch_us(p) > 90000000
