-- Messages of both logs appended at or after 2026-03-06 00:00 UTC (two days before the as-of instant).
SELECT * FROM coin_messages WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00:00' - INTERVAL 2 DAY
UNION ALL
SELECT * FROM fx_messages WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00:00' - INTERVAL 2 DAY
