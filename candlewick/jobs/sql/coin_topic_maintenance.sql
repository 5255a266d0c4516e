-- Coin log after two-day retention and compaction (greatest offset per topic, partition and key).
WITH kept AS (
    SELECT * FROM coin_messages WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00:00' - INTERVAL 2 DAY
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM kept WHERE key IS NOT NULL
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM ranked WHERE rn = 1
UNION ALL
SELECT * FROM kept WHERE key IS NULL
