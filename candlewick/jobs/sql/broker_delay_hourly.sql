-- Per topic and broker hour: valid messages, delays over 1 and 10 minutes, and the largest delay.
WITH coin AS (
    WITH m AS (
    SELECT "partition", "offset", topic, "timestamp", key, value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS v
    FROM coin_messages
), j AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), decoded AS (
    SELECT "partition", "offset", topic, "timestamp", key, value, v, o,
        CASE WHEN json_type(o, '$.cmp_symbol') = 'VARCHAR' THEN o ->> '$.cmp_symbol' END AS cmp_symbol,
        CASE WHEN json_type(o, '$.cmp_base') = 'VARCHAR' THEN o ->> '$.cmp_base' END AS cmp_base,
        CASE WHEN json_type(o, '$.cmp_quote') = 'VARCHAR' THEN o ->> '$.cmp_quote' END AS cmp_quote,
        CASE WHEN json_type(o, '$.cmp_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(o ->> '$.cmp_price' AS DOUBLE) END AS cmp_price,
        CASE WHEN json_type(o, '$.cmp_market_cap') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(o ->> '$.cmp_market_cap' AS DOUBLE) END AS cmp_market_cap,
        CASE WHEN json_type(o, '$.cmp_last_updated') = 'VARCHAR'
              AND regexp_matches(o ->> '$.cmp_last_updated', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN CAST(o ->> '$.cmp_last_updated' AS TIMESTAMPTZ) END AS cmp_last_updated
    FROM j
), valid AS (
    SELECT "partition", "offset", cmp_symbol, cmp_base, cmp_quote, cmp_price, cmp_market_cap, cmp_last_updated,
           "timestamp", key
    FROM decoded
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL AND cmp_price IS NOT NULL
      AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
)
    SELECT 'coin' AS source, "partition", "offset", "timestamp", cmp_last_updated AS event_time FROM valid
), fx AS (
    WITH m AS (
    SELECT "partition", "offset", topic, "timestamp", key, value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS v
    FROM fx_messages
), j AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), decoded AS (
    SELECT "partition", "offset", topic, "timestamp", key, value, v, o,
        CASE WHEN json_type(o, '$.wallex_symbol') = 'VARCHAR' THEN o ->> '$.wallex_symbol' END AS wallex_symbol,
        CASE WHEN json_type(o, '$.wallex_base') = 'VARCHAR' THEN o ->> '$.wallex_base' END AS wallex_base,
        CASE WHEN json_type(o, '$.wallex_quote') = 'VARCHAR' THEN o ->> '$.wallex_quote' END AS wallex_quote,
        CASE WHEN json_type(o, '$.wallex_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(o ->> '$.wallex_price' AS DOUBLE) END AS wallex_price,
        CASE WHEN json_type(o, '$.wallex_last_updated') = 'VARCHAR'
              AND regexp_matches(o ->> '$.wallex_last_updated', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN CAST(o ->> '$.wallex_last_updated' AS TIMESTAMPTZ) END AS wallex_last_updated
    FROM j
), valid AS (
    SELECT "partition", "offset", wallex_symbol, wallex_base, wallex_quote, wallex_price, wallex_last_updated,
           "timestamp", key
    FROM decoded
    WHERE wallex_symbol IS NOT NULL AND wallex_base IS NOT NULL AND wallex_quote IS NOT NULL
      AND wallex_price IS NOT NULL AND wallex_last_updated IS NOT NULL
)
    SELECT 'fx' AS source, "partition", "offset", "timestamp", wallex_last_updated AS event_time FROM valid
), msgs AS (SELECT * FROM coin UNION ALL SELECT * FROM fx), d AS (
    SELECT source, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
           (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS delay
    FROM msgs
)
SELECT source, hour, count(*) AS n_messages, count(CASE WHEN delay > 60 THEN 1 END) AS n_over_1m,
       count(CASE WHEN delay > 600 THEN 1 END) AS n_over_10m, max(delay) AS max_delay_seconds
FROM d GROUP BY source, hour
