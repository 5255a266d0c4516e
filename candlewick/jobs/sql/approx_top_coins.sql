-- Exact message counts of the ten most frequent coins among valid coin messages.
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
SELECT cmp_base, count(*) AS est_messages FROM valid GROUP BY cmp_base ORDER BY est_messages DESC, cmp_base LIMIT 10
