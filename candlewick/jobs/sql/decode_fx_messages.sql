-- Complete FX ticks decoded from the FX message log, with their positions.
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
SELECT "partition", "offset", wallex_symbol, wallex_base, wallex_quote, wallex_price, wallex_last_updated FROM valid
