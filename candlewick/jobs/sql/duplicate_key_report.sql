-- Keys sent more than once per topic partition; a null value counts as one distinct value.
WITH both_logs AS (
    SELECT 'coin' AS source, "partition", key, value, "offset" FROM coin_messages WHERE key IS NOT NULL
    UNION ALL
    SELECT 'fx', "partition", key, value, "offset" FROM fx_messages WHERE key IS NOT NULL
)
SELECT source, "partition", decode(key) AS key, count(*) AS n_messages,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM both_logs GROUP BY source, "partition", key HAVING count(*) > 1
