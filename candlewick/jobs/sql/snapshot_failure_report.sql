-- Landed fetches per source and hour: usable, HTTP error, or unusable body.
WITH f AS (
    SELECT 'listing' AS source, fetched_at, status,
           status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.data') = 'ARRAY' AS usable
    FROM listing_snapshots
    UNION ALL
    SELECT 'fx', fetched_at, status,
           status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.result.symbols') = 'OBJECT'
    FROM fx_snapshots
)
SELECT source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS n_fetches,
       count(CASE WHEN status = 200 AND usable THEN 1 END) AS n_ok,
       count(CASE WHEN status <> 200 THEN 1 END) AS n_http_error,
       count(CASE WHEN status = 200 AND NOT coalesce(usable, false) THEN 1 END) AS n_bad_body
FROM f GROUP BY 1, 2
