-- Listing count, priced listing count and total USDT cap of each usable listing snapshot.
WITH s AS (
    SELECT fetched_at, json_extract(body, '$.data') AS data
    FROM listing_snapshots
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), e AS (
    SELECT s.fetched_at, s.data, json_array_length(s.data) AS n,
           list_transform(range(CAST(json_array_length(s.data) AS BIGINT)),
               lambda i: CASE WHEN json_type(s.data, '$[' || i || '].quote.USDT.market_cap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                         THEN CAST(json_extract_string(s.data, '$[' || i || '].quote.USDT.market_cap') AS DOUBLE) END) AS caps
    FROM s
)
SELECT fetched_at, CAST(n AS INTEGER) AS n_listed,
       CAST(len(list_filter(caps, lambda c: c IS NOT NULL)) AS INTEGER) AS n_priced,
       list_sum(list_filter(caps, lambda c: c IS NOT NULL)) AS total_market_cap
FROM e
