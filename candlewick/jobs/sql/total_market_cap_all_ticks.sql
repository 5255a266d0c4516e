-- Totals per exact instant and quote over all valid coin ticks, priced or not.
WITH coin AS (
    SELECT DISTINCT * FROM coin_ticks
    WHERE cmp_symbol IS NOT NULL AND cmp_base IS NOT NULL AND cmp_quote IS NOT NULL
      AND cmp_price IS NOT NULL AND cmp_market_cap IS NOT NULL AND cmp_last_updated IS NOT NULL
), per_coin AS (
    SELECT cmp_base, cmp_quote, cmp_last_updated, max(cmp_market_cap) AS cap
    FROM coin GROUP BY cmp_base, cmp_quote, cmp_last_updated
)
SELECT cmp_last_updated, cmp_quote, sum(cap) AS total_market_cap, count(*) AS n_coins,
       CAST(cmp_last_updated AT TIME ZONE 'UTC' AS DATE) AS partition_key
FROM per_coin GROUP BY cmp_last_updated, cmp_quote
